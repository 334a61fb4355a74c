"""Operators that turn a raw text corpus into training data for a language model.

Each module holds one operator with its own general interface, and the job that applies it to a
warehouse folder's tables. The package uses the session helpers of ``cofollow``; nothing else in
``cofollow`` imports it.
"""
