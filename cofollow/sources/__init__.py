"""Readers of the raw inputs: daily logs, the event topic and list files."""
