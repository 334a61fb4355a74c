"""Column expressions shared by the readers and jobs."""

from cofollow.functions import dates, jsonfields

__all__ = ["dates", "jsonfields"]
