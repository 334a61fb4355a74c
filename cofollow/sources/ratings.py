"""Broadcast-rating log: JSON lines with a host id, a grade and a time in seconds.

A line is kept when it is one JSON object whose ``uid`` and ``rating`` are
present (taken exactly; the empty grade is a grade) and whose ``timestamp`` is
an integer, quoted or not. ``type``, ``id``, ``nickname`` and the counters are
not read, so lines of any type count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.functions.jsonfields import integer_value, is_object, parse_fields, with_parsed

SOURCE = "rating"

# A grade of "0" marks a broadcast that was never graded; such rows are dropped.
UNGRADED = "0"


def parse_ratings(lines: DataFrame) -> DataFrame:
    """``(day, line, uid, rating, rated_s, reason)``; ``reason`` is NULL for a kept line."""
    j = parse_fields(F.col("line"), ["uid", "rating", "timestamp"])
    parsed = with_parsed(lines, j, "j", "day", "line")
    rated_s = integer_value(F.col("j.timestamp"))
    reason = (
        F.when(~is_object(F.col("j")), F.lit("not a JSON object"))
        .when(F.col("j.uid").isNull(), F.lit("missing uid"))
        .when(F.col("j.rating").isNull(), F.lit("missing rating"))
        .when(rated_s.isNull(), F.lit("timestamp is missing or not an integer"))
    )
    return parsed.select(
        "day",
        "line",
        F.col("j.uid").alias("uid"),
        F.col("j.rating").alias("rating"),
        rated_s.alias("rated_s"),
        reason.alias("reason"),
    )


def ingest_ratings(lines: DataFrame) -> DataFrame:
    """Kept lines as ``(day, uid, rating, rated_s)``; a grade of "0" is still here."""
    return parse_ratings(lines).where(F.col("reason").isNull()).select("day", "uid", "rating", "rated_s")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows whose grade is exactly "0"; "00", " 0" and the empty grade stay."""
    return ratings.where(F.col("rating") != F.lit(UNGRADED))


def parse_graded(lines: DataFrame) -> DataFrame:
    """``parse_ratings`` with a reason also for lines graded exactly "0"."""
    ungraded = F.when(F.col("rating") == F.lit(UNGRADED), F.lit("rating is '0'"))
    return parse_ratings(lines).withColumn("reason", F.coalesce(F.col("reason"), ungraded))


def rating_rejects(lines: DataFrame) -> DataFrame:
    """Lines that fail to parse, and lines graded exactly "0"."""
    return parse_graded(lines).where(F.col("reason").isNotNull()).select(F.lit(SOURCE).alias("source"), "day", "line", "reason")
