"""Jobs over the raw inputs: day scans, readers, their rejects, and date columns.

Each function takes the session and the warehouse root and returns a
DataFrame; ``run_date`` defaults to the warehouse's run date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.functions import dates
from cofollow.operators import ratings as rating_ops
from cofollow.plans.warehouse import LOG_TABLES, Warehouse
from cofollow.sources import activity, daily_logs, levels, lists, ratings, rejects, topic

def scan_day(spark: SparkSession, root: str, run_date: str | None = None, day: str | None = None) -> DataFrame:
    """One day's lines of all three daily logs, tagged with their source."""
    wh = Warehouse(spark, root, run_date=run_date)
    parts = [
        daily_logs.scan_day(wh.table(table), day=day or wh.day).select(F.lit(source).alias("source"), "day", "line")
        for source, table in LOG_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def rating_window(wh: Warehouse, days: int = 30, allow_missing: bool = False) -> DataFrame:
    return daily_logs.scan_trailing_days(wh.table("rating_lines"), wh.run_date, days, allow_missing)


def scan_trailing_days(spark: SparkSession, root: str, run_date: str | None = None, days: int = 30) -> DataFrame:
    """The rating lines of the trailing window; fails when a day is missing."""
    return rating_window(Warehouse(spark, root, run_date=run_date), days).select("day", "line")


def ingest_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.ingest_activity(Warehouse(spark, root).table("activity_lines"))


def ingest_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.ingest_ratings(Warehouse(spark, root).table("rating_lines"))


def valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.valid_ratings(ingest_ratings(spark, root))


def ingest_levels(spark: SparkSession, root: str) -> DataFrame:
    return levels.ingest_levels(Warehouse(spark, root).table("level_lines"))


def valid_level_updates(spark: SparkSession, root: str) -> DataFrame:
    return levels.valid_level_updates(Warehouse(spark, root).table("level_lines"))


def changed_levels(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """The day's level rows updated at or after that day's midnight."""
    wh = Warehouse(spark, root, run_date=run_date)
    day = wh.day
    updates = levels.valid_level_updates(daily_logs.scan_day(wh.table("level_lines"), day=day))
    since = dates.epoch_ms(dates.parse_day(day))
    return levels.changed_levels(updates, since).select("uid", "level", "updated_at")


def ingest_follow_events(spark: SparkSession, root: str) -> DataFrame:
    return topic.ingest_follow_events(Warehouse(spark, root).table("relation_messages"))


def route_follow_events(spark: SparkSession, root: str) -> DataFrame:
    return topic.route_follow_events(ingest_follow_events(spark, root))


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected row of the five readers, with its source and a reason."""
    wh = Warehouse(spark, root)
    return rejects.rejected_records(
        activity_lines=wh.table("activity_lines"),
        rating_lines=wh.table("rating_lines"),
        level_lines=wh.table("level_lines"),
        messages=wh.table("relation_messages"),
        list_lines=wh.table("list_lines"),
    )


def distinct_lines(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    return rating_ops.distinct_lines(rating_window(Warehouse(spark, root, run_date=run_date)))


def normalize_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Activity times as text, reading long values as milliseconds and short ones as seconds."""
    rows = ingest_activity(spark, root).withColumn("raw", F.col("active_ms").cast("string"))
    return dates.normalize_epochs(rows, "raw", "active_at").select("day", "uid", "raw", "active_at")


def parse_datetimes(spark: SparkSession, root: str) -> DataFrame:
    """Level update times as epoch milliseconds, strictly; NULL where the text is not a real time."""
    rows = ingest_levels(spark, root).select("day", F.col("f2").alias("uid_text"), F.col("f6").alias("text"))
    return dates.parse_datetimes(rows, "text", "updated_ms")


def _log_days(wh: Warehouse, tables: list[str]) -> DataFrame:
    parts = [wh.table(t).select("day") for t in tables]
    return reduce(DataFrame.unionByName, parts).distinct()


def add_calendar(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    wh = Warehouse(spark, root)
    return dates.add_calendar(_log_days(wh, list(LOG_TABLES.values())), "day", days)


def add_activity_window(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return dates.add_activity_window(_log_days(wh, ["activity_lines"]), "day")


def import_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return lists.import_recommendations(Warehouse(spark, root).table("list_lines"))


def merge_shards(spark: SparkSession, root: str) -> DataFrame:
    return lists.merge_shards(Warehouse(spark, root).table("list_lines"))
