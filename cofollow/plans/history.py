"""Jobs that keep what the logs and the topic drop, and that rebuild the users from what is retained.

The histories are tables in the output folder. Run a job again with the same folder to continue its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import tables
from cofollow.operators import graph as graph_ops
from cofollow.operators import history
from cofollow.operators.ratings import refresh_flags
from cofollow.operators.users import latest_values
from cofollow.plans.daily import quarantine_activity, quarantine_levels
from cofollow.plans.graph import stage_topic
from cofollow.plans.warehouse import Warehouse
from cofollow.plans.weekly import quarantine_ratings, window_history
from cofollow.sources import activity, levels, topic
from cofollow.sources.rejects import quarantine

POINTS = "uid string, updated_at timestamp, level int"


def _days(wh: Warehouse, table: str) -> list[str]:
    return sorted(r[0] for r in wh.table(table).select("day").distinct().collect())


def level_history(spark: SparkSession, root: str, out_dir: str | None = None, days: list[str] | None = None) -> DataFrame:
    """Merge level dumps into the history of each user's level: ``(uid, level, valid_from, valid_to)``.

    Takes the dumps of ``days``, by default all, and those merged before in the same output folder, whose
    logs may be gone. Dumps may come in any order and repeatedly. Besides the periods, the level at every
    update time is kept: a late dump can show a change in the middle of what looked like one period.
    """
    wh = Warehouse(spark, root, out_dir=out_dir)
    days = _days(wh, "level_lines") if days is None else days
    quarantine_levels(wh, days)
    updates = levels.valid_level_updates(wh.table("level_lines").where(F.col("day").isin(days)))
    none = spark.createDataFrame([], POINTS)
    merged = tables.read_latest(spark, wh.path("level_points"), base=none, schema=POINTS)
    points = history.level_points(merged.unionByName(updates.select("uid", "updated_at", "level")))
    version = tables.next_version(spark, wh.path("level_points"))
    kept = tables.read_version(spark, tables.write_version(points, wh.path("level_points"), version), POINTS)
    return tables.read_version(spark, tables.write_version(history.level_periods(kept), wh.path("level_history"), version))


def follow_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """When each follow began and ended: one row per pair and unbroken period in which its edge existed.

    The first run starts from the stored edges, whose beginning is unknown, and reads the whole topic. A later
    run in the same output folder continues the history with the records newer than all those read before;
    only each pair's last period is compared with them, the others are copied.
    """
    wh = Warehouse(spark, root, out_dir=out_dir)
    folder = wh.path("follow_history")
    stored = f"{history.PERIODS}, newest boolean, read_until timestamp"
    messages = wh.table("relation_messages")
    newest_record = messages.agg(F.max("msg_ts")).first()[0]
    if tables.latest_version(spark, folder) is None:
        before, read_until = None, None
        latest = history.stored_periods(wh.follows())
    else:
        before = tables.read_latest(spark, folder, schema=stored)
        read_until = before.agg(F.max("read_until")).first()[0]
        latest = before.where("newest").drop("newest", "read_until")
    if read_until is not None:
        messages = messages.where(F.col("msg_ts") > F.lit(read_until))
    version = tables.next_version(spark, folder)
    decoded_path = wh.path(f"staged/follow_history-{version}")
    topic.decode_messages(messages).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    quarantine(topic.rejects_of(decoded), wh.path(f"quarantine/follow/{version}"))
    periods = history.follow_periods(latest, topic.events_of(decoded))
    if before is not None:
        periods = periods.unionByName(before.where("not newest").drop("read_until"))
    until = max((t for t in (newest_record, read_until) if t is not None), default=None)
    marked = periods.withColumn("read_until", F.lit(until).cast("timestamp"))
    written = tables.read_version(spark, tables.write_version(marked, folder, version), stored)
    return written.drop("newest", "read_until")


def follows_at(periods: DataFrame, moment) -> DataFrame:
    """The follow edges that existed at a past moment, from a follow history."""
    at = F.lit(moment).cast("timestamp")
    begun = F.col("followed_at").isNull() | (F.col("followed_at") <= at)
    return periods.where(begun & (F.col("unfollowed_at").isNull() | (F.col("unfollowed_at") > at))).select(*graph_ops.PAIR).distinct()


def rebuild_users(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The users table from the retained logs alone, for when the stored users are lost.

    Everybody named by a valid activity or level line or by a follow event is a user. Time and level come from
    the latest day that has them, and keep that day, so daily jobs and late days go on from the result.
    Flags are set by the rating rules; fails if a day of the rating window is missing. Earlier flags are lost.
    """
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    quarantine_ratings(wh)
    quarantine_activity(wh, _days(wh, "activity_lines"))
    quarantine_levels(wh, _days(wh, "level_lines"))
    decoded = stage_topic(wh)
    quarantine(topic.rejects_of(decoded), wh.path("quarantine/follow"))
    users = latest_values(
        activity.ingest_activity(wh.table("activity_lines")),
        levels.valid_level_updates(wh.table("level_lines")),
        graph_ops.follow_event_ids(topic.events_of(decoded)),
    )
    wh.write_users(refresh_flags(users, window_history(wh)))
    return wh.newest_users().select("uid", "last_active_ms", "active_day", "level", "level_day", "flag")
