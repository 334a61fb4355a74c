"""Histories of users' levels and of follow edges, as periods that can be continued.

Both keep what the daily dumps and the topic drop after a while. A history is built with window
functions that stream through a key's rows in time order, so memory does not grow with a key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.operators.graph import PAIR

PERIODS = "follower_uid string, followee_uid string, period int, followed_at timestamp, unfollowed_at timestamp"


def level_points(updates: DataFrame) -> DataFrame:
    """The level of each uid at each of its update times: ``(uid, updated_at, level)``.

    Dumps repeat users who did not change, so this table is much smaller than the dumps. Of different levels
    at one time the highest counts. Points of several dumps, joined by union, can be reduced again.
    """
    return updates.groupBy("uid", "updated_at").agg(F.max("level").alias("level"))


def level_periods(points: DataFrame) -> DataFrame:
    """``(uid, level, valid_from, valid_to)``: one row per unbroken run of one level; the last has no end."""
    in_time = Window.partitionBy("uid").orderBy("updated_at")
    before = F.lag("level").over(in_time)
    starts = points.withColumn("starts", before.isNull() | (before != F.col("level"))).where("starts")
    return starts.select(
        "uid", "level", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to")
    )


def stored_periods(follows: DataFrame) -> DataFrame:
    """Stored edges as periods whose start is unknown, to begin a history from."""
    unknown = F.lit(None).cast("timestamp")
    return follows.select(*PAIR).distinct().select(
        *PAIR, F.lit(1).alias("period"), unknown.alias("followed_at"), unknown.alias("unfollowed_at")
    )


def follow_periods(latest: DataFrame, events: DataFrame) -> DataFrame:
    """Continue each pair's latest period with its later follow and unfollow events.

    ``latest`` has the columns of ``PERIODS``, at most one row per pair. Returns it, ended where an unfollow
    ended it, and the periods that the events began, with ``newest`` marking each pair's last one.
    A follow of an existing edge and an unfollow of a missing one change nothing, so repeated records do not either.
    """
    known = latest.select(
        *PAIR, F.when(F.col("unfollowed_at").isNull(), "follow").otherwise("unfollow").alias("op"),
        "period", "followed_at", "unfollowed_at", F.lit(None).cast("timestamp").alias("msg_ts"),
        F.lit(None).cast("bigint").alias("msg_offset"), F.lit(None).cast("int").alias("msg_partition"),
    )
    rows = known.unionByName(events.select(*PAIR, "op", "msg_ts", "msg_offset", "msg_partition"), allowMissingColumns=True)
    # The known period sorts first, as it alone has no record time.
    in_order = Window.partitionBy(*PAIR).orderBy(F.col("msg_ts").asc_nulls_first(), "msg_offset", "msg_partition")
    before = F.coalesce(F.lag("op").over(in_order), F.lit("unfollow"))
    changes = rows.withColumn("changes", F.col("period").isNotNull() | (F.col("op") != before)).where("changes")
    begun = F.count_if(F.col("period").isNull() & (F.col("op") == "follow")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    # Changes alternate, so the next one ends an open period, and the one after it begins another.
    is_open = F.col("op") == "follow"
    numbered = changes.select(
        *PAIR, "op", F.col("period").isNotNull().alias("known"),
        (F.coalesce(F.first("period").over(in_order), F.lit(0)) + begun).cast("int").alias("period"),
        F.coalesce("followed_at", "msg_ts").alias("followed_at"),
        F.when(is_open, F.lead("msg_ts").over(in_order)).otherwise(F.col("unfollowed_at")).alias("unfollowed_at"),
        F.when(is_open, F.lead("op", 2).over(in_order)).otherwise(F.lead("op").over(in_order)).isNull().alias("newest"),
    )
    return numbered.where(F.col("known") | is_open).drop("op", "known")
