"""Follow edges ``(follower_uid, followee_uid)`` kept current from relation events.

The graph is a set of edges. An event stream changes it only through the last
event of each pair: a follow means the edge exists, an unfollow that it does
not. Taking the last event is a per-pair maximum, so it does not depend on how
events are split into batches, on their order of arrival, or on replays.

Events of one pair are ordered by arrival: broker time, then offset, then
partition. The payload's own timestamp is not used.

Skew: one host may be the target of a large share of events. Every aggregation
here is keyed by the pair or by a single id with map-side combining, so the
popular host never gathers its events into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["follower_uid", "followee_uid"]


def last_edge_op(events: DataFrame) -> DataFrame:
    """Per pair, the last event: ``(follower_uid, followee_uid, op, msg_ts, msg_partition, msg_offset)``.

    Accepts routed events, or earlier results of this function, so partial
    results of several batches fold into the same answer.
    """
    last = F.max(F.struct("msg_ts", "msg_offset", "msg_partition", "op"))
    return events.groupBy(*PAIR).agg(last.alias("last")).select(
        *PAIR,
        F.col("last.op").alias("op"),
        F.col("last.msg_ts").alias("msg_ts"),
        F.col("last.msg_partition").alias("msg_partition"),
        F.col("last.msg_offset").alias("msg_offset"),
    )


def apply_edge_ops(follows: DataFrame, last_ops: DataFrame) -> DataFrame:
    """Edges after applying per-pair last events to a stored edge set.

    Pairs without events keep their stored state; for the others the last op
    decides. One full outer join on the pair reads the events' result once; both
    inputs are already grouped by the pair, so the join adds no shuffle of its own.
    """
    stored = follows.select(*PAIR).distinct().withColumn("_stored", F.lit(True))
    joined = stored.join(last_ops.select(*PAIR, "op"), PAIR, "full")
    present = F.when(F.col("op").isNull(), F.col("_stored")).otherwise(F.col("op") == "follow")
    return joined.where(present).select(*PAIR)


def add_follows(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Insert the edge of every follow event unless it exists; unfollows are ignored."""
    new = events.where(F.col("op") == "follow").select(*PAIR)
    return follows.select(*PAIR).unionByName(new).distinct()


def remove_follows(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Delete the edge of every unfollow event; a missing edge is a no-op.

    Grouped by pair, the unfollows are measured before the join, so that Spark holds them in
    every task's memory only if they are few.
    """
    gone = events.where(F.col("op") == "unfollow").select(*PAIR).distinct()
    return follows.select(*PAIR).distinct().join(gone, PAIR, "left_anti")


def follow_event_ids(events: DataFrame) -> DataFrame:
    """Distinct ids at either end of a follow event; unfollow events name nobody new."""
    ends = events.where(F.col("op") == "follow").select(F.explode(F.array(*PAIR)).alias("uid"))
    return ends.distinct()


def edge_changes(follows: DataFrame, last_ops: DataFrame) -> DataFrame:
    """Per followed user, edges the events add and remove: ``(followee_uid, added, removed, net)``.

    An edge is added when its pair's last event is a follow and the stored set
    lacks it, removed when the last event is an unfollow and the stored set has
    it. The count per followed user is a map-side combined aggregate, so a
    popular host's many changes never meet in one task before the final sum.
    """
    stored = follows.select(*PAIR).distinct().withColumn("_stored", F.lit(True))
    joined = last_ops.select(*PAIR, "op").join(stored, PAIR, "left")
    stored_now = F.coalesce(F.col("_stored"), F.lit(False))
    added = F.when((F.col("op") == "follow") & ~stored_now, 1).otherwise(0)
    removed = F.when((F.col("op") == "unfollow") & stored_now, 1).otherwise(0)
    per_host = joined.groupBy("followee_uid").agg(F.sum(added).alias("added"), F.sum(removed).alias("removed"))
    return per_host.where((F.col("added") > 0) | (F.col("removed") > 0)).select(
        "followee_uid", "added", "removed", (F.col("added") - F.col("removed")).alias("net")
    )
