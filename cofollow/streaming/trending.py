"""Structured Streaming job that lists, per hour, the hosts who gained the most followers.

An event counts in the hour in which the follow was made, by the time in its payload, however late its
record arrives. Each micro-batch writes below the state folder:

- ``fans/batch=<id>/day=<day>``: its different (hour, host, fan) rows;
- ``lists/v=<id>``: the lists of all hours. Those of the hours that the batch touched are counted anew from the
  fans of these days in all batches; the others are copied, thirty rows an hour;
- ``rejects/batch=<id>`` and ``positions/v=<id>``, as in the follow-graph stream.

A batch reads only what earlier batches wrote, so a retry replaces its own output, and as fans are counted
once an hour, neither replays nor the cut into batches change a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofollow import tables
from cofollow.sources.topic import decode_messages, rejects_of, timed_follows
from cofollow.streaming.follow_graph import batch_tag, write_positions

HOSTS_PER_HOUR = 30
LISTS = "hour timestamp, uid string, new_fans bigint, rank int"
FANS = "hour timestamp, uid string, follower_uid string, day string"
# A batch that touches more days than this reads the fans of every day.
PRUNED_DAYS = 1000


def hourly_fans(follows: DataFrame) -> DataFrame:
    """Different ``(hour, uid, follower_uid, day)`` of follows ``(followee_uid, follower_uid, followed_s)``; hours and days are UTC."""
    moment = F.timestamp_seconds(F.col("followed_s") - F.col("followed_s") % 3600)
    return follows.select(
        moment.alias("hour"), F.col("followee_uid").alias("uid"), "follower_uid", F.date_format(moment, "yyyy-MM-dd").alias("day")
    ).distinct()


def top_gainers(fans: DataFrame, k: int = HOSTS_PER_HOUR) -> DataFrame:
    """Per hour the ``k`` hosts with the most different fans, ties by uid."""
    counts = fans.select("hour", "uid", "follower_uid").distinct().groupBy("hour", "uid").agg(F.count("*").alias("new_fans"))
    best = Window.partitionBy("hour").orderBy(F.desc("new_fans"), "uid")
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def fold_follows(records: DataFrame, tag: str, folder: str) -> None:
    """Correct the lists of the hours that some raw records touch, as batch ``tag``."""
    spark = records.sparkSession
    decoded = decode_messages(records).persist()
    try:
        own = f"{folder}/fans/batch={tag}"
        hourly_fans(timed_follows(decoded)).repartition("day", "uid").write.mode("overwrite").partitionBy("day").parquet(own)
        rejects_of(decoded).write.mode("overwrite").parquet(f"{folder}/rejects/batch={tag}")
        touched = spark.read.schema(FANS).parquet(own).select("hour", "day").distinct()
        batches = [f"{folder}/fans/batch={b}" for b in tables.list_versions(spark, f"{folder}/fans", "batch=", below=tag)] + [own]
        fans = spark.read.schema(f"{FANS}, batch string").option("basePath", f"{folder}/fans").parquet(*batches)
        days = [r[0] for r in touched.select("day").distinct().limit(PRUNED_DAYS + 1).collect()]
        if len(days) <= PRUNED_DAYS:
            fans = fans.where(F.col("day").isin(days))
        anew = top_gainers(fans.join(touched.select("hour"), "hour", "left_semi"))
        before = tables.read_latest(spark, f"{folder}/lists", base=spark.createDataFrame([], LISTS), below=tag, schema=LISTS)
        lists = before.join(touched.select("hour"), "hour", "left_anti").unionByName(anew)
        tables.write_version(lists, f"{folder}/lists", tag)
        write_positions(decoded, tag, folder)
    finally:
        decoded.unpersist()


def maintain_trending_hosts(messages: DataFrame, folder: str, checkpoint: str):
    """A ``DataStreamWriter`` that keeps the hourly lists in ``folder`` current; see ``current_lists``."""
    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: fold_follows(batch, batch_tag(batch_id), folder)
    )


def current_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The lists after the newest finished batch: ``(hour, uid, new_fans, rank)``."""
    return tables.read_latest(spark, f"{folder}/lists", base=spark.createDataFrame([], LISTS), schema=LISTS)
