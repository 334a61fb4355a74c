"""Reports for the people who run the weekly pipeline.

- ``follow_graph_changes``: what the topic's events do to the stored edges, per
  followed user; popular hosts show up at the top.
- ``publish_audit``: what the weekly publish does to the store, per key prefix.
- ``stale_served_lists``: recommendation lists the store keeps serving although
  this week's publish did not rewrite them, with their age.
- ``recommendation_coverage``: how many active hosts get a list of each length
  this week, to see what the overlap threshold and the list minimum cut.
- ``candidate_exposure``: how many of this week's lists each candidate is in,
  and at which ranks, to see whether a few popular hosts fill most lists.
- ``seed_shard_balance``: seeds, fan edges, co-follow paths and pairs per seed
  shard, to see whether one shard carries a popular host's work.
- ``rating_grade_drift``: weekly counts of each grade text per level band over
  the rating window, to catch grades the substring rules let through.
- ``follow_stream_lag``: per topic partition, how far the follow graph is behind the topic.
- ``list_uptake``: per list position, how many of last week's recommended hosts
  were then followed, to judge the published lists.
- ``overlap_backtest``: per overlap, how many of last week's pairs became follows, to choose the threshold.
- ``host_influence``: every user's standing in the whole follow graph, to choose hosts for newcomers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.functions import dates
from cofollow.operators import graph as graph_ops
from cofollow.operators import influence
from cofollow.operators import ratings as rating_ops
from cofollow.operators import recommend as rec
from cofollow.operators import serving
from cofollow.plans.warehouse import Warehouse
from cofollow.plans.weekly import imported_lists
from cofollow.session import new_run_dir
from cofollow.sources import activity, lists, ratings, topic


def follow_graph_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    last = graph_ops.last_edge_op(topic.follow_events(wh.table("relation_messages")))
    return graph_ops.edge_changes(wh.follows(), last)


def _week_entries(wh: Warehouse) -> DataFrame:
    ranked = rec.recommend(wh.users(), wh.follows(), wh.since_ms).drop("shard")
    return serving.serving_entries(rec.publishable_lists(rec.recommendation_lists(ranked)))


def publish_audit(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root, run_date=run_date)
    return serving.publish_audit(wh.table("served_lists"), _week_entries(wh), wh.publish_at)


def stale_served_lists(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root, run_date=run_date)
    return serving.stale_lists(wh.table("served_lists"), _week_entries(wh), wh.publish_at)


def recommendation_coverage(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root, run_date=run_date)
    users = wh.users()
    ranked = rec.recommend(users, wh.follows(), wh.since_ms).drop("shard")
    return rec.coverage(rec.active_seeds(users, wh.since_ms), ranked)


def candidate_exposure(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root, run_date=run_date)
    return rec.candidate_exposure(rec.recommend(wh.users(), wh.follows(), wh.since_ms).drop("shard"))


def seed_shard_balance(spark: SparkSession, root: str, run_date: str | None = None, n: int = 20) -> DataFrame:
    """Over the week's seeds split into ``n`` shards the way the sharded recommendation splits them."""
    wh = Warehouse(spark, root, run_date=run_date)
    users = wh.users()
    seeds = rec.active_seeds(users, wh.since_ms).select("uid", lists.shard_of("uid", n).alias("shard"))
    return rec.shard_balance(users, wh.follows(), wh.since_ms, seeds)


def rating_grade_drift(spark: SparkSession, root: str, run_date: str | None = None, days: int = 30) -> DataFrame:
    """Over the same window and the same repeated-line removal as the weekly flags."""
    from cofollow.plans.ingest import rating_window

    wh = Warehouse(spark, root, run_date=run_date)
    lines = rating_ops.distinct_lines(rating_window(wh, days)).withColumn("day", F.lit(None).cast("string"))
    graded = ratings.valid_ratings(ratings.ingest_ratings(lines))
    return rating_ops.grade_drift(graded, wh.users())


def follow_stream_lag(spark: SparkSession, root: str) -> DataFrame:
    """Newest record folded into the graph (``graph_commits``) against the newest in the topic."""
    wh = Warehouse(spark, root)
    return topic.stream_lag(wh.table("relation_messages"), wh.table("graph_commits"))


def list_uptake(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Follows that last week's lists led to, judged by the events since their publishing."""
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    published = F.timestamp_seconds(F.lit(int((wh.publish_at - dt.timedelta(days=7)).timestamp())))
    events = topic.follow_events(wh.table("relation_messages"))
    edges = graph_ops.apply_edge_ops(wh.follows(), graph_ops.last_edge_op(events.where(F.col("msg_ts") < published)))
    return rec.list_uptake(imported_lists(wh, merge=False), edges, events.where(F.col("msg_ts") >= published))


def overlap_backtest(spark: SparkSession, root: str, run_date: str | None = None, min_level: int = 4) -> DataFrame:
    """Last week's recommendation without threshold or list length, against the follows since then.

    The graph and the active users are as of a week before the run date. Past levels and flags are not
    kept, so the stored ones are taken.
    """
    wh = Warehouse(spark, root, run_date=run_date)
    then = wh.run_date - dt.timedelta(days=7)
    moment = F.timestamp_seconds(F.lit(dates.epoch_ms(then) // 1000))
    events = topic.follow_events(wh.table("relation_messages"))
    edges = graph_ops.apply_edge_ops(wh.follows(), graph_ops.last_edge_op(events.where(F.col("msg_ts") < moment)))
    days = F.col("day").between(dates.day_label(dates.window_start(then)), dates.previous_day(then))
    seen = activity.ingest_activity(wh.table("activity_lines").where(days)).select("uid").distinct()
    users = seen.join(wh.users().drop("last_active_ms"), "uid", "left").withColumn("last_active_ms", F.lit(0).cast("long"))
    edges.write.mode("overwrite").parquet(wh.path("staged/past_edges"))  # both the overlaps and the report read them
    edges = spark.read.parquet(wh.path("staged/past_edges"))
    pairs = rec.overlap_counts(rec.co_follow_paths(users, edges, 0, min_level))
    return rec.overlap_backtest(pairs, edges, events.where(F.col("msg_ts") >= moment))


def host_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every user's standing in the whole follow graph, to choose hosts for newcomers: ``(uid, influence, fans)``."""
    wh = Warehouse(spark, root)
    return influence.host_influence(wh.users(), wh.follows(), new_run_dir(wh.spark, "influence"))
