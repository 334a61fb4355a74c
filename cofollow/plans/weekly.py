"""Weekly jobs: flag refresh, recommendation, export and publishing.

Order in a week: the follow graph is current from the stream; the daily jobs
have applied yesterday; ``weekly_flags`` resets and sets the recommendable
flag from the trailing 30 days of ratings in one write; ``recommend`` ranks
candidates on the refreshed users; the lists are exported and published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import tables
from cofollow.functions import dates
from cofollow.operators import ratings as rating_ops
from cofollow.operators import recommend as rec
from cofollow.operators import serving
from cofollow.plans.warehouse import Warehouse
from cofollow.sources import lists, ratings
from cofollow.sources.rejects import quarantine


# Ratings and flags.

def window_history(wh: Warehouse, days: int = 30) -> DataFrame:
    from cofollow.plans.ingest import rating_window

    lines = rating_ops.distinct_lines(rating_window(wh, days)).withColumn("day", F.lit(None).cast("string"))
    return rating_ops.rating_history(rating_ops.latest_ratings(ratings.valid_ratings(ratings.ingest_ratings(lines))))


def latest_ratings(spark: SparkSession, root: str, run_date: str | None = None, n: int = 3) -> DataFrame:
    from cofollow.plans.ingest import rating_window

    wh = Warehouse(spark, root, run_date=run_date)
    lines = rating_ops.distinct_lines(rating_window(wh)).withColumn("day", F.lit(None).cast("string"))
    return rating_ops.latest_ratings(ratings.valid_ratings(ratings.ingest_ratings(lines)), n)


def rating_history(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    return window_history(Warehouse(spark, root, run_date=run_date))


def rule_three_b(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    return rating_ops.rule_three_b(rating_history(spark, root, run_date))


def rule_two_a(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    return rating_ops.rule_two_a(rating_history(spark, root, run_date))


def qualified_hosts(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root, run_date=run_date)
    return rating_ops.qualified_hosts(window_history(wh), wh.users())


def set_flags(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Flag 1 on qualified users; nobody is reset or created."""
    from cofollow.operators.users import set_flags as set_op

    wh = Warehouse(spark, root, run_date=run_date)
    users = wh.users()
    return set_op(users, rating_ops.qualified_hosts(window_history(wh), users))


def quarantine_ratings(wh: Warehouse) -> None:
    """Write the rejected lines of the rating window; fails when a day of it is missing."""
    from cofollow.plans.ingest import rating_window

    quarantine(ratings.rating_rejects(rating_window(wh)), wh.path(f"quarantine/rating/run={dates.day_label(wh.run_date)}"))


def refresh_flags(wh: Warehouse) -> DataFrame:
    """Reset and set the flags of the newest users in one write of a new version; returns it read back."""
    quarantine_ratings(wh)
    return wh.write_users(rating_ops.refresh_flags(wh.newest_users(), window_history(wh)))


def weekly_flags(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Weekly flag refresh over the stored users; fails when a rating day is missing."""
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    return refresh_flags(wh)


# Recommendation.

def _inputs(spark, root, run_date):
    wh = Warehouse(spark, root, run_date=run_date)
    return wh, wh.users(), wh.follows()


def active_seeds(spark: SparkSession, root: str, run_date: str | None = None, min_level: int = 4) -> DataFrame:
    wh, users, _ = _inputs(spark, root, run_date)
    return rec.active_seeds(users, wh.since_ms, min_level)


def eligible_candidates(spark: SparkSession, root: str, run_date: str | None = None, min_level: int = 4) -> DataFrame:
    wh, users, _ = _inputs(spark, root, run_date)
    return rec.eligible_candidates(users, wh.since_ms, min_level)


def active_follows(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    wh, users, follows = _inputs(spark, root, run_date)
    return rec.active_follows(follows, users, wh.since_ms)


def seed_fans(spark: SparkSession, root: str, run_date: str | None = None, min_level: int = 4) -> DataFrame:
    wh, users, follows = _inputs(spark, root, run_date)
    return rec.seed_fans(rec.active_seeds(users, wh.since_ms, min_level), follows)


def co_follow_paths(spark: SparkSession, root: str, run_date: str | None = None, min_level: int = 4) -> DataFrame:
    wh, users, follows = _inputs(spark, root, run_date)
    return rec.co_follow_paths(users, follows, wh.since_ms, min_level).drop("shard")


def overlap_counts(spark: SparkSession, root: str, run_date: str | None = None, min_level: int = 4) -> DataFrame:
    wh, users, follows = _inputs(spark, root, run_date)
    return rec.overlap_counts(rec.co_follow_paths(users, follows, wh.since_ms, min_level)).drop("shard")


def overlap_threshold(spark: SparkSession, root: str, run_date: str | None = None, num: int = 2) -> DataFrame:
    return rec.overlap_threshold(overlap_counts(spark, root, run_date), num)


def top_candidates(spark: SparkSession, root: str, run_date: str | None = None, num: int = 0, k: int = 30) -> DataFrame:
    wh, users, follows = _inputs(spark, root, run_date)
    return rec.recommend(users, follows, wh.since_ms, num=num, k=k).drop("shard")


def _ranked(wh: Warehouse, users: DataFrame, follows: DataFrame, min_level=4, num=2, k=30) -> DataFrame:
    return rec.recommend(users, follows, wh.since_ms, min_level, num, k)


def recommendation_lists(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    wh, users, follows = _inputs(spark, root, run_date)
    return rec.recommendation_lists(_ranked(wh, users, follows).drop("shard"))


def publishable_lists(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    return rec.publishable_lists(recommendation_lists(spark, root, run_date))


def recommend_and_export(wh: Warehouse, users: DataFrame, follows: DataFrame, n_files: int = 1,
                         min_level: int = 4, num: int = 2, k: int = 30) -> DataFrame:
    """Rank, write the window's ranked rows and its list file, and return the rows read back.

    The ranked rows are written once and both the list file and the returned
    rows are read from them, so the ranking runs once. Output for the same
    window replaces the earlier output.
    """
    ranked_path = wh.path(f"recommendations/window={wh.window_label}")
    _ranked(wh, users, follows, min_level, num, k).drop("shard").write.mode("overwrite").parquet(ranked_path)
    ranked = wh.spark.read.parquet(ranked_path)
    lists.export_recommendations(rec.recommendation_lists(ranked), wh.path(f"lists/window={wh.window_label}"), n_files)
    return ranked


def recommend(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
              min_level: int = 4, num: int = 2, k: int = 30) -> DataFrame:
    """Flagship: for each active host, the top ``k`` candidates by shared active fans.

    Also writes the window's list file, one text file of ``uid<TAB>candidates``.
    """
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    return recommend_and_export(wh, wh.users(), wh.follows(), 1, min_level, num, k)


def fan_recommendations(spark: SparkSession, root: str, run_date: str | None = None, min_level: int = 4, num: int = 2,
                        k: int = 30) -> DataFrame:
    """For each active fan, the hosts that stand highest in the lists of the hosts it follows."""
    wh, users, follows = _inputs(spark, root, run_date)
    return rec.fan_recommendations(_ranked(wh, users, follows, min_level, num, k), follows, rec.active_users(users, wh.since_ms), k)


def export_recommendations(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
                           n_files: int = 1) -> DataFrame:
    """Write the lists as text and return the written lines read back."""
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    ranked = _ranked(wh, wh.users(), wh.follows()).drop("shard")
    path = lists.export_recommendations(rec.recommendation_lists(ranked),
                                        wh.path("lists/export"), n_files)
    return spark.read.text(path).select(F.col("value").alias("line"))


def shard_seeds(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
                n: int = 20) -> DataFrame:
    """Write the week's seeds as ``n`` shard folders and read them all back."""
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    path = lists.shard_seeds(rec.active_seeds(wh.users(), wh.since_ms), wh.path("seeds"), n)
    return lists.read_seed_shards(spark, path)


def recommend_for_seeds(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
                        shards: list[int] | None = None, n: int = 20, one_job_per_shard: bool = False) -> DataFrame:
    """Two steps: write seed shards, then lists for the shards' seeds, used as given.

    ``shards`` limits step 2 to those shards; their output folders are replaced,
    also when they get no rows, and the others are left alone. Such a rerun reuses the window's
    finished seed files; a run over all shards selects the seeds anew. By default all selected shards run as one
    job: each seed's rows depend only on that seed, so one plan over all seeds
    gives the same rows as one plan per shard without scanning the edges once
    per shard. ``one_job_per_shard`` runs them one after another instead, for
    clusters where a long job is likely to lose executors.
    """
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    seeds_path = wh.path(f"seeds/window={wh.window_label}")
    if shards is None or not tables.path_exists(spark, f"{seeds_path}/_SUCCESS"):
        lists.shard_seeds(rec.active_seeds(wh.users(), wh.since_ms), seeds_path, n)
    selected = list(range(n)) if shards is None else list(shards)
    groups = [[s] for s in selected] if one_job_per_shard else [shards]
    ranked_path = wh.path(f"shard_recommendations/window={wh.window_label}")
    lists_path = wh.path(f"shard_lists/window={wh.window_label}")
    columns = "uid string, candidate_uid string, overlap long, rank int"
    tables.empty_partitions(spark, ranked_path, "shard", selected, columns)
    tables.empty_partitions(spark, lists_path, "shard", selected, "line string", "text")
    for group in groups:
        seeds = lists.read_seed_shards(spark, seeds_path, group)
        ranked = rec.recommend(wh.users(), wh.follows(), wh.since_ms, seeds=seeds)
        (
            ranked.select("uid", "candidate_uid", F.col("overlap").cast("long"), F.col("rank").cast("int"), "shard")
            .hint("rebalance", "shard")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("shard").parquet(ranked_path)
        )
        rows = spark.read.schema(f"{columns}, shard int").parquet(ranked_path)
        if group is not None:
            rows = rows.where(F.col("shard").isin(list(group)))
        lists.export_sharded(rec.recommendation_lists(rows), lists_path)
    rows = spark.read.schema(f"{columns}, shard int").parquet(ranked_path)
    if shards is not None:
        rows = rows.where(F.col("shard").isin(list(shards)))
    return rows.select("shard", "uid", "candidate_uid", "overlap", "rank")


def weekly_recommend(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Refresh the flags, write the users, then recommend on the refreshed users."""
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    users = refresh_flags(wh)
    return recommend_and_export(wh, users, wh.follows())


# Publishing.

def publish(wh: Warehouse, lists_df: DataFrame, client_factory=None) -> DataFrame:
    """Publish ``(uid, candidates)`` lists of two or more; return the store afterwards.

    With ``client_factory`` the entries are also sent to a live store from the
    executors, in batches of 5,000 keys; a failed write fails the job. The store
    contents after publishing are written as a new version of the store table, from the newest one.
    """
    entries = serving.serving_entries(rec.publishable_lists(lists_df))
    if client_factory is not None:
        serving.publish_entries(entries, client_factory, serving.BATCH_SIZE)
    return wh.write_store(serving.store_after_publish(wh.newest_store(), entries, wh.publish_at))


def weekly_publish(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
                   client_factory=None) -> DataFrame:
    """From the run date: window, recommend, export, publish; returns the store afterwards."""
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    ranked = recommend_and_export(wh, wh.users(), wh.follows())
    return publish(wh, rec.recommendation_lists(ranked), client_factory)


def imported_lists(wh: Warehouse, merge: bool = True) -> DataFrame:
    """Exported list lines as one publishable list per uid; rejects quarantined.

    With ``merge`` the lines are the union of all shard files. A uid with several publishable lines takes the highest
    shard, then the greatest line text.
    """
    lines = wh.table("list_lines")
    if merge:
        lines = lists.merge_shards(lines)
    quarantine(lists.list_rejects(lines), wh.path("quarantine/list"))
    publishable = rec.publishable_lists(lists.parse_list_lines(lines))
    return serving.newest_list_per_uid(publishable).select("uid", "candidates")


def publish_lists(spark: SparkSession, root: str, client_factory=None) -> DataFrame:
    """Serving entries ``(key, items, ttl_seconds)`` for the exported lists of two or more."""
    wh = Warehouse(spark, root)
    entries = serving.serving_entries(imported_lists(wh, merge=False))
    if client_factory is not None:
        serving.publish_entries(entries, client_factory, serving.BATCH_SIZE)
    return entries


def load_lists_to_store(spark: SparkSession, root: str, out_dir: str | None = None, client_factory=None) -> DataFrame:
    """Loader: merge the shards' list files and load them; returns the store afterwards."""
    wh = Warehouse(spark, root, out_dir=out_dir)
    return publish(wh, imported_lists(wh), client_factory)


def prune_served_lists(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
                       client_factory=None) -> DataFrame:
    """Take hosts who may no longer be recommended out of the served lists; returns the store afterwards.

    Lists left with fewer than two hosts are deleted, and no expiry changes. With ``client_factory``
    the changed and deleted keys are sent to a live store first; a failed write fails the job.
    """
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    eligible = rec.eligible_candidates(wh.newest_users(), wh.since_ms)
    staged = wh.path("staged/pruned")
    serving.prune_lists(wh.newest_store(), eligible, wh.publish_at).write.mode("overwrite").parquet(staged)
    pruned = spark.read.parquet(staged)
    if client_factory is not None:
        serving.publish_entries(serving.pruning_entries(pruned, wh.publish_at), client_factory, serving.BATCH_SIZE)
    after = pruned.where("kept is not null").select("key", F.col("kept").alias("items"), "expires_at")
    return wh.write_store(after)


def weekly_refresh(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
                   client_factory=None) -> DataFrame:
    """The whole week from raw inputs to the served lists.

    Graph from the topic (the streaming job, caught up), the daily jobs for the
    day before the run date, the flag refresh, the recommendation and the
    publishing, each writing its tables as new versions.
    """
    from cofollow.plans.graph import catch_up_follow_graph, write_graph
    from cofollow.plans.daily import refresh_day

    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    edges = write_graph(wh, *catch_up_follow_graph(wh))
    refresh_day(wh, wh.day)
    flagged = refresh_flags(wh)
    ranked = recommend_and_export(wh, flagged, edges)
    return publish(wh, rec.recommendation_lists(ranked), client_factory)
