"""Jobs run again and again in one output folder: nothing is lost and nothing old stays."""

import json

import pytest
from pyspark.sql import functions as F

from cofollow.functions.dates import normalize_epochs
from cofollow.operators import recommend as rec
from cofollow.operators import users
from cofollow.plans import daily, weekly

DAY_MS = 86_400_000
FEB_1 = 1_769_904_000_000


@pytest.fixture()
def root(spark, tmp_path):
    """Made-up tables: five hosts, each followed by the same four active fans."""
    hosts, fans = [f"h{i}" for i in range(5)], [f"f{i}" for i in range(4)]
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    save("graph_users", [(u, FEB_1 - DAY_MS, 20, 1) for u in hosts + fans], "uid string, last_active_ms long, level int, flag int")
    save("graph_follows", [(f, h) for f in fans for h in hosts], "follower_uid string, followee_uid string")
    lines = [(f"202602{d:02}", json.dumps({"uid": f"h{d}", "UnixtimeStamp": str(FEB_1 + (d - 1) * DAY_MS + 5)})) for d in (1, 2)]
    save("activity_lines", [*lines, ("20260131", '{"uid": "h0", "UnixtimeStamp": "1769800000000"}'), ("20260201", "{")], "day string, line string")
    ratings = [(f"202601{d:02}", json.dumps({"uid": "h1", "rating": "A", "timestamp": 1767225600 + d * 86400, "id": "1", "type": 1})) for d in range(1, 32)]
    save("rating_lines", [*ratings, ("20260201", "{}")], "day string, line string")
    return str(tmp_path)


def test_flag_refresh_between_daily_jobs_keeps_both(spark, root, out_dir):
    daily.daily_activity(spark, root, run_date="2026-02-01", out_dir=out_dir)
    weekly.weekly_flags(spark, root, run_date="2026-02-01", out_dir=out_dir)
    daily.daily_activity(spark, root, run_date="2026-02-02", out_dir=out_dir)
    users = {r.uid: r for r in daily.daily_activity(spark, root, run_date="2026-02-03", out_dir=out_dir).collect()}
    assert users["h1"].last_active_ms == FEB_1 + 5 and users["h2"].last_active_ms == FEB_1 + DAY_MS + 5
    assert {u for u, r in users.items() if r.flag == 1} == {"h1"}


def test_missing_day_fails_unless_allowed(spark, root, out_dir):
    with pytest.raises(FileNotFoundError, match="20260205"):
        daily.daily_activity(spark, root, day="20260205", run_date="2026-02-06", out_dir=out_dir)
    assert daily.daily_activity(spark, root, day="20260205", run_date="2026-02-06", out_dir=out_dir, allow_missing=True).count() == 9


def test_seed_shards_follow_a_host_that_became_inactive(spark, root, out_dir):
    first = weekly.recommend_for_seeds(spark, root, run_date="2026-02-02", out_dir=out_dir)
    assert {r.uid for r in first.collect()} == {f"h{i}" for i in range(5)}
    users = spark.read.parquet(f"{root}/graph_users.parquet").withColumn("last_active_ms", F.when(F.col("uid") == "h3", 0).otherwise(F.col("last_active_ms")))
    rows = users.collect()
    spark.createDataFrame(rows, users.schema).write.mode("overwrite").parquet(f"{root}/graph_users.parquet")
    second = weekly.recommend_for_seeds(spark, root, run_date="2026-02-02", out_dir=out_dir)
    assert {r.uid for r in second.collect()} == {"h0", "h1", "h2", "h4"}
    empty = [s for s in range(20) if s not in {r.shard for r in second.collect()}][:1]
    assert weekly.recommend_for_seeds(spark, root, run_date="2026-02-02", out_dir=out_dir, shards=empty).count() == 0


def test_busy_fan_is_split_without_changing_the_overlaps(spark, root, monkeypatch):
    whole = weekly.overlap_counts(spark, root, run_date="2026-02-02").collect()
    monkeypatch.setattr(rec, "USERS_PER_PART", 2)
    split = weekly.overlap_counts(spark, root, run_date="2026-02-02").collect()
    assert sorted(whole) == sorted(split) and len(whole) == 20


def test_epoch_no_timestamp_can_hold_is_null(spark):
    df = spark.createDataFrame([("9" * 19,), ("1769904000",), ("99999999999",)], "t string")
    assert [r.o for r in normalize_epochs(df, "t", "o").collect()][:2] == [None, "2026-02-01 00:00:00"]


def test_jobs_give_the_same_users_in_any_order(spark, root, tmp_path):
    jobs = {
        "first day": lambda out: daily.daily_activity(spark, root, day="20260201", run_date="2026-02-02", out_dir=out),
        "second day": lambda out: daily.daily_activity(spark, root, day="20260202", run_date="2026-02-03", out_dir=out),
        "flags": lambda out: weekly.weekly_flags(spark, root, run_date="2026-02-01", out_dir=out),
        "backfill": lambda out: daily.backfill_activity_keep_latest(spark, root, "20260131", "20260202", out_dir=out),
        "first day again": lambda out: daily.daily_activity(spark, root, day="20260201", run_date="2026-02-02", out_dir=out),
    }
    results = []
    for i, order in enumerate((list(jobs), list(jobs)[::-1], ["flags", "second day", "backfill", "first day", "first day again"])):
        for name in order:
            users = jobs[name](str(tmp_path / f"run{i}"))
        results.append(sorted(map(tuple, users.collect()), key=str))
    assert results[0] == results[1] == results[2]
    found = {u: (ms, flag) for u, ms, _, flag in results[0]}
    assert (found["h1"], found["h2"]) == ((FEB_1 + 5, 1), (FEB_1 + DAY_MS + 5, 0))


def test_late_day_changes_only_users_no_later_day_set(spark, tmp_path):
    stored = spark.createDataFrame(
        [("a", 9, 5, 1, "20260202", "20260131"), ("b", 9, 5, 0, "20260131", "20260202"), ("c", 9, 5, None, None, None)],
        "uid string, last_active_ms long, level int, flag int, active_day string, level_day string",
    )
    activity = spark.createDataFrame([(u, ms) for u in "abcd" for ms in (3, 4)], "uid string, active_ms long")
    levels = spark.createDataFrame([(u, 7, "2026-02-01 10:00:00") for u in "abcd"], "uid string, level int, t string").selectExpr("uid", "level", "cast(t as timestamp) updated_at")
    got = {r.uid: tuple(r)[1:] for r in users.merge_day(stored, "20260201", activity, levels).collect()}
    assert got == {
        "a": (9, 7, 1, "20260202", "20260201"), "b": (4, 5, 0, "20260201", "20260202"),
        "c": (4, 7, None, "20260201", "20260201"), "d": (4, 7, None, "20260201", "20260201"),
    }


def test_pruning_keeps_the_lists_just_published(spark, root, out_dir):
    at = "2026-02-02"
    spark.createDataFrame([], "key string, items array<string>, expires_at timestamp").write.parquet(f"{root}/served_lists.parquet")
    published = weekly.weekly_publish(spark, root, run_date=at, out_dir=out_dir).collect()
    pruned = weekly.prune_served_lists(spark, root, run_date=at, out_dir=out_dir).collect()
    assert len(published) == 5 and sorted(pruned) == sorted(published)
    assert sorted(weekly.prune_served_lists(spark, root, run_date=at, out_dir=out_dir).collect()) == sorted(published)
