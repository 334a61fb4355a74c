"""Histories continued part by part equal those built at once, and simple replays of the same rows."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cofollow.operators import history as ops
from cofollow.plans import graph, history
from compare import multiset

START = datetime(2026, 1, 1)
EVENTS = "follower_uid string, followee_uid string, op string, msg_ts timestamp, msg_offset long, msg_partition int"


def replayed(stored, events):
    """Periods of every pair, from walking its events in order."""
    periods = {pair: [[None, None]] for pair in stored}
    for follower, followee, op, ts, _, _ in sorted(events, key=lambda e: (e[3], e[4], e[5])):
        known = periods.setdefault((follower, followee), [])
        is_open = bool(known) and known[-1][1] is None
        if op == "follow" and not is_open:
            known.append([ts, None])
        elif op == "unfollow" and is_open:
            known[-1][1] = ts
    return multiset((*pair, i + 1, a, b) for pair, known in periods.items() for i, (a, b) in enumerate(known))


@pytest.mark.parametrize("seed", range(3))
def test_follow_periods_continue_and_equal_a_replay(spark, seed):
    r = random.Random(seed)
    people = ["a", "b", "A", ""]
    events = [(r.choice(people), r.choice(people), r.choice(["follow", "unfollow"]), START + timedelta(minutes=r.randrange(60)), i, i % 2)
              for i in range(150)]
    events += r.sample(events, 30)  # redelivered records
    stored = [("a", "b"), ("a", "b"), ("b", "b")]
    latest = ops.stored_periods(spark.createDataFrame(stored, "follower_uid string, followee_uid string"))
    older = spark.createDataFrame([], f"{ops.PERIODS}, newest boolean")
    for low, high in ((0, 20), (20, 21), (21, 60)):
        part = [e for e in events if START + timedelta(minutes=low) <= e[3] < START + timedelta(minutes=high)]
        periods = spark.createDataFrame(ops.follow_periods(latest, spark.createDataFrame(part, EVENTS)).collect(), older.schema)
        older = older.unionByName(periods.where("not newest"))
        latest = periods.where("newest").drop("newest")
    columns = ["follower_uid", "followee_uid", "period", "followed_at", "unfollowed_at"]
    got = latest.unionByName(older.drop("newest")).select(*columns).collect()
    assert multiset(got) == replayed(set(stored), events)


def test_follow_history_goes_on_with_later_records(spark, sf001, tmp_path):
    topic = spark.read.parquet(f"{sf001}/relation_messages.parquet")
    middle = topic.agg(F.percentile_approx(F.unix_micros("msg_ts"), 0.5)).first()[0]
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    spark.read.parquet(f"{sf001}/graph_follows.parquet").write.parquet(f"{root}/graph_follows.parquet")
    for part in (F.unix_micros("msg_ts") <= middle, F.unix_micros("msg_ts") > middle, F.lit(True)):
        topic.where(part).write.mode("overwrite").parquet(f"{root}/relation_messages.parquet")
        continued = history.follow_history(spark, root, out_dir=out)
    whole = history.follow_history(spark, sf001)
    assert multiset(continued.collect()) == multiset(whole.select(*continued.columns).collect())
    edges = multiset(graph.rebuild_follow_graph(spark, sf001).collect())
    now = whole.where("unfollowed_at is null").select("follower_uid", "followee_uid")
    assert multiset(now.collect()) == edges
    assert multiset(history.follows_at(whole, datetime(2100, 1, 1)).collect()) == edges


def test_level_dumps_merge_in_any_order(spark, sf001, tmp_path):
    whole = history.level_history(spark, sf001)
    days = [r[0] for r in spark.read.parquet(f"{sf001}/level_lines.parquet").select("day").distinct().orderBy(F.desc("day")).collect()]
    for day in [*days, days[0]]:
        merged = history.level_history(spark, sf001, out_dir=str(tmp_path), days=[day])
    assert multiset(merged.collect()) == multiset(whole.collect())


def test_a_late_dump_splits_a_level_period(spark):
    at = [START + timedelta(days=i) for i in range(4)]
    points = [("u", at[0], 3), ("u", at[2], 3), ("u", at[1], 5), ("u", at[1], 4), ("v", at[3], 1)]
    frame = ops.level_points(spark.createDataFrame(points, "uid string, updated_at timestamp, level int"))
    assert multiset(ops.level_periods(frame).collect()) == multiset(
        [("u", 3, at[0], at[1]), ("u", 5, at[1], at[2]), ("u", 3, at[2], None), ("v", 1, at[3], None)]
    )
