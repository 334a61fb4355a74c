"""Hourly lists are corrected by late records and do not depend on how the topic is cut."""

import json
from datetime import datetime

from cofollow.plans import graph
from cofollow.sources.topic import MESSAGE_SCHEMA
from cofollow.streaming import follow_graph, trending
from compare import multiset

HOUR = 1769900400  # 2026-01-31 23:00 UTC


def record(offset, host, fan, ts, kind="user_relation_follow"):
    """A made-up topic record."""
    value = json.dumps({"type": kind, "followuid": host, "followeruid": fan, "timestamp": ts}).encode()
    return (0, offset, "events", datetime(2026, 2, 1), None, value)


def test_late_records_correct_their_hour(spark, tmp_path):
    folder = str(tmp_path / "state")
    batches = [
        [record(0, "a", "x", HOUR), record(1, "b", "x", HOUR + 3599), record(2, "b", "y", str(HOUR)), record(3, "a", "z", HOUR + 3600)],
        [record(4, "c", "x", HOUR + 7200), record(5, "a", "y", -1), record(6, "a", "y", 1.5), record(7, "a", "y", None)],
        # Late, repeated and odd: only two new fans of a count.
        [record(8, "a", "y", HOUR + 5), record(9, "a", "v", HOUR), record(0, "a", "x", HOUR), record(10, "b", "v", HOUR, "user_relation_unfollow")],
    ]
    for i in (0, 1, 2, 2):  # the last batch is retried
        trending.fold_follows(spark.createDataFrame(batches[i], MESSAGE_SCHEMA), follow_graph.batch_tag(i), folder)
        if i == 0:
            first = trending.current_lists(spark, folder).where("rank = 1").orderBy("hour").collect()
            assert [(r.uid, r.new_fans) for r in first] == [("b", 2), ("a", 1)]
    got = trending.current_lists(spark, folder).orderBy("hour", "rank").collect()
    assert [(r.uid, r.new_fans, r.rank) for r in got] == [("a", 3, 1), ("b", 2, 2), ("a", 1, 1), ("c", 1, 1)]


def test_lists_do_not_depend_on_the_batches(spark, sf001, tmp_path):
    topic = spark.read.parquet(f"{sf001}/relation_messages.parquet")
    folder = str(tmp_path / "state")
    for i in range(3):
        trending.fold_follows(topic.where(f"pmod(xxhash64(msg_offset), 3) = {i}"), follow_graph.batch_tag(i), folder)
    whole = graph.trending_hosts(spark, sf001)
    assert multiset(trending.current_lists(spark, folder).collect()) == multiset(whole.collect())
