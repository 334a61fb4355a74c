"""Follow graph from relation events: hand sequence, batch splits, replays and users."""

import datetime as dt
import json
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from cofollow.operators import graph as G
from cofollow.operators.users import ensure_users
from cofollow.sources import topic

MSG = topic.MESSAGE_SCHEMA


def payload(kind, follower, followee):
    return json.dumps({"followeruid": follower, "followuid": followee, "timestamp": 1769000000, "type": kind}).encode()


def hand_messages(spark):
    """Made-up topic records for the test; the last two are deliberately broken."""
    F_, U_ = topic.FOLLOW_TYPE, topic.UNFOLLOW_TYPE
    values = [
        payload(F_, "a", "b"), payload(F_, "a", "b"), payload(F_, "a", "c"), payload(U_, "a", "c"),
        payload(U_, "x", "y"), payload(U_, "b", "a"), payload(F_, "b", "a"), payload(F_, "d", "d"),
        json.dumps({"type": "user_login", "uid": "a"}).encode(), payload(F_, "e", ""), b"not json",
    ]
    start = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
    rows = [(0, i, "topic", start + dt.timedelta(seconds=i), b"k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG)


def edges(df):
    return sorted((r.follower_uid, r.followee_uid) for r in df.collect())


def test_hand_sequence(spark):
    msgs = hand_messages(spark)
    events = topic.follow_events(msgs)
    empty = spark.createDataFrame([], "follower_uid string, followee_uid string")
    assert edges(G.apply_edge_ops(empty, G.last_edge_op(events))) == [("a", "b"), ("b", "a"), ("d", "d")]
    users = ensure_users(spark.createDataFrame([], "uid string, last_active_ms bigint, level int, flag int"),
                         G.follow_event_ids(events))
    assert sorted(r.uid for r in users.collect()) == ["a", "b", "c", "d"]
    rejects = topic.topic_rejects(msgs).collect()
    assert sorted(r.reason for r in rejects) == ["payload is not a JSON object", "relation event lacks an id"]


def test_any_split_and_replay_give_the_same_graph(spark):
    msgs = hand_messages(spark)
    base = spark.createDataFrame([("a", "c"), ("x", "y"), ("q", "r")], "follower_uid string, followee_uid string")
    whole = edges(G.apply_edge_ops(base, G.last_edge_op(topic.follow_events(msgs))))
    for cut in (1, 4, 7):
        parts = [msgs.where(f"msg_offset < {cut}"), msgs.where(f"msg_offset >= {cut}")]
        per_batch = [G.last_edge_op(topic.follow_events(p)) for p in parts]
        folded = G.last_edge_op(reduce(DataFrame.unionByName, per_batch + per_batch))
        assert edges(G.apply_edge_ops(base, folded)) == whole
    assert ("q", "r") in whole and ("a", "c") not in whole and ("x", "y") not in whole


def test_last_event_uses_arrival_not_payload_time(spark):
    early, late = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 21, tzinfo=dt.timezone.utc)
    rows = [(1, 5, "t", late, None, payload(topic.UNFOLLOW_TYPE, "a", "b")),
            (0, 9, "t", early, None, payload(topic.FOLLOW_TYPE, "a", "b"))]
    last = G.last_edge_op(topic.follow_events(spark.createDataFrame(rows, MSG))).first()
    assert last.op == "unfollow" and last.msg_offset == 5


def test_ids_are_exact_text(spark):
    # Made-up payloads for the test: numeric ids, a padded id, an upper-case type, empty, null, invalid UTF-8.
    raw = [b'{"followeruid":700000000000000001,"followuid":0,"type":"user_relation_follow"}',
           b'{"followeruid":"a ","followuid":"b","type":"user_relation_follow"}',
           b'{"followeruid":"a","followuid":"b","type":"USER_RELATION_FOLLOW"}', b"", None, b"\xff\xfe"]
    rows = [(0, i, "t", dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc), None, v) for i, v in enumerate(raw)]
    msgs = spark.createDataFrame(rows, MSG)
    assert edges(topic.follow_events(msgs)) == [("700000000000000001", "0"), ("a ", "b")]
    assert [r.reason for r in topic.topic_rejects(msgs).collect()] == ["payload is not valid UTF-8"]
    assert topic.ingest_follow_events(msgs).count() == 3


def test_add_and_remove(spark):
    msgs = hand_messages(spark)
    events = topic.follow_events(msgs)
    base = spark.createDataFrame([("a", "c"), ("b", "a")], "follower_uid string, followee_uid string")
    assert edges(G.add_follows(base, events)) == [("a", "b"), ("a", "c"), ("b", "a"), ("d", "d")]
    assert edges(G.remove_follows(base, events)) == []


def apply_in_order(stored, events):
    """Apply events one at a time in arrival order, as a sequential consumer would."""
    edges = set(stored)
    for _, _, _, follower, followee, op in sorted(events, key=lambda e: (e[2], e[1], e[0])):
        if op == "follow":
            edges.add((follower, followee))
        else:
            edges.discard((follower, followee))
    return sorted(edges)


users = st.sampled_from(["a", "b", "c", "0", "a "])
event = st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(0, 5), users, users, st.sampled_from(["follow", "unfollow"]))


@settings(max_examples=15, deadline=None)
@given(stored=st.lists(st.tuples(users, users), max_size=6), events=st.lists(event, max_size=25,
       unique_by=lambda e: (e[0], e[1])), cut=st.integers(0, 30))
def test_fold_equals_sequential_application(spark, stored, events, cut):
    base = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
    rows = [(p, o, base + dt.timedelta(seconds=t), f, e, op) for p, o, t, f, e, op in events]
    schema = "msg_partition int, msg_offset bigint, msg_ts timestamp, follower_uid string, followee_uid string, op string"
    ev = spark.createDataFrame(rows, schema)
    follows = spark.createDataFrame(stored, "follower_uid string, followee_uid string")
    parts = [ev.where(f"msg_offset < {cut}"), ev.where(f"msg_offset >= {cut}")]
    folded = G.last_edge_op(reduce(DataFrame.unionByName, [G.last_edge_op(p) for p in parts]))
    assert edges(G.apply_edge_ops(follows, folded)) == apply_in_order(stored, events)


def test_unfollows_are_grouped_before_the_join(spark):
    pairs = spark.createDataFrame([("a", "b"), ("c", "d")], "follower_uid string, followee_uid string")
    events = spark.createDataFrame([("a", "b", "unfollow")] * 3, "follower_uid string, followee_uid string, op string")
    left = G.remove_follows(pairs, events)
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # edges and unfollows
    assert [tuple(r) for r in left.collect()] == [("c", "d")]
