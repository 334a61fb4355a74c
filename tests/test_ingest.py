"""Readers: hand cases for every rule, and every stored row accepted or rejected."""

import json

import pytest
from pyspark.sql import functions as F

from cofollow.operators.users import upsert_activity, upsert_levels
from cofollow.sources import  lists, topic
from cofollow.sources.rejects import rejected_records

LINES = "day string, line string"
USERS = "uid string, last_active_ms bigint, level int, flag int"


def level_line(uid=" 7 ", level="15", updated="2024-01-30 00:00:00", tail="0\t1"):
    return "\t".join(["1", uid, "500", level, "2023-06-01 08:00:00", updated, tail])


def test_level_upsert_latest_update_wins(spark):
    users = spark.createDataFrame([("a", 5, 10, 1)], USERS)
    upd = spark.createDataFrame(
        [("a", 3, "2026-01-30 10:00:00"), ("a", 12, "2026-01-30 09:00:00"), ("b", 4, "2026-01-30 10:00:00"),
         ("b", 6, "2026-01-30 10:00:00")], "uid string, level int, t string",
    ).select("uid", "level", F.to_timestamp("t").alias("updated_at"))
    out = sorted(tuple(r) for r in upsert_levels(users, upd).collect())
    assert out == [("a", 5, 3, 1), ("b", None, 6, None)]


def test_upsert_is_idempotent(spark):
    users = spark.createDataFrame([("u1", 500, 4, 1), ("u9", None, 2, None)], USERS)
    batch = spark.createDataFrame([("d", "u1", 100), ("d", "u2", 7)], "day string, uid string, active_ms bigint")
    once = upsert_activity(users, batch)
    twice = upsert_activity(once, batch)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_list_lines(spark):
    # Made-up list lines for the test, some deliberately malformed.
    raw = ["h1\tc1,c2", "h2 c1,c2", "h3\tc1\tx", "", "h4\tc1,c2\r", "h5\t", "h6\tc1"]
    lines = spark.createDataFrame([(3, x) for x in raw], "shard int, line string")
    got = {r.uid: list(r.candidates) for r in lists.import_recommendations(lines).collect()}
    assert got == {"h1": ["c1", "c2"], "h4": ["c1", "c2\r"], "h5": [""], "h6": ["c1"]}
    assert lists.list_rejects(lines).count() == 3


def test_latest_level_update_at_the_edges_of_time_and_level(spark):
    import datetime as dt

    from cofollow.operators.users import latest_level_updates

    rows = [
        ("a", 5, dt.datetime(2026, 1, 1, 10)), ("a", 7, dt.datetime(2026, 1, 1, 9)),
        ("b", -3, dt.datetime(1960, 1, 1)), ("b", 2147483647, dt.datetime(1960, 1, 1)),
        ("c", -2147483648, dt.datetime(9999, 12, 31, 23, 59, 59)), ("c", 0, dt.datetime(1, 1, 1)),
        ("d", 1, dt.datetime(2026, 1, 1)), ("d", -1, dt.datetime(2026, 1, 1)),
        ("e", 3, dt.datetime(2026, 1, 1, 0, 0, 0, 1)), ("e", 9, dt.datetime(2026, 1, 1)),
    ]
    out = latest_level_updates(spark.createDataFrame(rows, "uid string, level int, updated_at timestamp"))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("a", 5), ("b", 2147483647), ("c", -2147483648), ("d", 1), ("e", 3),
    ]
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()


def test_ids_keep_every_digit_and_types_are_strings(spark):
    # Made-up topic payloads for the test.
    payloads = ['{"type":"user_relation_follow","followeruid":123456789012345678,"followuid":"0"}', '{"type":5,"followeruid":null}']
    rows = [(0, i, "t", None, None, bytearray(p, "utf-8")) for i, p in enumerate(payloads)]
    events = topic.ingest_follow_events(spark.createDataFrame(rows, topic.MESSAGE_SCHEMA)).orderBy("msg_offset").collect()
    assert [(r.type, r.follower_uid, r.followee_uid) for r in events] == [
        ("user_relation_follow", "123456789012345678", "0"), (None, None, None),
    ]


def test_a_record_type_is_read_once_and_only_from_a_json_string(spark, capsys):
    values = [b'{"type":"user_relation_follow","followeruid":"a","followuid":7}', b'{"type":5,"followeruid":"a"}', b'{"followuid":"b"}', b"5"]
    rows = [(0, i, "t", None, None, bytearray(v)) for i, v in enumerate(values)]
    decoded = topic.decode_messages(spark.createDataFrame(rows, topic.MESSAGE_SCHEMA)).drop("reject", "payload")
    got = [(r.parsed, r.type, r.follower_uid, r.followee_uid, r.op) for r in decoded.orderBy("msg_offset").collect()]
    assert got == [(True, "user_relation_follow", "a", "7", "follow"), (True, None, "a", None, None), (True, None, None, "b", None), (False, None, None, None, None)]
    decoded.explain()
    assert capsys.readouterr().out.count("try_variant_get(") == 1
