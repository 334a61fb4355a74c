"""The follow-graph stream equals the batch rebuild, whatever the micro-batches, also when replayed."""

import os

from pyspark.sql import functions as F

from cofollow.operators import graph as G
from cofollow.operators.users import ensure_users
from cofollow.sources import topic
from cofollow.streaming import follow_graph as S


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch(spark, sf001, tmp_path):
    msgs = spark.read.parquet(f"{sf001}/relation_messages.parquet")
    follows = spark.read.parquet(f"{sf001}/graph_follows.parquet")
    users = spark.read.parquet(f"{sf001}/graph_users.parquet")
    source = str(tmp_path / "topic")
    msgs.repartition(5, "msg_offset").write.parquet(source)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    stream = S.read_topic_stream(spark, source, max_files_per_trigger=2)
    S.run_until_caught_up(S.maintain_follow_graph(stream, state, ckpt, compact_every=2))
    assert len([d for d in os.listdir(f"{state}/ops") if d.startswith("batch=")]) >= 3
    assert any(d.startswith("v=") for d in os.listdir(f"{state}/ids_delta"))
    events = topic.follow_events(msgs)
    expected = G.apply_edge_ops(follows, G.last_edge_op(events))
    assert rows(S.current_edges(spark, state, follows)) == rows(expected)
    expected_users = ensure_users(users, G.follow_event_ids(events))
    assert rows(S.current_users(spark, state, users)) == rows(expected_users)
    assert S.stream_rejects(spark, state).count() == topic.topic_rejects(msgs).count()

    # Replaying the whole topic into the same state (a fresh checkpoint) changes nothing.
    again = S.read_topic_stream(spark, source, max_files_per_trigger=3)
    S.run_until_caught_up(S.maintain_follow_graph(again, state + "-replay", str(tmp_path / "ckpt2"), compact_every=3))
    folded = G.last_edge_op(
        S._edge_ops(spark, state).unionByName(S._edge_ops(spark, state + "-replay"))
    )
    assert rows(G.apply_edge_ops(follows, folded)) == rows(expected)


def test_restart_resumes_from_saved_progress(spark, sf001, tmp_path):
    msgs = spark.read.parquet(f"{sf001}/relation_messages.parquet")
    follows = spark.read.parquet(f"{sf001}/graph_follows.parquet")
    source = str(tmp_path / "topic")
    msgs.repartition(4, "msg_partition").write.parquet(source)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def first_two(batch, batch_id):
        if batch_id >= 2:
            raise RuntimeError("stopped")
        S.apply_batch(batch, batch_id, state, compact_every=2)

    q = S.read_topic_stream(spark, source, max_files_per_trigger=1).writeStream.option(
        "checkpointLocation", ckpt).foreachBatch(first_two).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    except Exception:
        pass
    S.run_until_caught_up(S.maintain_follow_graph(S.read_topic_stream(spark, source, max_files_per_trigger=1), state, ckpt, 2))
    expected = G.apply_edge_ops(follows, G.last_edge_op(topic.follow_events(msgs)))
    assert rows(S.current_edges(spark, state, follows)) == rows(expected)


def test_follow_event_stream(spark, sf001, tmp_path):
    msgs = spark.read.parquet(f"{sf001}/relation_messages.parquet")
    source = str(tmp_path / "topic")
    msgs.repartition(3).write.parquet(source)
    stream = S.read_topic_stream(spark, source, max_files_per_trigger=1)
    out = str(tmp_path / "events")
    S.run_until_caught_up(S.write_follow_events(S.follow_stream(stream), stream, out, str(tmp_path / "ckpt")))
    got = S.read_follow_events(spark, out)
    assert rows(got) == rows(topic.route_follow_events(topic.ingest_follow_events(msgs)).select(*S.EVENT_COLUMNS))


def test_deltas_and_full_folds_cover_every_batch(spark, sf001, tmp_path):
    msgs = spark.read.parquet(f"{sf001}/relation_messages.parquet")
    follows = spark.read.parquet(f"{sf001}/graph_follows.parquet")
    users = spark.read.parquet(f"{sf001}/graph_users.parquet")
    state = str(tmp_path / "state")
    parts = [msgs.where(F.pmod(F.col("msg_offset"), F.lit(9)) == i) for i in range(9)]
    for batch_id, part in enumerate(parts):
        S.apply_batch(part, batch_id, state, compact_every=2, merge_every=2)
    # Deltas after batches 1 and 5, full folds after 3 and 7, batch 8 on its own.
    assert sorted(os.listdir(f"{state}/ops_delta")) == ["v=000000000001", "v=000000000005"]
    assert sorted(os.listdir(f"{state}/ops_base")) == ["v=000000000003", "v=000000000007"]
    for below in (1, 2, 4, 6, 9):
        seen = msgs.where(F.pmod(F.col("msg_offset"), F.lit(9)) < below)
        got = S._edge_ops(spark, state, below=None if below == 9 else f"{below:012d}")
        assert rows(got) == rows(G.last_edge_op(topic.follow_events(seen))), below
    events = topic.follow_events(msgs)
    assert rows(S.current_edges(spark, state, follows)) == rows(G.apply_edge_ops(follows, G.last_edge_op(events)))
    assert rows(S.current_users(spark, state, users)) == rows(ensure_users(users, G.follow_event_ids(events)))

    # A batch retried after a crash rewrites its own folders and reads only older ones.
    S.apply_batch(parts[7], 7, state, compact_every=2, merge_every=2)
    assert rows(S.current_edges(spark, state, follows)) == rows(G.apply_edge_ops(follows, G.last_edge_op(events)))
