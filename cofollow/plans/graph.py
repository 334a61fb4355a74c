"""Follow-graph jobs: the event operators as batch jobs, the batch rebuild, and the stream.

``rebuild_follow_graph`` and ``maintain_follow_graph`` give the same edges and
users: the first folds every retained record in one batch plan, the second
consumes the topic as a stream, batch by batch, with saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofollow import tables
from cofollow.operators import graph as graph_ops
from cofollow.operators.users import ensure_users as ensure_op
from cofollow.plans.warehouse import Warehouse
from cofollow.sources import topic
from cofollow.sources.rejects import quarantine
from cofollow.streaming import follow_graph as stream
from cofollow.streaming import trending


def _events(wh: Warehouse) -> DataFrame:
    return topic.follow_events(wh.table("relation_messages"))


def last_edge_op(spark: SparkSession, root: str) -> DataFrame:
    return graph_ops.last_edge_op(_events(Warehouse(spark, root)))


def ensure_users(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ensure_op(wh.users(), graph_ops.follow_event_ids(_events(wh)))


def add_follows(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return graph_ops.add_follows(wh.follows(), _events(wh))


def remove_follows(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return graph_ops.remove_follows(wh.follows(), _events(wh))


def rebuild_follow_graph(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Edges and users from the stored graph and every retained record, as new versions.

    Returns the edges read back; the users are under ``users`` in the output folder.
    """
    wh = Warehouse(spark, root, out_dir=out_dir)
    decoded = stage_topic(wh)
    quarantine(topic.rejects_of(decoded), wh.path("quarantine/follow"))
    events = topic.events_of(decoded)
    users = ensure_op(wh.newest_users(), graph_ops.follow_event_ids(events))
    return write_graph(wh, graph_ops.apply_edge_ops(wh.follows(), graph_ops.last_edge_op(events)), users)


def stage_topic(wh: Warehouse) -> DataFrame:
    """Decode the topic once into a narrow staged table that the graph steps and the
    reject report all read, so the largest table is parsed a single time."""
    path = wh.path("staged/topic")
    topic.decode_messages(wh.table("relation_messages")).write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def catch_up_follow_graph(wh: Warehouse, compact_every: int = 20) -> tuple[DataFrame, DataFrame]:
    """Run the follow-graph stream over the topic until caught up; returns (edges, users)."""
    messages = stream.read_topic_stream(wh.spark, wh.table_glob("relation_messages"))
    state = wh.path("follow_graph")
    writer = stream.maintain_follow_graph(messages, state, wh.path("checkpoints/follow_graph"), compact_every)
    stream.run_until_caught_up(writer)
    stream.fold_unread(wh.table("relation_messages"), state, stream.fold_records)
    return stream.current_edges(wh.spark, state, wh.follows()), stream.current_users(wh.spark, state, wh.newest_users())


def write_graph(wh: Warehouse, edges: DataFrame, users: DataFrame) -> DataFrame:
    """Write the graph as new versions, which the daily steps start from; returns the edges read back."""
    wh.write_users(users)
    version = tables.next_version(wh.spark, wh.path("follows"))
    return wh.spark.read.parquet(tables.write_version(edges, wh.path("follows"), version))


def maintain_follow_graph(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Consume the topic as a stream from its earliest record; write edges and users, return the edges."""
    wh = Warehouse(spark, root, out_dir=out_dir)
    return write_graph(wh, *catch_up_follow_graph(wh))


def follow_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the topic's follow and unfollow events to a table; returns it, one row per record."""
    wh = Warehouse(spark, root, out_dir=out_dir)
    messages = stream.read_topic_stream(spark, wh.table_glob("relation_messages"))
    events = stream.follow_stream(messages)
    out = wh.path("follow_events")
    writer = stream.write_follow_events(events, messages, out, wh.path("checkpoints/follow_events"))
    stream.run_until_caught_up(writer)
    stream.fold_unread(wh.table("relation_messages"), out, stream.write_events)
    return stream.read_follow_events(spark, out)


def trending_hosts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the topic from its earliest record into hourly lists of the hosts who gained the most followers.

    Run again with the same output folder, it reads only new records and corrects the hours they belong to.
    """
    wh = Warehouse(spark, root, out_dir=out_dir)
    messages = stream.read_topic_stream(wh.spark, wh.table_glob("relation_messages"))
    folder = wh.path("trending_hosts")
    stream.run_until_caught_up(trending.maintain_trending_hosts(messages, folder, wh.path("checkpoints/trending_hosts")))
    stream.fold_unread(wh.table("relation_messages"), folder, trending.fold_follows)
    return trending.current_lists(wh.spark, folder)
