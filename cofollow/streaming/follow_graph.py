"""Structured Streaming job that keeps the follow graph current from the event topic.

The topic is read from its earliest record on first start (Kafka, or a folder
of Parquet records with the same columns). Each micro-batch is decoded and
routed like the batch readers, then reduced to the last event of every pair it
touches. Because "last event per pair" is a maximum, the graph after any number
of batches is the fold of the stored edges with all batch results, whatever
the batch boundaries, and replaying a batch changes nothing.

State lives in a folder the caller names (under the cluster's checkpoint
folder), in versions named by batch id:

- ``ops/batch=<id>``: the batch's last event per pair, unfollows included;
- ``ids/batch=<id>``: ids at either end of the batch's follow events;
- ``rejects/batch=<id>``: the batch's rejected records;
- ``positions/v=<id>``: per topic partition, the newest record read up to that batch;
- ``ops_delta/v=<id>`` and ``ids_delta/v=<id>``: every ``compact_every``
  batches, the fold of the batches since the previous compaction;
- ``ops_base/v=<id>`` and ``ids_base/v=<id>``: every ``compact_every *
  merge_every`` batches, the fold of everything up to ``<id>`` (last event per
  pair, distinct ids), so readers open a bounded number of folders and the
  full state is rewritten only now and then.

A batch writes only its own folders (overwrite, so a retry replaces a partial
attempt) and its compaction reads only versions of earlier batches plus its
own in-memory result, so a retried batch never reads its own output. No
watermark is used: edges never expire, and no state is kept in the stream. A
running stream deletes its own folders once they are covered by the full fold
before the newest one, so their number stays bounded and readers are not disturbed.

A file source knows files by name and ignores records added under a name it has
seen. ``fold_unread`` finds them by their positions and folds them as a batch of
their own, named after the stream's newest one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cofollow import tables
from cofollow.operators.graph import apply_edge_ops, follow_event_ids, last_edge_op
from cofollow.operators.users import ensure_users
from cofollow.sources.topic import MESSAGE_SCHEMA, decode_messages, events_of, follow_events, rejects_of

POSITIONS = "msg_partition int, newest_offset long"
EVENT_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "follower_uid", "followee_uid", "op"]


def batch_tag(batch_id: int) -> str:
    return f"{batch_id:012d}"


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_servers: str | None = None,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """The topic as a stream of raw records with the ``MESSAGE_SCHEMA`` columns.

    With ``kafka_servers`` and ``topic`` it subscribes from the earliest offsets
    (needs the Kafka connector on the classpath); otherwise it reads Parquet
    record files appearing under ``path``.

    Relation records are keyed by the followed user, so the topic partition of
    a popular host holds far more records than the others. By default Kafka
    gives each topic partition one task; ``min_partitions`` (default: twice the
    session's shuffle partitions) makes Spark split large topic partitions into
    several offset ranges, so no task reads a hot partition alone.
    ``max_offsets_per_trigger`` bounds the size of one micro-batch.

    The stream fails if the topic dropped records before they were read, since the graph would
    miss their follows. ``fail_on_data_loss=False`` goes on with what is left.
    """
    if kafka_servers:
        if min_partitions is None:
            min_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .option("minPartitions", str(min_partitions))
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("topic").alias("msg_topic"),
            F.col("timestamp").alias("msg_ts"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def follow_stream(messages: DataFrame) -> DataFrame:
    """Routed follow and unfollow events of a record stream (copies not yet removed)."""
    return follow_events(messages, dedupe=False).select(*EVENT_COLUMNS)


def write_follow_events(events_stream: DataFrame, messages_stream: DataFrame | None, out_dir: str, checkpoint: str):
    """Sink for ``follow_stream``: each batch's distinct events to ``events/batch=<id>``.

    Rejected records of the same batch go to ``rejects/batch=<id>`` when the raw
    stream is given. Read the result with ``read_follow_events``.
    """
    source = messages_stream if messages_stream is not None else events_stream

    def handle(batch: DataFrame, batch_id: int) -> None:
        if messages_stream is not None:
            write_events(batch, batch_tag(batch_id), out_dir)
        else:
            batch.distinct().write.mode("overwrite").parquet(f"{out_dir}/events/batch={batch_tag(batch_id)}")

    return source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


def write_events(records: DataFrame, tag: str, out_dir: str) -> None:
    """Write the events, rejects and positions of some raw records as batch ``tag``."""
    decoded = decode_messages(records).persist()
    try:
        events_of(decoded, dedupe=True).write.mode("overwrite").parquet(f"{out_dir}/events/batch={tag}")
        rejects_of(decoded).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={tag}")
        write_positions(decoded, tag, out_dir)
    finally:
        decoded.unpersist()


def _read_positions(spark: SparkSession, folder: str, below: str | None = None) -> DataFrame:
    none = spark.createDataFrame([], POSITIONS)
    return tables.read_latest(spark, f"{folder}/positions", base=none, below=below, schema=POSITIONS)


def write_positions(records: DataFrame, tag: str, folder: str) -> None:
    """Write the newest offset per topic partition after batch ``tag``; written last, it marks the batch as done."""
    own = records.select("msg_partition", F.col("msg_offset").alias("newest_offset"))
    newest = _read_positions(records.sparkSession, folder, below=tag).unionByName(own)
    positions = newest.groupBy("msg_partition").agg(F.max("newest_offset").alias("newest_offset"))
    tables.write_version(positions.coalesce(1), f"{folder}/positions", tag)


def fold_unread(topic: DataFrame, folder: str, fold: Callable[[DataFrame, str, str], object]) -> bool:
    """Pass records of ``topic`` that no batch in ``folder`` has read to ``fold(records, tag, folder)``.

    Call it when the stream has caught up. Records are told by their offset, which only grows within a
    topic partition. Returns whether there were any.
    """
    spark = topic.sparkSession
    read = F.coalesce(F.col("msg_offset") <= F.col("newest_offset"), F.lit(False))
    unread = topic.join(_read_positions(spark, folder), "msg_partition", "left").where(~read).select(*topic.columns)
    if unread.isEmpty():
        return False
    batch, _, extra = (tables.latest_version(spark, f"{folder}/positions") or "").partition(".")
    fold(unread, f"{batch}.{int(extra or 0) + 1:06d}", folder)
    return True


def _batch_paths(spark: SparkSession, folder: str, after: str | None = None, below: str | None = None) -> list[str]:
    return [f"{folder}/batch={b}" for b in tables.list_versions(spark, folder, "batch=", after, below)]


def read_follow_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events written by ``write_follow_events``, one row per record position."""
    paths = _batch_paths(spark, f"{out_dir}/events")
    if not paths:
        return spark.createDataFrame([], follow_stream_schema())
    return spark.read.parquet(*paths).distinct()


def follow_stream_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("msg_ts", T.TimestampType()),
            T.StructField("follower_uid", T.StringType()),
            T.StructField("followee_uid", T.StringType()),
            T.StructField("op", T.StringType()),
        ]
    )


def _state_paths(spark: SparkSession, state_dir: str, kind: str, below: str | None = None) -> list[str]:
    """Folders that together cover every batch of ``kind`` (``ops`` or ``ids``) below a batch.

    The newest full fold ``<kind>_base``, the deltas ``<kind>_delta`` after it,
    and the batch folders after the newest of those. A delta covers the batches
    after the fold or delta before it; since folding takes a maximum per pair
    (or a set of ids), a folder covered twice changes nothing.
    """

    base = tables.latest_version(spark, f"{state_dir}/{kind}_base", below)
    paths = [tables.version_path(f"{state_dir}/{kind}_base", base)] if base is not None else []
    deltas = tables.list_versions(spark, f"{state_dir}/{kind}_delta", after=base, below=below)
    paths += [tables.version_path(f"{state_dir}/{kind}_delta", v) for v in deltas]
    mark = max([v for v in [base] + deltas if v is not None], default=None)
    return paths + _batch_paths(spark, f"{state_dir}/{kind}", after=mark, below=below)


def _edge_ops(spark: SparkSession, state_dir: str, below: str | None = None, extra: DataFrame | None = None) -> DataFrame | None:
    """Last event per pair over every batch result, optionally below a batch."""
    parts = [spark.read.parquet(p) for p in _state_paths(spark, state_dir, "ops", below)]
    if extra is not None:
        parts.append(extra)
    if not parts:
        return None
    return last_edge_op(reduce(DataFrame.unionByName, parts))


def _event_ids(spark: SparkSession, state_dir: str, below: str | None = None, extra: DataFrame | None = None) -> DataFrame | None:
    """Distinct ids of every batch's follow events, optionally below a batch."""
    paths = _state_paths(spark, state_dir, "ids", below)
    parts = [spark.read.parquet(*paths)] if paths else []
    if extra is not None:
        parts.append(extra)
    if not parts:
        return None
    return reduce(DataFrame.unionByName, parts).distinct()


def _delta_ops(spark: SparkSession, state_dir: str, kind: str, below: str, extra: DataFrame) -> DataFrame:
    """Fold of the batches after the newest base or delta below ``below``, plus ``extra``."""
    folded = [tables.latest_version(spark, f"{state_dir}/{kind}_{fold}", below) for fold in ("base", "delta")]
    after = max((v for v in folded if v is not None), default=None)
    paths = _batch_paths(spark, f"{state_dir}/{kind}", after=after, below=below)
    parts = ([spark.read.parquet(*paths)] if paths else []) + [extra]
    union = reduce(DataFrame.unionByName, parts)
    return last_edge_op(union) if kind == "ops" else union.distinct()


def apply_batch(batch: DataFrame, batch_id: int, state_dir: str, compact_every: int = 20, merge_every: int = 10) -> None:
    """Fold one micro-batch of raw records into the graph state (the ``foreachBatch`` body).

    Every ``compact_every`` batches the batches since the last compaction are
    folded into a delta, which is small; every ``compact_every * merge_every``
    batches the whole state is folded into a new base. So the full state is
    rewritten ``merge_every`` times less often than it would be by folding it
    at every compaction, and a reader opens at most ``merge_every`` deltas and
    ``compact_every`` batch folders besides the base.
    """
    fold_records(batch, batch_tag(batch_id), state_dir, (batch_id + 1) % compact_every == 0, (batch_id + 1) % (compact_every * merge_every) == 0)


def fold_records(records: DataFrame, tag: str, state_dir: str, compact: bool = False, merge: bool = False) -> None:
    """Write what some raw records do to the graph as batch ``tag``; then fold the latest batches, or with ``merge`` all."""
    spark = records.sparkSession
    decoded = decode_messages(records).drop("skip", "parsed", "type", "event_s").persist()
    try:
        events = events_of(decoded)
        ids = follow_event_ids(events)
        last_edge_op(events).write.mode("overwrite").parquet(f"{state_dir}/ops/batch={tag}")
        ids.write.mode("overwrite").parquet(f"{state_dir}/ids/batch={tag}")
        rejects_of(decoded).write.mode("overwrite").parquet(f"{state_dir}/rejects/batch={tag}")
        if merge:
            tables.write_version(_edge_ops(spark, state_dir, below=tag, extra=events), f"{state_dir}/ops_base", tag)
            tables.write_version(_event_ids(spark, state_dir, below=tag, extra=ids), f"{state_dir}/ids_base", tag)
        elif compact:
            tables.write_version(_delta_ops(spark, state_dir, "ops", tag, events), f"{state_dir}/ops_delta", tag)
            tables.write_version(_delta_ops(spark, state_dir, "ids", tag, ids), f"{state_dir}/ids_delta", tag)
        write_positions(decoded, tag, state_dir)
    finally:
        decoded.unpersist()


def drop_folded(spark: SparkSession, state_dir: str, own: list[str]) -> None:
    """Delete the folders of this run's batches ``own`` that the last full fold but one covers."""
    folds = tables.list_versions(spark, f"{state_dir}/ids_base")
    for tag in [t for t in own if len(folds) > 1 and t <= folds[-2]]:
        for kind in ("ops", "ids"):
            tables.remove(spark, f"{state_dir}/{kind}/batch={tag}")
            tables.remove(spark, tables.version_path(f"{state_dir}/{kind}_delta", tag))
            if tag < folds[-2]:
                tables.remove(spark, tables.version_path(f"{state_dir}/{kind}_base", tag))
        tables.remove(spark, tables.version_path(f"{state_dir}/positions", tag))
        if tag < folds[-2]:
            own.remove(tag)


def maintain_follow_graph(
    messages: DataFrame, state_dir: str, checkpoint: str, compact_every: int = 20, merge_every: int = 10
):
    """A ``DataStreamWriter`` that folds each micro-batch into the graph state.

    Start it with the trigger of your choice, e.g.
    ``.trigger(availableNow=True).start()`` for a catch-up run or
    ``.trigger(processingTime="1 minute").start()`` to run continuously. A
    restart with the same ``checkpoint`` resumes from the saved source offsets
    and reruns an unfinished batch under its old id.
    """
    own: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, state_dir, compact_every, merge_every)
        own.append(batch_tag(batch_id))
        drop_folded(batch.sparkSession, state_dir, own)

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


def run_until_caught_up(writer) -> StreamingQuery:
    """Run a stream until everything available at start is consumed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_edges(spark: SparkSession, state_dir: str, base_follows: DataFrame) -> DataFrame:
    """Edges now: stored edges with every applied batch folded in."""
    ops = _edge_ops(spark, state_dir)
    if ops is None:
        return base_follows.select("follower_uid", "followee_uid").distinct()
    return apply_edge_ops(base_follows, ops)


def current_users(spark: SparkSession, state_dir: str, base_users: DataFrame) -> DataFrame:
    """Users now: stored users plus both ends of every applied follow event."""
    ids = _event_ids(spark, state_dir)
    if ids is None:
        return base_users
    return ensure_users(base_users, ids)


def stream_rejects(spark: SparkSession, state_dir: str) -> DataFrame | None:
    paths = _batch_paths(spark, f"{state_dir}/rejects")
    return spark.read.parquet(*paths) if paths else None
