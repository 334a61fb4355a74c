"""Publishing recommendation lists to the key-value store.

A serving entry replaces a key's whole list, in order, and sets a 30-day
expiry. Lists of fewer than two candidates are not published, and keys that
are not rewritten keep their old list until it expires.

Two ways to publish, both distributed:

- ``publish_entries`` sends entries from the executors through a client the
  caller supplies (one client per task, a flush every ``batch_size`` keys); any
  failed write raises, which fails the task and then the job.
- ``store_after_publish`` computes the store's contents after publishing as a
  table, from a snapshot of the store: a join, no client.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Key prefix of the recommendation lists in the store.
KEY_PREFIX = "cache:guide:recommend:friends:"
# Expiry of a published list: 30 days.
LIST_TTL_SECONDS = 2_592_000
# Keys sent between two flushes of the store client.
BATCH_SIZE = 5_000


class StoreClient(Protocol):
    """What ``publish_entries`` needs from a key-value store client."""

    def replace_list(self, key: str, items: list[str], ttl_seconds: int) -> None: ...

    def delete(self, key: str) -> None: ...

    def flush(self) -> None: ...

    def close(self) -> None: ...


def newest_list_per_uid(lists: DataFrame) -> DataFrame:
    """One list per uid: the highest shard, then the greatest line text."""
    w = Window.partitionBy("uid").orderBy(F.col("shard").desc_nulls_last(), F.col("line").desc())
    return lists.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def serving_entries(lists: DataFrame, prefix: str = KEY_PREFIX, ttl_seconds: int = LIST_TTL_SECONDS) -> DataFrame:
    """``(key, items, ttl_seconds)`` for lists ``(uid, candidates)``, one per uid given."""
    return lists.select(
        F.concat(F.lit(prefix), F.col("uid")).alias("key"),
        F.col("candidates").alias("items"),
        F.lit(ttl_seconds).cast("int").alias("ttl_seconds"),
    )


def publish_entries(
    entries: DataFrame,
    client_factory: Callable[[], StoreClient],
    batch_size: int = BATCH_SIZE,
) -> None:
    """Send every entry through a client made on each executor task; one without items deletes its key.

    The factory is pickled to the executors, so it should build the client (and
    its connection) when called, not capture an open one.
    """

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            pending = 0
            for row in rows:
                if row["items"] is None:
                    client.delete(row["key"])
                else:
                    client.replace_list(row["key"], list(row["items"]), int(row["ttl_seconds"]))
                pending += 1
                if pending == batch_size:
                    client.flush()
                    pending = 0
            if pending:
                client.flush()
        finally:
            client.close()

    entries.select("key", "items", "ttl_seconds").foreachPartition(send)


def store_after_publish(snapshot: DataFrame, entries: DataFrame, publish_at: _dt.datetime) -> DataFrame:
    """The store's contents ``(key, items, expires_at)`` right after publishing at ``publish_at``.

    Published keys take their new list and expire ``ttl_seconds`` later; every
    other key survives if it had not expired by ``publish_at``.
    """
    at_s = int(publish_at.timestamp())
    new = entries.select(
        "key", "items", F.timestamp_seconds(F.lit(at_s) + F.col("ttl_seconds")).alias("expires_at")
    )
    alive = snapshot.where(F.col("expires_at") > F.timestamp_seconds(F.lit(at_s))).select("key", "items", "expires_at")
    kept = alive.join(new.select("key"), "key", "left_anti")
    return kept.unionByName(new)


def prune_lists(
    snapshot: DataFrame, eligible: DataFrame, at: _dt.datetime, prefix: str = KEY_PREFIX, min_items: int = 2
) -> DataFrame:
    """Live store rows with what pruning leaves of them: ``(key, items, expires_at, kept)``.

    ``kept`` holds, in order, the items of a list under ``prefix`` that are uids of ``eligible``, or
    NULL if fewer than ``min_items`` are left. Rows under other prefixes keep all items.
    """
    live = snapshot.where(F.col("expires_at") > F.timestamp_seconds(F.lit(int(at.timestamp()))))
    row = ["key", "items", "expires_at"]
    is_list = F.col("key").startswith(prefix)
    allowed = eligible.select(F.col("uid").alias("item"), F.lit(True).alias("allowed")).distinct()
    kept = F.transform(F.array_sort(F.collect_set(F.when(F.col("allowed"), F.struct("place", "item")))), lambda p: p["item"])
    lists = (
        live.where(is_list).select(*row, F.posexplode_outer("items").alias("place", "item"))
        .join(allowed, "item", "left")
        .groupBy(*row).agg(kept.alias("kept"))
        .select(*row, F.when(F.size("kept") >= min_items, F.col("kept")).alias("kept"))
    )
    return live.where(~is_list).select(*row, F.col("items").alias("kept")).unionByName(lists)


def pruning_entries(pruned: DataFrame, at: _dt.datetime) -> DataFrame:
    """Entries for the keys that pruning changes or deletes; a changed list keeps its time of expiry."""
    left = F.unix_seconds("expires_at") - F.lit(int(at.timestamp()))
    return pruned.where(~F.col("kept").eqNullSafe(F.col("items"))).select("key", F.col("kept").alias("items"), left.alias("ttl_seconds"))


class JsonLinesStoreClient:
    """A store client that writes each flushed batch as one JSON-lines file.

    It stands in for a live store where none is reachable, and doubles as a
    bulk-load export. The folder must be visible to every executor.
    """

    def __init__(self, folder: str):
        import os
        import uuid

        os.makedirs(folder, exist_ok=True)
        self._folder = folder
        self._name = uuid.uuid4().hex
        self._batch: list[dict] = []
        self._n = 0

    def replace_list(self, key: str, items: list[str], ttl_seconds: int) -> None:
        self._batch.append({"key": key, "items": items, "ttl_seconds": ttl_seconds})

    def delete(self, key: str) -> None:
        self._batch.append({"key": key, "items": None})

    def flush(self) -> None:
        if not self._batch:
            return
        path = f"{self._folder}/batch-{self._name}-{self._n:06d}.jsonl"
        with open(path, "w", encoding="utf-8") as out:
            for entry in self._batch:
                out.write(json.dumps(entry, ensure_ascii=False) + "\n")
        self._n += 1
        self._batch = []

    def close(self) -> None:
        self.flush()


def key_prefix(key):
    """Everything up to and including the last colon of a store key."""
    return F.regexp_extract(key, r"^(.*:)", 1)


def publish_actions(snapshot: DataFrame, entries: DataFrame, publish_at: _dt.datetime) -> DataFrame:
    """What a publish does to each key: ``(key, action)``.

    Actions: ``written`` (a new key), ``replaced`` (a live key rewritten),
    ``kept`` (a live key not rewritten) and ``expired`` (gone by ``publish_at``
    and not rewritten).
    """
    at = F.timestamp_seconds(F.lit(int(publish_at.timestamp())))
    old = snapshot.select("key", (F.col("expires_at") > at).alias("alive"))
    new = entries.select("key", F.lit(True).alias("published"))
    both = old.join(new, "key", "full")
    published = F.coalesce(F.col("published"), F.lit(False))
    action = (
        F.when(published & F.coalesce(F.col("alive"), F.lit(False)), F.lit("replaced"))
        .when(published, F.lit("written"))
        .when(F.col("alive"), F.lit("kept"))
        .otherwise(F.lit("expired"))
    )
    return both.select("key", action.alias("action"))


def publish_audit(snapshot: DataFrame, entries: DataFrame, publish_at: _dt.datetime) -> DataFrame:
    """Keys per key prefix and action of one publish: ``(prefix, action, keys)``."""
    acts = publish_actions(snapshot, entries, publish_at)
    return acts.groupBy(key_prefix(F.col("key")).alias("prefix"), "action").agg(F.count(F.lit(1)).alias("keys"))


def stale_lists(
    snapshot: DataFrame,
    entries: DataFrame,
    publish_at: _dt.datetime,
    prefix: str = KEY_PREFIX,
    ttl_seconds: int = LIST_TTL_SECONDS,
) -> DataFrame:
    """Lists under ``prefix`` still served after a publish that did not rewrite them.

    ``(key, items, written_at, expires_at, age_days)``: the write time is the
    expiry minus the list lifetime, and the age is counted in whole days up to
    ``publish_at``.
    """
    at_s = int(publish_at.timestamp())
    alive = snapshot.where(
        F.col("key").startswith(prefix) & (F.col("expires_at") > F.timestamp_seconds(F.lit(at_s)))
    )
    stale = alive.join(entries.select("key"), "key", "left_anti")
    written_s = F.unix_seconds(F.col("expires_at")) - F.lit(ttl_seconds)
    return stale.select(
        "key",
        "items",
        F.timestamp_seconds(written_s).alias("written_at"),
        "expires_at",
        F.floor((F.lit(at_s) - written_s) / F.lit(86_400)).cast("int").alias("age_days"),
    )
