"""Recommendation list files and seed shard files.

A list line is the host uid, one tab, and the candidate uids in rank order
joined by commas. Seed files hold one uid per line, one folder per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import tables
from cofollow.functions.jsonfields import with_parsed

SOURCE = "list"


def _line():
    return F.concat(F.col("uid"), F.lit("\t"), F.array_join(F.col("candidates"), ","))


def list_lines(lists: DataFrame) -> DataFrame:
    """``(uid, candidates)`` rows as text lines ``uid<TAB>c1,c2,...``."""
    return lists.select(_line().alias("line"))


def export_recommendations(lists: DataFrame, path: str, n_files: int = 1) -> str:
    """Write the lists as exactly ``n_files`` text files, replacing earlier output at ``path``.

    With fewer lists than files, some files are empty.

    ``repartition`` rather than ``coalesce`` keeps the stages that compute the
    lists parallel when few files are asked for.
    """
    list_lines(lists).repartition(n_files).write.mode("overwrite").text(path)
    tables.add_empty_files(lists.sparkSession, path, n_files)
    return path


def export_sharded(lists: DataFrame, path: str) -> str:
    """Write lists that carry a ``shard`` column, one folder per shard.

    Only the shards present in ``lists`` are replaced, so rerunning one shard
    leaves the others' output alone. A shard goes to one task, or to several if
    it is larger than the session's advisory partition size.
    """
    (
        lists.select("shard", _line().alias("line"))
        .hint("rebalance", "shard")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("shard")
        .text(path)
    )
    return path


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Exported lines as ``(shard, line)``; ``shard`` is NULL outside a sharded layout."""
    raw = spark.read.text(path)
    shard = F.regexp_extract(F.col("_metadata.file_path"), r"/shard=([0-9]+)/", 1)
    return raw.select(F.when(shard != "", shard.cast("int")).alias("shard"), F.col("value").alias("line"))


def _split_lists(lines: DataFrame) -> DataFrame:
    split = with_parsed(lines, F.split(F.col("line"), "\t", -1), "_parts", *lines.columns)
    parts = F.col("_parts")
    n = F.size(parts)
    reason = F.when(n != 2, F.concat(F.lit("expected 2 tab-separated fields, found "), n.cast("string")))
    return split.select(
        *lines.columns,
        F.when(n == 2, F.get(parts, 0)).alias("uid"),
        F.when(n == 2, F.split(F.get(parts, 1), ",", -1)).alias("candidates"),
        reason.alias("reason"),
    )


def parse_list_lines(lines: DataFrame) -> DataFrame:
    """Kept lines with their text: ``(shard, line, uid, candidates)``."""
    return _split_lists(lines).where(F.col("reason").isNull()).select("shard", "line", "uid", "candidates")


def import_recommendations(lines: DataFrame) -> DataFrame:
    """Lines of exactly two tab fields as ``(shard, uid, candidates)``, text kept exactly.

    A carriage return stays in the last candidate; an empty second field gives
    one empty candidate.
    """
    return _split_lists(lines).where(F.col("reason").isNull()).select("shard", "uid", "candidates")


def list_rejects(lines: DataFrame) -> DataFrame:
    return (
        _split_lists(lines)
        .where(F.col("reason").isNotNull())
        .select(F.lit(SOURCE).alias("source"), F.lit(None).cast("string").alias("day"), "line", "reason")
    )


def merge_shards(lines: DataFrame) -> DataFrame:
    """All shards' lines as one input, repeats kept (a union, not a set)."""
    return lines.where(F.col("shard").isNotNull()).select("shard", "line")


def shard_of(uid, n: int = 20):
    """Fixed shard of a uid: CRC-32 of its UTF-8 bytes modulo ``n``."""
    return F.pmod(F.crc32(F.col(uid) if isinstance(uid, str) else uid), F.lit(n)).cast("int")


def shard_seeds(seeds: DataFrame, path: str, n: int = 20) -> str:
    """Write seed uids as one folder per shard, one uid per line, one file per shard."""
    (
        seeds.select(shard_of("uid", n).alias("shard"), "uid")
        .repartition(n, "shard")
        .write.mode("overwrite")
        .partitionBy("shard")
        .text(path)
    )
    return path


def read_seed_shards(spark: SparkSession, path: str, shards: list[int] | None = None) -> DataFrame:
    """Seeds read back as ``(uid, shard)``; ``shards`` limits the read to those folders."""
    df = spark.read.schema("value string, shard int").text(path)
    if shards is not None:
        df = df.where(F.col("shard").isin(list(shards)))
    return df.select(F.col("value").alias("uid"), F.col("shard").cast("int").alias("shard"))
