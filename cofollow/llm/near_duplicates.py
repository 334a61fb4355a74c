"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document's signature is 32 MinHash values of 16 bits, cut into 8 chunks of 4. Two documents
whose signatures differ in at most 15 places have a chunk with at most one difference. Masking each
place of each chunk in turn gives 32 keys per document, so such a pair is sure to share a key.
A pair with 75 % common shingles fails to share one with probability 2e-5.

Documents that share keys, directly or in a chain, form a cluster. Each cluster is cut into tiles
of bounded size, and every two tiles are compared on the full shingle sets in a task of their own,
which returns only the links that connect their documents. No pair list of a group is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofollow.llm.components import connected_components
from cofollow.llm.shingles import min_hashes, shingle_sets
from cofollow.llm.staging import read_table, saved, start_run

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
CHUNKS = 8
PLACES = 4

# Shingles per tile: bounds the memory and the time of one comparison task.
TILE_SHINGLES = 1 << 18


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            filled = [i for i, s in enumerate(sets) if len(s)]
            chunks: list = [None] * len(sets)
            if filled:
                packed = min_hashes([sets[i] for i in filled], CHUNKS * PLACES).view(np.int64)
                for i, row in zip(filled, packed):
                    chunks[i] = row
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(chunks, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_id", "chunks"],
            )

    return sketch


def _index_keys() -> F.Column:
    """Each chunk with one place masked; the mask's place holds the number of chunk and place."""
    keys = []
    for chunk in range(CHUNKS):
        for place in range(PLACES):
            mask = ~(0xFFFF << 16 * place)
            tag = (chunk * PLACES + place + 1) << 16 * place
            keys.append(F.col("chunks")[chunk].bitwiseAND(F.lit(mask if place < 3 else 0x0000FFFFFFFFFFFF)).bitwiseOR(F.lit(tag)))
    return F.array(*keys)


def _full_sets(size: int):
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(0), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([sets, *batch.columns[1:]], names=["shingles", *batch.schema.names[1:]])

    return shingled


def _compare_tiles(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that connect the similar documents of two tiles (or of one with itself)."""
        ids = rows.doc_id.to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows.shingles]
        sizes = np.array([len(s) for s in sets])
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        known, places = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(known), np.int64)
        root = np.arange(len(ids))
        left, right = [], []
        one_side = np.flatnonzero(rows.tile.to_numpy() == rows.low.iloc[0])
        for i in one_side:
            own = places[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            common = np.add.reduceat(marked[places], starts)
            marked[own] = 0
            linked = 100 * common >= percent * (sizes + sizes[i] - common)
            for other in np.unique(root[linked]):
                if other != root[i]:
                    left.append(ids[root[i]])
                    right.append(ids[other])
                    root[root == other] = root[i]
        return pd.DataFrame({"a": np.array(left, np.int64), "b": np.array(right, np.int64)})

    return compare


def near_duplicates(
    docs: DataFrame, folder: str, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group ``docs(doc_id, text)`` by links between texts that share ``percent`` of their shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct ``size``-word shingles;
    fewer words count as one), ``component_id`` (the least doc_id reachable over links, itself
    included) and ``kept`` (doc_id = component_id).

    A null, empty or white-space text has no shingles and no links. A row without a doc_id is
    counted but linked with nothing; its component is null and it is kept. Rows that repeat a
    doc_id are versions of one document, whose links are pooled. Other columns are ignored. An
    empty table gives an empty result. ``folder`` receives the intermediate tables.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(
        docs.mapInArrow(_sketches(size), "doc_id long, n_shingles long, set_id binary, chunks array<long>"),
        folder, "sketches",
    )
    texts = saved(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "chunks")).alias("first"), F.count("*").alias("copies"))
        .select("set_id", "copies", "first.*"),
        folder, "texts",
    )
    copies = sketches.join(
        texts.where("copies > 1").select("set_id", F.col("doc_id").alias("first")), "set_id"
    ).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))

    in_key = Window.partitionBy("key").orderBy("doc_id")
    shared = (
        texts.select("doc_id", F.explode(_index_keys()).alias("key"))
        .select(F.first("doc_id").over(in_key).alias("a"), F.col("doc_id").alias("b"))
        .where("a <> b")
    )
    clusters = saved(connected_components(shared, folder, "clusters"), folder, "clusters")

    members = clusters.join(texts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    tiles = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    placed = members.join(tiles, "component").select(
        F.col("node").alias("doc_id"), "component", "tiles", F.expr("cast(pmod(xxhash64(node), tiles) as int)").alias("tile")
    )
    links = (
        docs.join(placed, "doc_id")
        .select("text", "doc_id", "component", "tiles", "tile")
        .mapInArrow(_full_sets(size), "shingles binary, doc_id long, component long, tiles int, tile int")
        .where("length(shingles) > 0")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .groupBy("component", "low", "high")
        .applyInPandas(_compare_tiles(percent), "a long, b long")
    )
    groups = connected_components(copies.unionByName(links), folder, "groups")
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    folder = start_run(spark, "near-duplicates")
    return near_duplicates(read_table(spark, root, "documents"), folder)
