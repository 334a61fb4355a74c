"""Labelled documents to train classifiers on, and the fold kept out of training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``(doc_id, label)`` of the training folds; a doc_id with several labels takes the greatest."""
    return (
        labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max(F.col(column).cast("int")).alias("label"))
    )


def class_sample(docs: DataFrame, labels: DataFrame, column: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents of each class."""
    known = training_labels(labels, column)
    # At most twice ``rows`` pairs of two numbers, so the broadcast is small whatever the corpus.
    chosen = reduce(
        DataFrame.unionByName,
        [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for v in (0, 1)],
    )
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
