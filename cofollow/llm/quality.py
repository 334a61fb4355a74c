"""Document quality by Bradley-Terry ranking.

The model learns a score from pairs of one good and one poor document: the logistic loss of the
difference of their features says how likely the good one wins. Documents are then accepted above
the quantile of the scores that leaves out the labelled share of poor ones.

All labelled documents take part. They are dealt into parts that are ranked in parallel, and the
weights of the parts are averaged; the quantile is that of all their scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm.labelled import held_out, training_labels
from cofollow.llm.staging import read_table, saved, start_run
from cofollow.llm.text_features import FEATURES, text_features

# The score at which a document is accepted.
ACCEPTED = 0.3

# Labelled documents that are ranked together, and how many of them are of each class at least, if there are as many.
PART_ROWS = 10_000
PART_CLASS_ROWS = 1_000

_STEPS = 600
_PAIRS = 2048
_KNEES = (-1.0, 0.0, 1.0)


@dataclass
class RankingModel:
    """Weights over standardised features, each also taken above three knees."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    scale: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        plain = np.clip((features - self.mean) / self.spread, -4, 4)
        return np.hstack([plain, *(np.maximum(0, plain - knee) for knee in _KNEES)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold quantile lies at ``ACCEPTED``."""
        rank = (self.inputs(features) @ self.weights - self.threshold) / self.scale
        return 1 / (1 + np.exp(-np.clip(rank + np.log(ACCEPTED / (1 - ACCEPTED)), -50, 50)))


def rank(features: np.ndarray, good: np.ndarray, mean: np.ndarray | None = None, spread: np.ndarray | None = None) -> RankingModel:
    """Learn from random pairs of a good (1) and a poor (0) document, by Adam on the logistic loss.

    Features are standardised by ``mean`` and ``spread``, by default their own. With one class only, every
    document gets the same score, accepted if that class is good.
    """
    width = features.shape[1]
    if not len(good) or good.min() == good.max():
        accepted = not len(good) or good.min() == 1
        return RankingModel(np.zeros(width), np.ones(width), np.zeros((1 + len(_KNEES)) * width), -1.0 if accepted else 1.0)
    if mean is None or spread is None:
        mean, spread = features.mean(0), features.std(0) + 1e-9
    model = RankingModel(mean, spread, np.zeros((1 + len(_KNEES)) * width))
    inputs = model.inputs(features)
    random = np.random.default_rng(5)
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    winners, losers = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    for _ in range(_STEPS):
        lead = inputs[random.choice(winners, _PAIRS)] - inputs[random.choice(losers, _PAIRS)]
        wrong = 1 / (1 + np.exp(np.clip(lead @ model.weights, -50, 50)))
        slope = 1e-4 * model.weights - (lead * wrong[:, None]).mean(0)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        model.weights -= 0.05 * first / (np.sqrt(second) + 1e-8)
    ranks = inputs @ model.weights
    model.threshold = float(np.quantile(ranks, (good == 0).mean(), method="midpoint"))
    model.scale = float(ranks.std() / 4 + 1e-9)
    return model


def _matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    parts = features.chunks if isinstance(features, pa.ChunkedArray) else [features]
    return np.concatenate([np.empty(0), *(p.flatten().to_numpy() for p in parts)]).reshape(-1, len(FEATURES))


def _averaged_weights(known: DataFrame, counts: dict[int, int], mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Rank each part of ``known(doc_id, features, label)`` and average the weights.

    Documents of a rare class join several parts, so that every part has pairs to learn from.
    """
    parts = math.ceil(sum(counts.values()) / PART_ROWS)
    copies = {label: min(parts, math.ceil(parts * PART_CLASS_ROWS / count)) for label, count in counts.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1))
    dealt = known.select("doc_id", "features", "label", copy.alias("copy")).select(
        F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(parts)).alias("part"), "features", "label"
    )

    def ranked(part: pa.Table) -> pa.Table:
        features, label = _matrix(part.column("features")), part.column("label").to_numpy()
        # Rows arrive in any order; sorted, they give the same pairs in every run.
        order = np.lexsort([*features.T, label])
        return pa.table({"weights": pa.array([rank(features[order], label[order], mean, spread).weights], pa.list_(pa.float64()))})

    weights = dealt.groupBy("part").applyInArrow(ranked, "weights array<double>")
    return np.array(weights.select(*(F.avg(F.col("weights")[i]) for i in range((1 + len(_KNEES)) * len(FEATURES)))).first())


def _cut(ranks: DataFrame, below: int, total: int) -> float:
    """The value midway between the ``below``-th of ``total`` ranks and the next one.

    An approximate quantile narrows the search to a few thousandths of the ranks; among those it is exact.
    """
    share, margin = below / total, 1e-3 + 2 / total
    low, high = ranks.select(F.percentile_approx("rank", [max(0.0, share - margin), min(1.0, share + margin)])).first()[0]
    lower, near = ranks.select(F.count_if(F.col("rank") < low), F.count_if(F.col("rank").between(low, high))).first()
    place = (below - 0.5 - lower) / max(1, near - 1)
    return ranks.where(F.col("rank").between(low, high)).select(F.percentile("rank", min(1.0, max(0.0, place)))).first()[0]


def learn_quality(docs: DataFrame, labels: DataFrame, folder: str) -> RankingModel:
    """Train on all documents of the training folds of ``labels(doc_id, quality)``; their features are written to ``folder``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["doc_id", "features"])

    # Features are far smaller than texts, so they are what is joined with the labels.
    texts = docs.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "text")
    schema = texts.select("doc_id", F.array(F.lit(0.0)).alias("features")).schema
    known = saved(texts.mapInArrow(measured, schema).join(training_labels(labels, "quality"), "doc_id"), folder, "known")
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return rank(np.zeros((len(counts), len(FEATURES))), np.array(list(counts)))
    columns = [F.col("features")[i] for i in range(len(FEATURES))]
    mean = np.array(known.select(*map(F.avg, columns)).first())
    spread = np.array(known.select(*map(F.stddev_pop, columns)).first()) + 1e-9
    model = RankingModel(mean, spread, _averaged_weights(known, counts, mean, spread))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.inputs(_matrix(batch.column(0))) @ model.weights)], names=["rank"])

    ranks = saved(known.select("features").mapInArrow(ranked, "rank double"), folder, "ranks")
    model.threshold = _cut(ranks, counts[0], counts[0] + counts[1])
    model.scale = ranks.select(F.stddev_pop("rank")).first()[0] / 4 + 1e-9
    return model


def quality_scores(docs: DataFrame, model: RankingModel) -> DataFrame:
    """All columns of ``docs``, which has a ``text``, and a column ``quality_score`` in front.

    A null or empty text is scored by its all-zero features. Rows are scored one by one, so
    repeated rows get equal scores; a column that is already named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(text_features(batch.column(at))), pa.float64())
            yield pa.RecordBatch.from_arrays([scores, *batch.columns], names=["quality_score", *batch.schema.names])

    schema = docs.select(F.lit(0.0).alias("quality_score"), "*").schema
    return docs.mapInArrow(scored, schema)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out fifth."""
    folder = start_run(spark, "quality")
    docs = read_table(spark, root, "documents")
    model = learn_quality(docs, read_table(spark, root, "labels"), folder)
    return quality_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"),
    )
