"""Toxicity scores from embeddings of character n-grams, averaged into a linear softmax.

A word is the bag of its 4- to 6-byte pieces, with its ends marked, so a misspelt or inflected
insult shares most pieces with the forms seen in training. The piece embeddings and the softmax
layer above them are trained jointly, in numpy.

A long text may hold one insult among thousands of clean words. Its pieces are therefore averaged
over windows of four words, and the text scores as its worst window, in training as in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm.labelled import class_sample, held_out
from cofollow.llm.shingles import SPACE, text_slices
from cofollow.llm.staging import read_table, start_run

LENGTHS = (4, 5, 6)
BUCKETS = 1 << 16
SIZE = 8
WINDOW = 4
STRIDE = 2
EPOCHS = 30
RATE = 0.02
# Standard deviation of the random part that embeddings start with.
SPREAD = 0.005

# Most labelled texts of each class used for training.
SAMPLE_PER_CLASS = 1500

_MIX = np.random.default_rng(11).integers(1, 2**31, (max(LENGTHS) + 1, 256), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX[:, 65:91] = _MIX[:, 97:123]
_MIX[:, SPACE] = _MIX[:, 32:33]


@dataclass
class Pieces:
    """Piece ids of several texts in text order, with bounds of windows and of texts' windows."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Cut a slice of texts (each padded with a space on both sides) into pieces and windows."""
    n = len(offsets) - 1
    padded = np.full(len(data) + 2 * n, 32, np.uint8)
    row = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + 2 * row + 1] = data
    bounds = offsets + 2 * np.arange(n + 1)
    space = SPACE[padded]
    spaces = np.r_[0, np.cumsum(space, dtype=np.int32)]
    ids, places = [], []
    for length in LENGTHS:
        m = max(0, len(padded) - length + 1)
        whole = np.flatnonzero(spaces[length - 1 : length - 1 + m] == spaces[1 : m + 1])
        code = np.zeros(len(whole), np.uint32)
        for j in range(length):
            code = code * np.uint32(31) + _MIX[length - j][padded[whole + j]]
        code ^= code >> np.uint32(15)
        ids.append((code * np.uint32(0x2C1B3C6D)) >> np.uint32(16))
        places.append(whole)
    places = np.concatenate(places)
    order = np.argsort(places, kind="stable")
    ids, places = np.concatenate(ids)[order], places[order]

    word = np.flatnonzero(space[:-1] & ~space[1:])
    words = np.searchsorted(word, bounds)
    counts = np.diff(words)
    windows = np.maximum(1, -(-(counts - (WINDOW - STRIDE)) // STRIDE))
    texts = np.r_[0, np.cumsum(windows)]
    of = np.repeat(np.arange(n), windows)
    first = words[of] + STRIDE * (np.arange(texts[-1]) - texts[of])
    last = np.minimum(first + WINDOW, words[of + 1])
    edges = np.r_[word, len(padded)]
    starts = np.searchsorted(places, np.where(last > first, edges[np.minimum(first, len(word))], 0))
    ends = np.searchsorted(places, np.where(last > first, np.minimum(edges[np.minimum(last, len(word))], bounds[of + 1]), 0))
    return Pieces(ids, starts, ends, texts)


def _window_means(weights: np.ndarray, p: Pieces) -> np.ndarray:
    sums = np.r_[0.0, np.cumsum(weights[p.ids], dtype=np.float64)]
    return (sums[p.ends] - sums[p.starts]) / np.maximum(1, p.ends - p.starts)


@dataclass
class ToxicityModel:
    """The trained layers folded into one weight per piece bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text of an Arrow column is toxic; a null text counts as empty."""
        out = [np.empty(0)]
        for _, data, offsets in text_slices(texts):
            p = _pieces(data, offsets)
            worst = np.maximum.reduceat(_window_means(self.weights, p), p.texts[:-1])
            out.append(1 / (1 + np.exp(-np.clip(worst + self.bias, -50, 50))))
        return np.concatenate(out)


def _contrast(parts: list[Pieces], labels: list[np.ndarray]) -> np.ndarray:
    """How many standard errors more often a piece occurs in toxic texts than in others.

    The embeddings start from it, so that a text's worst window is at first one that holds pieces
    common to many toxic texts, and training does not learn single texts by heart.
    """
    seen, total = np.zeros((2, BUCKETS)), np.zeros((2, 1))
    for p, wanted in zip(parts, labels):
        for label, a, b in zip(wanted, p.starts[p.texts[:-1]], p.ends[p.texts[1:] - 1]):
            seen[label, np.unique(p.ids[a:b])] += 1
            total[label] += 1
    share = (seen + 0.1) / (total + 0.2)
    error = np.sqrt((share * (1 - share) / total).sum(0))
    return np.maximum(0, (share[1] - share[0]) / error - 2) / SIZE


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit embeddings and softmax to labelled texts (1: toxic) by Adam on the logistic loss."""
    if not len(texts) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS), float(np.clip(toxic.mean() if len(toxic) else 0, 0.01, 0.99) * 10 - 5))
    parts = [_pieces(data, offsets) for _, data, offsets in text_slices(texts)]
    labels = np.split(toxic, np.cumsum([len(p.texts) - 1 for p in parts])[:-1])
    random = np.random.default_rng(3)
    direction = random.normal(size=SIZE)
    direction *= np.sqrt(SIZE) / np.linalg.norm(direction)
    # Every piece starts with a direction of its own around the shared one, so that all dimensions are used.
    embeddings = np.outer(_contrast(parts, labels), direction) + random.normal(0, SPREAD, (BUCKETS, SIZE))
    layers = [embeddings, direction, np.array([-1.0])]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    balance = np.where([0, 1], 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    for epoch in range(1, epochs + 1):
        weights = (layers[0] @ layers[1]).astype(np.float32)
        slope, offset = np.zeros(BUCKETS), 0.0
        for p, wanted in zip(parts, labels):
            means = _window_means(weights, p)
            worst = np.maximum.reduceat(means, p.texts[:-1])
            hits = np.flatnonzero(means == np.repeat(worst, np.diff(p.texts)))
            hits = hits[np.searchsorted(hits, p.texts[:-1])]
            error = (1 / (1 + np.exp(-np.clip(worst + layers[2][0], -50, 50))) - wanted) * balance[wanted]
            sizes = p.ends[hits] - p.starts[hits]
            flat = np.repeat(p.starts[hits] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
            slope += np.bincount(p.ids[flat], np.repeat(error / np.maximum(1, sizes), sizes), BUCKETS)
            offset += error.sum()
        slopes = [np.outer(slope, layers[1]), layers[0].T @ slope, np.array([offset])]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            step = first[i] / (1 - 0.9**epoch) / (np.sqrt(second[i] / (1 - 0.99**epoch)) + 1e-8)
            layers[i] -= RATE * step
    return ToxicityModel((layers[0] @ layers[1]).astype(np.float32), float(layers[2][0]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score ``docs(doc_id, text)``: one row per input row with ``doc_id`` and ``score``.

    A null text counts as empty, and an empty one gets the model's score for no pieces. Rows that
    repeat an id are scored each; other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``rows`` texts of each class of ``labels(doc_id, toxic)``."""
    sample = class_sample(docs, labels, "toxic", rows).toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth."""
    start_run(spark, "toxicity")
    docs = read_table(spark, root, "documents")
    model = learn_toxicity(docs, read_table(spark, root, "labels"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
