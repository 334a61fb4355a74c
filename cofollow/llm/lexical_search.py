"""The documents that best match each query text by its words, exactly, over a whole corpus.

Documents are sparse vectors of word impacts, queries of word weights, and a score is their inner
product in whole numbers. Each task reads its documents some thousand at a time and builds a ball tree
over them. For any document in a ball, the score is at most that of the centre plus the query's length
times the radius. Balls are opened best first, until none can hold a document better than the worst
one kept, and the documents of a leaf are scored exactly.

Only queries and figures about their words are sent to the tasks, in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofollow.llm.staging import read_table, saved, start_run

KEPT = 10
# Distinct words of the queries searched together; a longer query is searched alone.
WORDS_PER_BLOCK = 20_000
TREE_DOCUMENTS, LEAF_DOCUMENTS = 4096, 64

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """``(item_id, word counts)`` of the queries, in blocks; one block at a time is in memory."""
    block, known = [], set()
    for row in queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct().toLocalIterator():
        counts = Counter(words(row[1]))
        if block and len(known | counts.keys()) > WORDS_PER_BLOCK:
            yield block
            block, known = [], set()
        block.append((row[0], counts))
        known |= counts.keys()
    if block:
        yield block


def count_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, words, counts)``: a document's number of words, and its counts of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text").to_pylist():
                own = words(text)
                known = Counter(filter(numbers.__contains__, own))
                sizes.append(len(own))
                found.append([numbers[w] for w in known])
                counts.append(list(known.values()))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "words", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, words array<int>, counts array<long>")


class BallTree:
    """Sparse vectors in nested balls: ``starts`` says where each vector's ``words`` and ``values`` begin."""

    def __init__(self, words: np.ndarray, values: np.ndarray, starts: np.ndarray, n_words: int):
        self._words, self._values, self._n_words = words, values, n_words
        self._starts, self._ends = starts, np.append(starts[1:], len(words))
        self._squares = np.add.reduceat(values * values, starts)
        self.centres, self.radii, self.children, self.leaves = [], [], [], []
        self._add(np.arange(len(starts)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the rows' entries, and where each row begins among them."""
        sizes = self._ends[rows] - self._starts[rows]
        begins = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self._starts[rows] - begins, sizes), begins

    def _distances(self, rows: np.ndarray, entries: np.ndarray, begins: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances to a point, raised by more than the rounding errors in them."""
        square = point @ point
        inner = np.add.reduceat(point[self._words[entries]] * self._values[entries], begins)
        return np.maximum(self._squares[rows] - 2 * inner + square, 0) + 1e-9 * (self._squares[rows] + square)

    def _point(self, row: int) -> np.ndarray:
        point, own = np.zeros(self._n_words), slice(self._starts[row], self._ends[row])
        point[self._words[own]] = self._values[own]
        return point

    def _add(self, rows: np.ndarray) -> int:
        """Add the ball around some vectors; they are halved by which of two distant ones is nearer."""
        node = len(self.radii)
        entries, begins = self._entries(rows)
        centre = np.bincount(self._words[entries], self._values[entries], self._n_words) / len(rows)
        away = self._distances(rows, entries, begins, centre)
        self.centres.append(centre)
        self.radii.append(math.sqrt(away.max()))
        self.children.append(())
        self.leaves.append((rows, entries, begins))
        if len(rows) > LEAF_DOCUMENTS:
            one = self._distances(rows, entries, begins, self._point(rows[away.argmax()]))
            other = self._distances(rows, entries, begins, self._point(rows[one.argmax()]))
            order = np.argsort(one - other, kind="stable")
            self.leaves[node] = None
            self.children[node] = tuple(self._add(np.sort(half)) for half in np.array_split(rows[order], 2))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each ball and query (a column), a number that no inner product in the ball exceeds."""
        most = self.centres @ queries + np.outer(self.radii, np.sqrt((queries * queries).sum(axis=0)))
        return most * (1 + 1e-9) + 1


def search_counted(counted: DataFrame, block: list[tuple[int | None, Counter]], numbers: dict[bytes, int], kept: int) -> DataFrame:
    """``(query, item_id, doc_id, score)``: the best documents of each task for each query of a block."""
    n_docs, n_all = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.zeros(len(numbers), np.int64)
    # At most one row per word of the block.
    for word, holding in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    exact = np.zeros((len(block), len(numbers)), np.int64)
    for i, (_, counts) in enumerate(block):
        for word, times in counts.items():
            exact[i, numbers[word]] = times * weights[numbers[word]]
    # Both sides carry a root of each word's weight, so that frequent words add little to a ball's radius.
    roots = np.sqrt(weights)
    scaled = np.divide(exact, roots, out=np.zeros(exact.shape), where=roots > 0).T
    item_ids = [item_id for item_id, _ in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in block]
        for batch in batches:
            for at in range(0, len(batch), TREE_DOCUMENTS):
                part = batch.slice(at, TREE_DOCUMENTS)
                ids = part.column("doc_id").to_pylist()
                found, times = part.column("words"), part.column("counts").flatten().to_numpy()
                sizes = found.value_lengths().to_numpy()
                length = 25 + 75 * part.column("n").to_numpy() * n_docs // n_all
                impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
                terms = found.flatten().to_numpy()
                tree = BallTree(terms, impacts * roots[terms], np.cumsum(sizes) - sizes, len(numbers))
                bounds = tree.bounds(scaled)
                for i, top in enumerate(best):
                    frontier = [(-bounds[0, i], 0)]
                    while frontier and (len(top) < kept or -frontier[0][0] >= top[0][0]):
                        _, node = heapq.heappop(frontier)
                        for child in tree.children[node]:
                            heapq.heappush(frontier, (-bounds[child, i], child))
                        if not tree.children[node]:
                            rows, entries, begins = tree.leaves[node]
                            scores = np.add.reduceat(exact[i, terms[entries]] * impacts[entries], begins)
                            for row in np.flatnonzero(scores >= (top[0][0] if len(top) == kept else 1)):
                                doc_id = ids[rows[row]]
                                entry = (int(scores[row]), doc_id is not None, -(doc_id or 0))
                                (heapq.heappush if len(top) < kept else heapq.heappushpop)(top, entry)
        rows = [(i, item_ids[i], -negative if named else None, score) for i, top in enumerate(best) for score, named, negative in top]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "item_id", "doc_id", "score"])

    return counted.where(F.size("words") > 0).select("doc_id", "n", "words", "counts").mapInArrow(search, "query long, item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, folder: str, kept: int = KEPT) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``kept`` best of ``docs(doc_id, text)`` for each of ``queries(item_id, text)``.

    A word weighs more the fewer documents hold it, and counts less in a long document. Only scores
    above 0 count; equal ones go by ascending doc_id, documents without one last. Null and empty texts
    match nothing. Repeated documents are ranked each by itself, repeated queries are searched once, and
    different texts under one item_id are ranked one by one. Other columns are not used.
    """
    found = []
    for i, block in enumerate(query_blocks(queries)):
        numbers = {word: n for n, word in enumerate(sorted(set().union(*(counts for _, counts in block))))}
        if numbers:
            counted = saved(count_words(docs, numbers), folder, f"words-{i}")
            found.append(search_counted(counted, block, numbers, kept).withColumn("block", F.lit(i)))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= kept).select("item_id", "rank", "doc_id", "score")


def matching_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for each benchmark item."""
    folder = start_run(spark, "lexical-search")
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), folder)
