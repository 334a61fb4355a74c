"""Documents that repeat passages of a benchmark, found by winnowing.

Benchmark items are cut into windows of ten words. Both sides keep the least 6-gram hash of every
five neighbouring 6-grams, which together span ten words, so a document that repeats a window
selects the same 6-gram as the item. Matching 6-grams are then extended: the words around them are
compared, and only whole repeated windows count. Items of fewer words are one window, matched by
the hash of the whole window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm.staging import read_table, saved, start_run
from cofollow.llm.winnowing import with_fingerprint

WINDOW_WORDS = 10
GRAM_WORDS = 6

# Benchmark fingerprints are sent to every task up to this many; beyond it both sides are shuffled.
BROADCAST_FINGERPRINTS = 1_000_000

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(lowered, _BREAKS), "")


def _exact_words(text: str) -> Column:
    """Words with A-Z lower-cased and every other letter left as it is."""
    return _words(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()))


def _loose_words(text: str) -> Column:
    """Words with all letters lower-cased, which is quicker; equal exact words are equal here too.

    Lower-casing writes a capital sigma by what surrounds it, so its final form is made the plain one.
    """
    return _words(F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ")))


def _gram(length: int) -> int:
    return GRAM_WORDS if length == WINDOW_WORDS else length


def _around(words: str, position: Column, length: int) -> Column:
    """The words that windows holding the k-gram at ``position`` can span, missing ones as null."""
    before = length - _gram(length)
    return F.transform(
        F.sequence(position - before, position + length - 1),
        lambda i: F.when((i >= 0) & (i < F.size(words)), F.get(words, i)),
    )


def _matches(docs: DataFrame, items: DataFrame, length: int, folder: str) -> DataFrame:
    """``(doc_id, item_id, start, length)`` of each occurrence of an item's window of ``length`` words."""
    k = _gram(length)
    window = length - k + 1
    inside = F.size("words") >= WINDOW_WORDS if length == WINDOW_WORDS else F.size("words") == length
    marked = saved(
        with_fingerprint(items.where(inside).withColumn("loose", _loose_words("text")), "loose", k, window)
        .select("item_id", "words", F.explode_outer("fingerprint").alias("f")).where("f is not null")
        .select(F.col("f.hash").alias("hash"), "item_id", _around("words", F.col("f.position"), length).alias("item_words")),
        folder, f"items-{length}",
    )
    hashes = marked.select("hash").distinct()
    if marked.count() <= BROADCAST_FINGERPRINTS:
        hashes = F.broadcast(hashes)
    found = saved(
        with_fingerprint(docs.select("doc_id", _loose_words("text").alias("loose")), "loose", k, window)
        .select("doc_id", F.explode_outer("fingerprint").alias("f")).where("f is not null")
        .select("doc_id", F.col("f.hash").alias("hash"), F.col("f.position").alias("position"))
        .join(hashes, "hash"),
        folder, f"found-{length}",
    )
    places = found.groupBy("doc_id").agg(F.collect_set(F.struct("hash", "position")).alias("places"))
    extended = (
        docs.join(places, "doc_id")
        .select("doc_id", "places", _exact_words("text").alias("words"))
        .select("doc_id", "words", F.explode("places").alias("p"))
        .select("doc_id", F.col("p.hash").alias("hash"), F.col("p.position").alias("position"),
                _around("words", F.col("p.position"), length).alias("doc_words"))
        .join(marked, "hash")
    )
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(window - 1)),
        lambda i: (F.slice("doc_words", i + 1, length) == F.slice("item_words", i + 1, length))
        & ~F.exists(F.slice("doc_words", i + 1, length), lambda w: w.isNull()),
    )
    return extended.select("doc_id", "item_id", "position", F.explode(offsets).alias("offset")).select(
        "doc_id", "item_id", (F.col("position") - (window - 1) + F.col("offset")).alias("start"), F.lit(length).alias("length")
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """Which of ``docs(doc_id, text)`` repeat a window of ``benchmark(item_id, text)``.

    Returns one row per document with a repeated window: ``doc_id``, ``n_hit`` (words inside
    repeated windows) and ``items`` (item ids, in no order). Null texts have no words; rows without
    a doc_id or an item_id are left out; rows that repeat a doc_id are pooled. ``folder`` receives
    the intermediate tables.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = saved(
        benchmark.where("item_id is not null").select("item_id", "text", _exact_words("text").alias("words"))
        .where(F.size("words") > 0),
        folder, "items",
    )
    # At most WINDOW_WORDS different numbers.
    lengths = [row[0] for row in items.select(F.least(F.size("words"), F.lit(WINDOW_WORDS))).distinct().collect()]
    if not lengths:
        return docs.where("false").select("doc_id", F.lit(0).cast("long").alias("n_hit"), F.array(F.lit("")).alias("items"))
    windows = reduce(DataFrame.unionByName, [_matches(docs, items, n, folder) for n in sorted(lengths)])
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)
    )))
    return windows.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items")
    ).select("doc_id", F.size(covered).cast("long").alias("n_hit"), "items")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark windows, and of which items."""
    folder = start_run(spark, "decontamination")
    docs = read_table(spark, root, "documents")
    matches = benchmark_matches(docs, read_table(spark, root, "benchmark"), folder)
    items = F.array_sort(F.coalesce("items", F.array().cast("array<string>")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        docs.select("doc_id", F.size(_loose_words("text")).cast("long").alias("n_words"))
        .join(matches, "doc_id", "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        )
    )
