"""Winnowing: a text's k-grams with the least hash in each window of neighbouring k-grams.

Two texts that share ``k + window - 1`` words in a row are sure to select a common k-gram there.
Everything is a column expression over an array of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The low 31 bits of a ranked k-gram hold its position, inverted so that ties go to the rightmost.
_LAST = 0x7FFFFFFF


def _first(array: Column, count: Column) -> Column:
    return F.slice(array, 1, F.greatest(count, F.lit(0)))


def _grams(words: Column, k: int) -> Column:
    """Hashes of all runs of ``k`` words; none if there are fewer.

    Elements are read one by one: a slice would copy the whole array for every run.
    """
    runs = F.transform(words, lambda _, i: F.xxhash64(*(F.get(words, i + j) for j in range(k))))
    return _first(runs, F.size(words) - (k - 1))


def _with_least(df: DataFrame, ranked: str, least: str, window: int) -> DataFrame:
    """Add ``least``: for each entry of ``ranked`` the least one of the window that starts there.

    The width covered doubles with each step. Each is a column of its own, since Spark would compute a
    nested array again for every element read from it.
    """
    df, width = df.withColumn(least, F.col(ranked)), 1
    while width < window:
        ahead = min(width, window - width)
        df = df.withColumn(least, F.transform(least, lambda entry, i: F.least(entry, F.get(least, i + ahead))))
        width += ahead
    return df


def with_fingerprint(df: DataFrame, words: str, k: int, window: int, out: str = "fingerprint", keep_all: int = 0) -> DataFrame:
    """Add ``out``: array of ``(hash, position)``, in text order, of the selected k-grams.

    ``words`` names an array column; positions count words from 0. A null array, or one of fewer
    than ``k`` words, selects nothing, and one of at most ``keep_all`` k-grams selects them all. Give
    the result to ``explode_outer``: for ``explode`` Spark first filters on the array's size, and
    computes the whole nested expression again for that.
    """
    numbered, grams, ranked, least = f"{out}_words", f"{out}_grams", f"{out}_ranked", f"{out}_least"
    hashed = (
        df.withColumn(numbered, F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w)))
        .withColumn(grams, _grams(F.col(numbered), k))
        .withColumn(ranked, F.transform(grams, lambda h, i: h.bitwiseAND(F.lit(~_LAST)).bitwiseOR(F.lit(_LAST) - i)))
    )
    if window > 1:
        # Texts with fewer k-grams than a window have one window, over all of them.
        whole = _first(F.col(least), F.greatest(F.size(ranked) - (window - 1), F.lit(1)))
        hashed = _with_least(hashed, ranked, least, window).withColumn(
            ranked, F.when(F.size(ranked) <= keep_all, F.col(ranked)).otherwise(F.array_distinct(whole))
        )
    return (
        hashed
        .withColumn(
            out,
            F.transform(ranked, lambda r: F.struct(
                F.element_at(grams, (F.lit(_LAST + 1) - r.bitwiseAND(F.lit(_LAST))).cast("int")).alias("hash"),
                (F.lit(_LAST) - r.bitwiseAND(F.lit(_LAST))).cast("int").alias("position"),
            )),
        )
        .drop(numbered, grams, ranked, least)
    )
