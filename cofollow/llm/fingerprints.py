"""Document fingerprints by winnowing runs of three short pieces of words.

Words are cut into pieces of up to four characters, so that texts of a few words have enough runs. In
scripts written without spaces every character is a piece. Of every eight neighbouring runs the one with
the least hash is kept, with its position. Texts that share ten pieces in a row, about six words, therefore
share a kept run, and the positions say where. Short texts keep all their runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.llm.winnowing import with_fingerprint

# Thai, Lao, Burmese, Khmer, and everything from the Chinese radicals on: one character a piece.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{10FFFF}"
PIECE = rf"[^\s{UNSPACED}]{{1,4}}|\S"
GRAM_PIECES = 3
WINDOW_GRAMS = 8
# Texts of at most this many runs keep them all.
SHORT_GRAMS = 32


def fingerprint_texts(df: DataFrame, text: str, out: str = "fingerprint") -> DataFrame:
    """Add ``<out>_hashes`` (array of bigint) and ``<out>_positions`` (array of int) to ``df``.

    White space only separates words, and letters keep their case. Positions count pieces from 0. A text of
    one or two pieces has the hash of both together, at position 0; a null or empty one has no hashes. Equal
    texts get equal fingerprints, and repeated rows stay. Columns that already have one of the two names are
    replaced; all others are kept.
    """
    pieces = f"{out}_split"
    split = df.withColumn(pieces, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)))
    marked = with_fingerprint(split, pieces, GRAM_PIECES, WINDOW_GRAMS, out, SHORT_GRAMS)
    short = F.size(pieces).between(1, GRAM_PIECES - 1)
    return (
        marked.withColumn(f"{out}_hashes", F.when(short, F.array(F.xxhash64(pieces))).otherwise(F.col(f"{out}.hash")))
        .withColumn(f"{out}_positions", F.when(short, F.array(F.lit(0))).otherwise(F.col(f"{out}.position")))
        .drop(pieces, out)
    )


def fingerprint_string(hashes: str, positions: str) -> Column:
    """A fingerprint as text: ``position:hash`` in text order, comma-joined."""
    return F.array_join(F.zip_with(positions, hashes, lambda p, h: F.concat_ws(":", p, F.lower(F.hex(h)))), ",")


def likeness(left: str, right: str) -> Column:
    """Share of the two hash arrays' distinct hashes that both have; 1 if both are empty."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / union)
