"""Fingerprints equal winnowing by hand, and short or unspaced texts keep theirs through an edit."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cofollow.llm import fingerprints

UNSPACED = "฀-໿က-႟ក-៿⺀-\U0010ffff"


def runs(text):
    pieces = re.findall(rf"[^ \t\n\r\f\v{UNSPACED}]{{1,4}}|[^ \t\n\r\f\v]", text or "")
    return [tuple(pieces[i : i + 3]) for i in range(len(pieces) - 2)]


def test_fingerprints_equal_winnowing_by_hand(spark):
    r = random.Random(1)
    words = ["a", "the", "winnow", "fingerprint", "ß", "漢字", "ไทย", "x" * 9, "😀"]
    texts = [" ".join(r.choices(words, k=n)) for n in (0, 1, 2, 3, 5, 12, 20, 40, 200, 200)] + [None, "ab " * 100]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {row.id: list(zip(row.fingerprint_hashes, row.fingerprint_positions)) for row in fingerprints.fingerprint_texts(rows, "text").collect()}
    # Spark's own hashes of the runs, so that the choice of the least can be repeated here.
    known = sorted({g for t in texts for g in runs(t)})
    hashed = spark.createDataFrame(known, "a string, b string, c string").select(
        "a", "b", "c", F.xxhash64(F.xxhash64("a"), F.xxhash64("b"), F.xxhash64("c")).alias("h"))
    hashes = {(row.a, row.b, row.c): row.h for row in hashed.collect()}
    for i, text in enumerate(texts):
        grams = [hashes[g] for g in runs(text)]
        if not grams:
            assert len(got[i]) == (1 if text else 0)
            continue
        kept = set(range(len(grams)))
        if len(grams) > 32:
            kept = {min(range(j, j + 8), key=lambda p: (grams[p] >> 31, -p)) for j in range(len(grams) - 7)}
        assert got[i] == [(grams[p], p) for p in sorted(kept)]


@pytest.mark.parametrize("text", ["a few plain words here", "one text of twelve words that ends in quite another way now", "这是一个没有空格的短句子", "ข้อความสั้นๆนี้ไม่มีช่องว่าง"])
def test_short_texts_stay_alike_when_their_end_changes(spark, text):
    edited = text[: len(text) - len(text) // 3] + "#" * (len(text) // 3)
    pair = spark.createDataFrame([(text, edited, "something else altogether")], "a string, b string, c string")
    for name in "abc":
        pair = fingerprints.fingerprint_texts(pair, name, name + "_print")
    row = pair.select(fingerprints.likeness("a_print_hashes", "b_print_hashes"), fingerprints.likeness("a_print_hashes", "c_print_hashes")).first()
    assert row[0] > 0 == row[1]
