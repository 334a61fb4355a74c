"""Ball-tree search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cofollow.llm import lexical_search
from cofollow.llm.staging import start_run


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_all = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // n_all if n_all else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in terms(text) if c[w]
            )
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank + 1, None if unnamed else i, -s) for rank, (s, unnamed, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("words_per_block", [20_000, 12])
def test_search_equals_brute_force(spark, monkeypatch, words_per_block):
    monkeypatch.setattr(lexical_search, "WORDS_PER_BLOCK", words_per_block)
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", 200)
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", 4)
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(150)] + ["Ärger", "É_x", "x-y", "中文"]
    text = lambda n: " ".join(vocabulary[min(int(r.expovariate(0.03)), 153)] for _ in range(n))
    docs = [(i * 3, text(r.randrange(1, 80))) for i in range(500)]
    docs += [(5000 + i, docs[i][1]) for i in range(40)] + [(9000, None), (9001, ""), (9002, "?!"), (None, docs[1][1]), docs[7], (9003, "w1 " * 30_000)]
    items = [(i, text(12)) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "..."), (23, "UNKNOWN"), (None, "w100 W100 w3")]
    got = lexical_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score long").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"), start_run(spark, "test"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items)


def test_empty_tables_match_nothing(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    for docs, queries in ((none, some), (some, none), (none, none)):
        assert lexical_search.search(docs, queries.withColumnRenamed("doc_id", "item_id"), start_run(spark, "test")).count() == 0


def test_balls_bound_every_inner_product_and_are_left_closed():
    r = np.random.default_rng(1)
    groups = [r.choice(40, 5, replace=False) for _ in range(8)]
    rows = [np.sort(groups[i % 8]) for i in range(400)]
    values = r.uniform(1, 2, 2000)
    tree = lexical_search.BallTree(np.concatenate(rows), values, np.arange(0, 2000, 5), 40)
    query = np.zeros((40, 1))
    query[groups[0]] = 1
    bounds, closed = tree.bounds(query)[:, 0], 0
    exact = np.add.reduceat(query[np.concatenate(rows), 0] * values, np.arange(0, 2000, 5))
    for node, leaf in enumerate(tree.leaves):
        if leaf is not None:
            assert exact[leaf[0]].max() <= bounds[node]
            closed += bounds[node] < np.sort(exact)[-10]
    assert closed
