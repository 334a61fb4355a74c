"""Merkle manifests against a plain recursive version."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cofollow.llm import merkle
from cofollow.llm.staging import start_run


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and each leaf's siblings, level by level."""
    proofs, spans = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, wider = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for j in range(len(run)):
                for leaf in spans[i + j]:
                    proofs[leaf] += "".join(run[:j] + run[j + 1 :])
            above.append(h(*run))
            wider.append(sum(spans[i : i + 3], []))
        nodes, spans = above, wider
    return nodes[0], proofs


def expected(rows):
    """``{(doc_id, leaf, proof, subroot, root)}`` with repeats, for rows of (doc_id, source, text)."""
    def leaf(row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[1])]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, proofs = tree([t[0] for t in trees])
    return sorted((str(r[0]), leaf(r), h(own + proofs[i]), trees[i][0], root) for i, g in enumerate(groups) for r, own in zip(g, trees[i][1]))


SIZES = [
    {"a": 1}, {"a": 7}, {"a": 1, "b": 1}, {None: 2, "": 3, "a": 1, "ä": 4, "z": 9, "B": 10, "c": 28}, {f"s{i}": 1 + i % 2 for i in range(11)},
]


@pytest.mark.parametrize("levels, sizes", [(7, SIZES[0]), (7, SIZES[1]), (7, SIZES[2]), (2, SIZES[3]), (1, SIZES[4])])
def test_manifest_equals_recursive_version(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = [(i * 7 % 1000, s, f"text {i}\n" if i % 5 else None) for s, n in sizes.items() for i in range(n)]
    rows += [(None, rows[0][1], "no id"), (None, rows[0][1], "no id"), rows[0]]
    docs = spark.createDataFrame([(*r, "kept", "old") for r in rows], "doc_id long, source string, text string, tree string, root string")
    leaves = docs.withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    found = merkle.manifest(leaves, "source", "doc_id", "leaf", start_run(spark, "test")).withColumn("again", merkle.folded_root("leaf"))
    got = found.withColumn("proof", merkle.proof_digest()).collect()
    assert sorted((str(r.doc_id), r.leaf, r.proof, r.subroot, r.root) for r in got) == expected(rows)
    assert all(r.again == r.root and r.tree == "kept" for r in got)


def test_changed_row_gives_another_root(spark):
    docs = spark.createDataFrame([(i, "a", "x\ny") for i in range(5)], "doc_id long, source string, text string")
    leaves = docs.withColumn("leaf", merkle.row_digest("doc_id", "text"))
    found = merkle.manifest(leaves, "source", "doc_id", "leaf", start_run(spark, "test"))
    changed = merkle.folded_root(merkle.row_digest("doc_id", F.replace("text", F.lit("\n"), F.lit(""))))
    assert found.where(changed == F.col("root")).count() == 0


def test_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.manifest(docs, "source", "doc_id", "leaf", start_run(spark, "test")).count() == 0
