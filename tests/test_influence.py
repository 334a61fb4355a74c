"""Influence against the exact solution of its linear equations."""

import random

import numpy as np
import pytest

from cofollow.operators.influence import host_influence
from cofollow.plans import reports

FOLLOWS = "follower_uid string, followee_uid string"


def exact(uids, follows):
    """PageRank by solving the equations; a user who follows nobody spreads over all."""
    place = {u: i for i, u in enumerate(sorted(uids))}
    n = len(place)
    moves = np.zeros((n, n))
    for a, b in {(a, b) for a, b in follows if a != b}:
        moves[place[b], place[a]] = 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {u: scores[i] for u, i in place.items()}


def check(got, uids, follows):
    expected = exact(uids, follows)
    assert {r.uid for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        assert r.influence == pytest.approx(expected[r.uid], rel=1e-4)
        assert r.fans == len({a for a, b in follows if b == r.uid and a != b})
    assert sum(r.influence for r in got) == pytest.approx(1)


@pytest.mark.parametrize("shape", ["random", "chain", "no follows"])
def test_influence_solves_its_equations(spark, tmp_path, shape):
    r = random.Random(5)
    people = [f"u{i}" for i in range(40)] + ["", "U1"]
    follows = {
        "random": [(r.choice(people[:30]), r.choice(people)) for _ in range(150)] + [(p, "u0") for p in people] + [("u1", "u0")],
        "chain": [(f"u{i}", f"u{i + 1}") for i in range(8)] + [("u9", "u9"), ("x", "u1")],
        "no follows": [],
    }[shape]
    got = host_influence(spark.createDataFrame([(p,) for p in people], "uid string"), spark.createDataFrame(follows, FOLLOWS), str(tmp_path / "run"))
    check(got.collect(), set(people) | {u for pair in follows for u in pair}, follows)


def test_influence_where_readers_go_back_and_forth(spark, tmp_path):
    """A hub and its fans follow each other, so single terms keep swinging."""
    follows = [pair for i in range(3) for pair in ((f"f{i}", "hub"), ("hub", f"f{i}"))]
    users = spark.createDataFrame([("hub",)], "uid string")
    got = host_influence(users, spark.createDataFrame(follows, FOLLOWS), str(tmp_path / "run")).collect()
    expected = exact({u for pair in follows for u in pair}, follows)
    assert all(r.influence == pytest.approx(expected[r.uid], rel=1e-4) for r in got)


def test_influence_of_the_stored_graph(spark, sf001):
    follows = [tuple(r) for r in spark.read.parquet(f"{sf001}/graph_follows.parquet").select("follower_uid", "followee_uid").collect()]
    uids = {r[0] for r in spark.read.parquet(f"{sf001}/graph_users.parquet").select("uid").collect()} | {u for p in follows for u in p}
    check(reports.host_influence(spark, sf001).collect(), uids, follows)
