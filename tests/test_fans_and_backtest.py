"""Fan recommendations and the overlap backtest against brute force; busy fans and large shards split."""

import os
import random
import re
from collections import Counter

import pytest

from cofollow.operators import recommend as rec
from cofollow.sources import lists

FOLLOWS = "follower_uid string, followee_uid string"


def random_edges(r, n, people):
    return [(r.choice(people), r.choice(people)) for _ in range(n)]


@pytest.mark.parametrize("seed", range(4))
def test_fan_recommendations_equal_brute_force(spark, seed):
    r, people = random.Random(seed), [f"u{i}" for i in range(14)] + ["", "U1"]
    follows = random_edges(r, 70, people) + [(p, "u0") for p in people] + [("u1", "u0")]
    listed = {h: r.sample(people, r.randrange(1, 6)) for h in r.sample(people, 9)}
    ranked = [(h, c, r.randrange(3, 6)) for h, candidates in listed.items() for c in candidates if c != h]
    fans = r.sample(people, 12)
    expected = []
    for fan in fans:
        followed = {h for f, h in follows if f == fan}
        score, sources = Counter(), Counter()
        for h, c, overlap in ranked:
            if h in followed and c not in followed and c != fan:
                score[c] += overlap
                sources[c] += 1
        best = sorted(score, key=lambda c: (-score[c], c.encode()))[:3]
        expected += [(fan, c, score[c], sources[c], i + 1) for i, c in enumerate(best)]
    got = rec.fan_recommendations(
        spark.createDataFrame(ranked, "uid string, candidate_uid string, overlap long"), spark.createDataFrame(follows, FOLLOWS),
        spark.createDataFrame([(f,) for f in fans], "uid string"), k=3,
    )
    assert sorted(map(tuple, got.select("uid", "candidate_uid", "score", "sources", "rank").collect())) == sorted(expected) != []


def test_followed_host_is_split_over_tasks(spark):
    """One host followed by everyone, at thresholds that fit the small table."""
    follows = spark.range(60_000).selectExpr("cast(id as string) follower_uid", "if(id % 20 = 0, concat('h', id % 97), 'star') followee_uid")
    ranked = spark.createDataFrame([(h, f"c{i}", 5) for h in ["star", *(f"h{i}" for i in range(97))] for i in range(3)], "uid string, candidate_uid string, overlap long")
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    try:
        got = rec.fan_recommendations(ranked, follows, follows.selectExpr("follower_uid uid"))
        assert len(got.collect()) == 180_000
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("seed", range(3))
def test_backtest_equals_brute_force(spark, seed):
    r, people = random.Random(seed), [f"u{i}" for i in range(12)]
    edges = set(random_edges(r, 50, people))
    pairs = {(a, c): r.randrange(1, 4) for a, c in random_edges(r, 60, people) if a != c}
    events = [(*e, r.choice(["follow", "unfollow"])) for e in random_edges(r, 80, people)]
    expected = []
    for overlap in set(pairs.values()):
        own = [p for p, n in pairs.items() if n == overlap]
        already = [p for p in own if p in edges]
        followed = [p for p in own if p not in edges and (*p, "follow") in events]
        expected.append((overlap, len(own), len(already), len(followed), len(followed) / (len(own) - len(already)) if len(own) > len(already) else None))
    got = rec.overlap_backtest(
        spark.createDataFrame([(*p, n) for p, n in pairs.items()], "uid string, candidate_uid string, overlap long"),
        spark.createDataFrame(list(edges), FOLLOWS), spark.createDataFrame(events, f"{FOLLOWS}, op string"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_copies_of_a_busy_fan_grow_with_the_root_of_its_parts(spark, monkeypatch):
    monkeypatch.setattr(rec, "USERS_PER_PART", 10)
    edges = [("busy", f"h{i}", True, True, None) for i in range(100)] + [("calm", f"h{i}", True, i == 0, None) for i in range(5)]
    seeds, cands = rec._dealt_sides(spark.createDataFrame(edges, "follower_uid string, followee_uid string, is_seed boolean, is_cand boolean, shard int"))
    # 10,000 paths in 100 parts: each of the 200 rows goes to 10 parts, not to 100.
    assert seeds.where("fan_uid = 'busy'").count() == cands.where("fan_uid = 'busy'").count() == 1000
    assert (seeds.where("fan_uid = 'calm'").count(), cands.where("fan_uid = 'calm'").count()) == (5, 1)
    both = seeds.join(cands, ["fan_uid", "seed_part", "cand_part"]).select("fan_uid", "uid", "candidate_uid")
    assert both.count() == both.distinct().count() == 100 * 100 + 5


def test_large_shard_is_written_by_several_tasks(spark, tmp_path):
    data = spark.range(20_000).selectExpr("if(id % 10 = 0, 1, 0) shard", "cast(id as string) uid", "array(sha2(string(id), 256)) candidates")
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        lists.export_sharded(data.repartition(8), str(tmp_path / "lists"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    parts = {s: len([f for f in os.listdir(tmp_path / "lists" / f"shard={s}") if f.startswith("part-")]) for s in (0, 1)}
    assert parts[0] > 3 and lists.read_list_files(spark, str(tmp_path / "lists")).count() == 20_000


def test_export_writes_exactly_the_files_asked_for(spark, tmp_path):
    two = spark.createDataFrame([("h1", ["a"]), ("h2", ["b", "c"])], "uid string, candidates array<string>")
    for n in (7, 1, 3):
        lists.export_recommendations(two, str(tmp_path / "lists"), n)
        assert len([f for f in os.listdir(tmp_path / "lists") if f.startswith("part-")]) == n
        assert sorted(r.value for r in spark.read.text(str(tmp_path / "lists")).collect()) == ["h1\ta", "h2\tb,c"]


def test_candidates_of_fans_are_shuffled_once_by_fan(spark):
    ranked = spark.createDataFrame([("h", "c", 5), ("h", "d", 4), ("i", "c", 3)], "uid string, candidate_uid string, overlap long")
    follows = spark.createDataFrame([("f", "h"), ("f", "i"), ("g", "h"), ("g", "c")], "follower_uid string, followee_uid string")
    fans = spark.createDataFrame([("f",), ("g",)], "uid string")
    best = rec.fan_recommendations(ranked, follows, fans)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(uid#\d+, candidate_uid#\d+", plan)
    assert {tuple(r) for r in best.collect()} == {("f", "c", 8, 2, 1), ("f", "d", 4, 1, 2), ("g", "d", 4, 1, 1)}
