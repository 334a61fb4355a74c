"""Reports: coverage, exposure, shard balance and grade drift on hand-made rows, random graphs and the test tables."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cofollow.operators import ratings as R
from cofollow.operators import recommend as rec
from test_recommend import FOLLOWS, USERS, brute_force, hand_graph, ids

# 2026-01-05 00:00:00 UTC, a Monday.
MONDAY = 1767571200


def test_coverage_of_the_hand_graph(spark):
    users, follows = hand_graph(spark)
    ranked = rec.recommend(users, follows, since_ms=1000)
    out = rec.coverage(rec.active_seeds(users, 1000), ranked)
    got = sorted(tuple(r) for r in out.collect())
    # Seeds h1..h4 and h7; h4 gets nothing, h2 and h3 one candidate, h1 and h7 two.
    assert got == [
        (0, 1, 0.2, False, 0, None, None, None),
        (1, 2, 0.4, False, 2, 3, 3, 3.0),
        (2, 2, 0.4, True, 4, 3, 4, 3.25),
    ]


def test_grade_drift_bands_weeks_and_odd_grades(spark):
    ratings = spark.createDataFrame(
        [
            ("g1", "A", MONDAY), ("g1", "A", MONDAY - 1), ("g1", "A", MONDAY + 100),
            ("g2", "A", MONDAY + 200), ("g2", "S", 10**15),
            ("g3", "A+", MONDAY), ("g4", "d", MONDAY), ("g5", "B ", MONDAY),
            ("g6", "", MONDAY), ("g7", "C", MONDAY),
        ],
        "uid string, rating string, rated_s bigint",
    )
    # g3 has no level, g4 is not a user, g7 is listed twice with two levels.
    users = spark.createDataFrame(
        [("g1", 1, 15, 1), ("g2", 1, 20, 1), ("g3", 1, None, None), ("g5", 1, 3, 0),
         ("g6", 1, 4, 0), ("g7", 1, 14, 0), ("g7", 1, 16, 0)],
        "uid string, last_active_ms bigint, level int, flag int",
    )
    got = sorted((tuple(r) for r in R.grade_drift(ratings, users).collect()), key=repr)
    week, before = dt.date(2026, 1, 5), dt.date(2025, 12, 29)
    expected = [
        (before, "15+", "A", 1, 1, True, True, True),
        (week, "15+", "A", 3, 2, True, True, True),
        (week, "unknown", "A+", 1, 1, False, True, True),
        (week, "unknown", "d", 1, 1, False, True, True),
        (week, "below 4", "B ", 1, 1, False, True, False),
        (week, "4-14", "", 1, 1, False, True, True),
        (week, "15+", "C", 1, 1, True, False, False),
        (None, "15+", "S", 1, 1, True, True, True),
    ]
    assert got == sorted(expected, key=repr)


def test_candidate_exposure_of_the_hand_graph(spark):
    users, follows = hand_graph(spark)
    out = rec.candidate_exposure(rec.recommend(users, follows, since_ms=1000))
    got = sorted(tuple(r) for r in out.collect())
    # h2 is listed by h1, h3 and h7 (heading the last two); h3 by h1, h2 and h7; h2's and h3's own lists are too short to serve.
    assert got == [("h2", 3, 2, 2, 1, 4 / 3, 3), ("h3", 3, 2, 2, 1, 4 / 3, 4)]


def test_seed_shards_add_up_to_the_whole(spark, sf001, out_dir):
    from cofollow.plans import reports, weekly
    from cofollow.plans.warehouse import Warehouse

    balance = reports.seed_shard_balance(spark, sf001, n=20).collect()
    assert len({r.shard for r in balance}) == len(balance) <= 20
    total = {c: sum(r[c] for r in balance) for c in ("seeds", "fan_edges", "paths", "pairs", "pairs_above")}
    wh = Warehouse(spark, sf001)
    users, follows = wh.users(), wh.follows()
    paths = rec.co_follow_paths(users, follows, wh.since_ms)
    pairs = rec.overlap_counts(paths)
    assert total == {
        "seeds": rec.active_seeds(users, wh.since_ms).count(),
        "fan_edges": rec._fan_edges(users, follows, wh.since_ms, 4, None).where("is_seed").count(),
        "paths": paths.count(),
        "pairs": pairs.count(),
        "pairs_above": rec.overlap_threshold(pairs).count(),
    }
    # One shard on its own gives the same counts as in the whole run.
    top = max(balance, key=lambda r: r.paths)
    seeds = weekly.shard_seeds(spark, sf001, out_dir=out_dir)
    alone = rec.co_follow_paths(users, follows, wh.since_ms, seeds=seeds.where(f"shard = {top.shard}"))
    assert alone.count() == top.paths


def expected_coverage(user_rows, ranked, since, level):
    seeds = {u for u, t, lv, _ in user_rows if t is not None and t >= since and lv is not None and lv >= level}
    per_seed = {}
    for a, _, overlap, _ in ranked:
        per_seed.setdefault(a, []).append(overlap)
    groups = {}
    for a in seeds:
        groups.setdefault(len(per_seed.get(a, [])), []).append(per_seed.get(a, []))
    out = []
    for n, lists in groups.items():
        flat = [o for lst in lists for o in lst]
        out.append((n, len(lists), len(lists) / len(seeds), n >= 2, len(flat),
                    min(flat) if flat else None, max(flat) if flat else None,
                    sum(flat) / len(flat) if flat else None))
    return sorted(out)


def expected_exposure(ranked):
    length = {}
    for a, *_ in ranked:
        length[a] = length.get(a, 0) + 1
    by_cand = {}
    for a, c, overlap, rank in ranked:
        by_cand.setdefault(c, []).append((a, overlap, rank))
    return sorted(
        (c, len(v), sum(length[a] >= 2 for a, _, _ in v), sum(r == 1 for _, _, r in v),
         min(r for _, _, r in v), sum(r for _, _, r in v) / len(v), max(o for _, o, _ in v))
        for c, v in by_cand.items()
    )


@settings(max_examples=8, deadline=None)
@given(
    users=st.dictionaries(ids, st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                                         st.one_of(st.none(), st.integers(2, 6)),
                                         st.one_of(st.none(), st.integers(0, 1))), max_size=10),
    follows=st.lists(st.tuples(ids, ids), max_size=45),
    num=st.integers(0, 1),
    k=st.integers(1, 3),
)
def test_reports_match_brute_force(spark, users, follows, num, k):
    user_rows = [(u, t, lv, fl) for u, (t, lv, fl) in users.items()]
    u = spark.createDataFrame(user_rows, USERS)
    f = spark.createDataFrame(follows, FOLLOWS)
    ranked = rec.recommend(u, f, since_ms=2, min_level=4, num=num, k=k, materialize=False)
    expected = brute_force(user_rows, follows, 2, 4, num, k)
    coverage = sorted(tuple(r) for r in rec.coverage(rec.active_seeds(u, 2), ranked).collect())
    assert coverage == expected_coverage(user_rows, expected, 2, 4)
    exposure = sorted(tuple(r) for r in rec.candidate_exposure(ranked).collect())
    assert exposure == expected_exposure(expected)


def test_uptake_by_hand(spark):
    from cofollow.operators.recommend import list_uptake

    lists = spark.createDataFrame([("a", ["x", "y", "x"]), ("b", ["y", "z"])], "uid string, candidates array<string>")
    pairs = "follower_uid string, followee_uid string"
    later = spark.createDataFrame([("a", "x", "follow"), ("a", "x", "unfollow"), ("a", "y", "follow"), ("b", "z", "unfollow")], pairs + ", op string")
    out = list_uptake(lists, spark.createDataFrame([("a", "y"), ("b", "y")], pairs), later).orderBy("position").collect()
    assert [tuple(r) for r in out] == [(1, 2, 1, 1, 1.0), (2, 2, 1, 0, 0.0)]


def test_lag_by_hand(spark):
    from datetime import datetime

    from cofollow.sources.topic import stream_lag

    t = [datetime(2026, 1, d) for d in range(1, 6)]
    messages = spark.createDataFrame([(0, 1, t[3]), (0, 2, t[1]), (0, 5, t[2]), (0, 5, t[2]), (1, 7, t[4])], "msg_partition int, msg_offset long, msg_ts timestamp")
    commits = spark.createDataFrame([(0, 2), (0, 1), (9, 4)], "msg_partition int, msg_offset long")
    out = stream_lag(messages, commits).orderBy("msg_partition").collect()
    assert [tuple(r) for r in out] == [(0, 2, t[3], 5, t[3], 1), (1, None, None, 7, t[4], 1)]
