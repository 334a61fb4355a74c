"""Recommendation: the hand graph, brute force on random graphs, shards, and the plan."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cofollow.operators import recommend as rec
from cofollow.plans import weekly

USERS = "uid string, last_active_ms bigint, level int, flag int"
FOLLOWS = "follower_uid string, followee_uid string"


def hand_graph(spark):
    users = [
        ("h1", 2000, 10, 0), ("h2", 1000, 4, 1), ("h3", 2000, 20, 1), ("h4", 2000, 9, 1),
        ("h5", 2000, 3, 1), ("h6", 999, 9, 1), ("h7", 2000, 9, None),
        ("f1", 2000, None, None), ("f2", 2000, None, None), ("f3", 2000, None, None),
        ("f4", 2000, None, None), ("f5", None, None, None),
    ]
    hosts = [f"h{i}" for i in range(1, 8)]
    follows = [(f, h) for f in ("f1", "f2") for h in hosts]
    follows += [("f3", h) for h in ("h1", "h2", "h3", "h5", "h6", "h7")]
    follows += [("f4", "h1"), ("f4", "h3"), ("f5", "h1"), ("f5", "h4")]
    return spark.createDataFrame(users, USERS), spark.createDataFrame(follows, FOLLOWS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hand_graph(spark):
    users, follows = hand_graph(spark)
    out = rec.recommend(users, follows, since_ms=1000).select("uid", "candidate_uid", "overlap", "rank")
    assert rows(out) == [
        ("h1", "h2", 3, 2), ("h1", "h3", 4, 1), ("h2", "h3", 3, 1),
        ("h3", "h2", 3, 1), ("h7", "h2", 3, 1), ("h7", "h3", 3, 2),
    ]
    lists = rec.publishable_lists(rec.recommendation_lists(out))
    assert rows(lists) == [("h1", ["h3", "h2"]), ("h7", ["h2", "h3"])]


def test_hand_graph_top_one(spark):
    users, follows = hand_graph(spark)
    out = rec.recommend(users, follows, since_ms=1000, k=1).select("uid", "candidate_uid")
    assert ("h1", "h3") in rows(out) and ("h7", "h2") in rows(out) and len(rows(out)) == 4


def test_repeated_edges_count_once(spark):
    users, follows = hand_graph(spark)
    doubled = follows.unionByName(follows)
    a = rec.recommend(users, follows, since_ms=1000)
    b = rec.recommend(users, doubled, since_ms=1000)
    assert rows(a) == rows(b)


def brute_force(users, follows, since, level, num, k):
    active = {u for u, t, _, _ in users if t is not None and t >= since}
    seeds = {u for u, t, lv, _ in users if u in active and lv is not None and lv >= level}
    cands = {u for u, t, lv, fl in users if u in seeds and fl == 1}
    fans = {}
    for f, h in set(follows):
        fans.setdefault(h, set()).add(f)
    out = []
    for a in seeds:
        scored = []
        for c in cands:
            if c == a:
                continue
            n = len(fans.get(a, set()) & fans.get(c, set()) & active)
            if n > num:
                scored.append((-n, c))
        for rank, (neg, c) in enumerate(sorted(scored)[:k], start=1):
            out.append((a, c, -neg, rank))
    return sorted(out)


ids = st.sampled_from([f"u{i}" for i in range(9)] + ["", "0", "u1 "])


@settings(max_examples=12, deadline=None)
@given(
    users=st.dictionaries(ids, st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                                         st.one_of(st.none(), st.integers(2, 6)),
                                         st.one_of(st.none(), st.integers(0, 1))), max_size=10),
    follows=st.lists(st.tuples(ids, ids), max_size=45),
    num=st.integers(0, 2),
    k=st.integers(1, 3),
)
def test_matches_path_enumeration(spark, users, follows, num, k):
    user_rows = [(u, t, lv, fl) for u, (t, lv, fl) in users.items()]
    u = spark.createDataFrame(user_rows, USERS)
    f = spark.createDataFrame(follows, FOLLOWS)
    got = rows(rec.recommend(u, f, since_ms=2, min_level=4, num=num, k=k).select("uid", "candidate_uid", "overlap", "rank"))
    assert got == brute_force(user_rows, follows, 2, 4, num, k)


def test_plan_has_no_python_or_cartesian(spark, sf001):
    users = spark.read.parquet(f"{sf001}/graph_users.parquet")
    follows = spark.read.parquet(f"{sf001}/graph_follows.parquet")
    plan = rec.recommend(users, follows, 1769385600000)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    users = spark.read.parquet(f"{sf001}/graph_users.parquet")
    plan = rec.active_seeds(users, 1769385600000)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(last_active_ms,1769385600000)" in plan
    assert "ReadSchema: struct<uid:string,last_active_ms:bigint,level:int>" in plan


def test_shards_add_up_to_the_whole(spark, sf001, out_dir):
    whole = weekly.recommend(spark, sf001, out_dir=out_dir + "/a")
    sharded = weekly.recommend_for_seeds(spark, sf001, out_dir=out_dir + "/b")
    assert rows(whole.select("uid", "candidate_uid", "overlap", "rank")) == rows(
        sharded.select("uid", "candidate_uid", "overlap", "rank"))
    per_seed = sharded.groupBy("uid").agg(F.countDistinct("shard").alias("n"))
    assert per_seed.where("n > 1").count() == 0
    seeds = weekly.shard_seeds(spark, sf001, out_dir=out_dir + "/b")
    assert seeds.count() == weekly.active_seeds(spark, sf001).count() == seeds.select("uid").distinct().count()


def test_rerun_of_one_shard_replaces_only_that_shard(spark, sf001, out_dir):
    first = rows(weekly.recommend_for_seeds(spark, sf001, out_dir=out_dir))
    shards = {r[0] for r in first}
    shard = min(shards)
    rerun = rows(weekly.recommend_for_seeds(spark, sf001, out_dir=out_dir, shards=[shard]))
    assert rerun == [r for r in first if r[0] == shard]
    again = spark.read.parquet(f"{out_dir}/shard_recommendations")
    assert rows(again.select("shard", "uid", "candidate_uid", "overlap", "rank")) == first
    lines = spark.read.text(f"{out_dir}/shard_lists")
    assert lines.select("shard").distinct().count() == len(shards)


def test_one_job_per_shard_gives_the_same_rows(spark, sf001, out_dir):
    together = rows(weekly.recommend_for_seeds(spark, sf001, out_dir=out_dir + "/a", shards=[0, 1, 2]))
    apart = rows(weekly.recommend_for_seeds(spark, sf001, out_dir=out_dir + "/b", shards=[0, 1, 2], one_job_per_shard=True))
    assert together == apart and {r[0] for r in together} <= {0, 1, 2}


def test_popular_host_partition_is_split(spark):
    from cofollow.session import JOB_SETTINGS

    hosts = [(f"h{i}", 2000, 10, 1) for i in range(10)]
    fans = [(f"f{i}", 2000, None, None) for i in range(3000)]
    users = spark.createDataFrame(hosts + fans, USERS)
    # Every fan follows h0, so h0's partition of the role join holds most edges.
    follows = spark.createDataFrame(
        [(f"f{i}", "h0") for i in range(3000)] + [(f"f{i}", f"h{1 + i % 9}") for i in range(0, 3000, 10)], FOLLOWS
    )
    settings = dict(JOB_SETTINGS)
    settings.update({
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    })
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        edges = rec._fan_edges(users, follows, 1000, 4, None)
        got = edges.collect()
        plan = edges._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    assert len(got) == 3300 and len({(r.follower_uid, r.followee_uid) for r in got}) == 3300
