"""Weekly recommendation: rank other well-rated hosts by the active fans they share with each host.

For cut-off ``since_ms``, level ``L``, threshold ``num`` and list length ``k``::

    active(u)     = u.last_active_ms >= since_ms          (missing or NULL is inactive)
    seed(a)       = active(a) and a.level >= L             (the flag is not tested)
    candidate(c)  = active(c) and c.level >= L and c.flag = 1
    overlap(a, c) = number of distinct active b with edges b->a and b->c, c != a
    list(a)       = candidates with overlap > num, by overlap descending, then
                    candidate uid ascending by code point, first k

A fan may equal the host or the candidate through a self-follow; whether the
host already follows the candidate does not matter.

Plan, and why it holds at scale:

1. Tag each edge with the role of its followed user (seed, candidate) by one
   join of the edges with the much smaller set of users that are seeds or
   candidates. Popular hosts are followed from everywhere, so this join's key
   is skewed; adaptive execution either broadcasts the role table after
   measuring it or splits the hot partition of the edge side.
2. Keep edges of active fans with a semi-join on the fan (Catalyst runs it
   before the role join, where it shrinks the edge table earliest) and remove
   repeated edges, which needs no shuffle of its own after the role join.
3. Checkpoint those fan edges once, since both sides of the self-join read
   them; each side shuffles only its own part (seed edges, candidate edges) by
   fan. Count paths per (seed, candidate) with map-side partial counts, so the
   paths themselves are never shuffled.
4. Keep overlap > num, then a ``row_number`` window per seed with limit k,
   which Spark applies per task before the shuffle: a seed sends at most k rows
   per task however many fans it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.session import checkpoint_root

DEFAULT_MIN_LEVEL = 4
DEFAULT_THRESHOLD = 2
DEFAULT_TOP_K = 30

# Seeds and candidates of one fan that meet in one part of the self-join: up to a million paths.
USERS_PER_PART = 1_000


def _active(since_ms: int):
    return F.col("last_active_ms") >= F.lit(since_ms)


def active_users(users: DataFrame, since_ms: int) -> DataFrame:
    return users.where(_active(since_ms)).select("uid")


def active_seeds(users: DataFrame, since_ms: int, min_level: int = DEFAULT_MIN_LEVEL) -> DataFrame:
    """Hosts active since the cut-off with level >= ``min_level``, whatever their flag."""
    return users.where(_active(since_ms) & (F.col("level") >= F.lit(min_level))).select("uid")


def eligible_candidates(users: DataFrame, since_ms: int, min_level: int = DEFAULT_MIN_LEVEL) -> DataFrame:
    """Users who may be recommended: active, level >= ``min_level`` and flag 1."""
    ok = _active(since_ms) & (F.col("level") >= F.lit(min_level)) & (F.col("flag") == 1)
    return users.where(ok).select("uid")


def active_follows(follows: DataFrame, users: DataFrame, since_ms: int) -> DataFrame:
    """Distinct edges whose fan is active; the followed side is not tested."""
    fans = active_users(users, since_ms).withColumnRenamed("uid", "follower_uid")
    return follows.select("follower_uid", "followee_uid").join(fans, "follower_uid", "left_semi").distinct()


def seed_fans(seeds: DataFrame, follows: DataFrame) -> DataFrame:
    """First hop: ``(uid, fan_uid)`` for every distinct edge into a seed, fans untested."""
    s = seeds.select(F.col("uid").alias("followee_uid"))
    hop = follows.select("follower_uid", "followee_uid").join(s, "followee_uid", "left_semi")
    return hop.select(F.col("followee_uid").alias("uid"), F.col("follower_uid").alias("fan_uid")).distinct()


def _roles(users: DataFrame, since_ms: int, min_level: int, seeds: DataFrame | None) -> DataFrame:
    """``(followee_uid, is_seed, is_cand, shard)`` for users that are seeds or candidates."""
    good = _active(since_ms) & (F.col("level") >= F.lit(min_level))
    cand = good & F.coalesce(F.col("flag") == 1, F.lit(False))
    if seeds is None:
        roles = users.where(good).select(
            "uid", F.lit(True).alias("is_seed"), cand.alias("is_cand"), F.lit(None).cast("int").alias("shard")
        )
    else:
        shard = F.col("shard").cast("int") if "shard" in seeds.columns else F.lit(None).cast("int")
        given = seeds.select("uid", F.lit(True).alias("is_seed"), F.lit(False).alias("is_cand"), shard.alias("shard"))
        cands = users.where(cand).select(
            "uid", F.lit(False).alias("is_seed"), F.lit(True).alias("is_cand"), F.lit(None).cast("int").alias("shard")
        )
        roles = given.unionByName(cands).groupBy("uid").agg(
            F.max("is_seed").alias("is_seed"), F.max("is_cand").alias("is_cand"), F.max("shard").alias("shard")
        )
    return roles.withColumnRenamed("uid", "followee_uid")


def _fan_edges(users: DataFrame, follows: DataFrame, since_ms: int, min_level: int, seeds: DataFrame | None) -> DataFrame:
    """Distinct edges from an active fan into a seed or a candidate, partitioned by fan."""
    roles = _roles(users, since_ms, min_level, seeds)
    fans = active_users(users, since_ms).withColumnRenamed("uid", "follower_uid")
    tagged = follows.select("follower_uid", "followee_uid").join(roles, "followee_uid")
    return tagged.join(fans, "follower_uid", "left_semi").distinct()


def co_follow_paths(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    min_level: int = DEFAULT_MIN_LEVEL,
    seeds: DataFrame | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Second hop: ``(uid, fan_uid, candidate_uid, shard)``, one row per distinct path.

    ``seeds`` (a ``uid`` column, optionally ``shard``) replaces the seed test;
    given seeds are used as they are, without testing them again.

    Both sides of the self-join come from the same fan edges, but each side's
    role filter is pushed down to the scan, so without ``materialize`` Spark
    computes the edge pipeline (two shuffles of the edge table) once per side.
    With ``materialize`` the fan edges are checkpointed to the cluster's
    checkpoint folder once and both sides read them; that also cuts the
    lineage, so a lost executor does not recompute the edge joins.
    """
    edges = _fan_edges(users, follows, since_ms, min_level, seeds)
    if materialize:
        checkpoint_root(users.sparkSession)
        edges = edges.checkpoint()
    return _paths_of(edges)


def _busy_fans(edges: DataFrame) -> DataFrame:
    """``(fan_uid, seed_parts, cand_parts)`` of fans with more paths than one part of the self-join takes.

    Such a fan has few edges but one path per seed and candidate it follows, so Spark, which splits
    partitions by their bytes, would leave all of its paths to one task.
    """
    parts = {f"{kind}_parts": F.ceil(F.sum(F.col(f"is_{kind}").cast("long")) / USERS_PER_PART) for kind in ("seed", "cand")}
    return edges.groupBy(F.col("follower_uid").alias("fan_uid")).agg(*[n.alias(c) for c, n in parts.items()]).where(
        F.col("seed_parts") * F.col("cand_parts") > 1
    )


def _paths_of(edges: DataFrame) -> DataFrame:
    """The self-join of fan edges on the fan: one row per seed, fan and other candidate."""
    seeds, cands = _dealt_sides(edges)
    return seeds.join(cands, ["fan_uid", "seed_part", "cand_part"]).where(F.col("candidate_uid") != F.col("uid")).select(
        "uid", "fan_uid", "candidate_uid", "shard"
    )


def _dealt_sides(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seeds and candidates per fan, dealt so that every pair of a fan meets in exactly one part.

    A busy fan's seeds are cut into rows and its candidates into columns of a grid. Each seed is copied to
    the parts of its row and each candidate to those of its column, so the copies grow with the root of the
    number of parts.
    """
    s = edges.where(F.col("is_seed")).select(
        F.col("follower_uid").alias("fan_uid"), F.col("followee_uid").alias("uid"), "shard"
    )
    c = edges.where(F.col("is_cand")).select(
        F.col("follower_uid").alias("fan_uid"), F.col("followee_uid").alias("candidate_uid")
    )
    busy = _busy_fans(edges)

    def dealt(side: DataFrame, user: str, own: str, other: str) -> DataFrame:
        count = lambda kind: F.greatest(F.coalesce(f"{kind}_parts", F.lit(1)), F.lit(1))
        copies = F.explode(F.sequence(F.lit(0).cast("long"), count(other) - 1))
        parts = side.join(busy, "fan_uid", "left").withColumn(f"{own}_part", F.pmod(F.xxhash64(user), count(own)))
        return parts.withColumn(f"{other}_part", copies).drop("seed_parts", "cand_parts")

    return dealt(s, "uid", "seed", "cand"), dealt(c, "candidate_uid", "cand", "seed")


def overlap_counts(paths: DataFrame) -> DataFrame:
    """``(uid, candidate_uid, overlap, shard)``: paths per pair, which equals the shared active fans."""
    return paths.groupBy("uid", "candidate_uid").agg(
        F.count(F.lit(1)).alias("overlap"), F.max("shard").alias("shard")
    )


def overlap_threshold(pairs: DataFrame, num: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs with overlap strictly above ``num``."""
    return pairs.where(F.col("overlap") > F.lit(num))


def top_candidates(pairs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank per uid by overlap descending, then candidate uid ascending; keep rank <= k."""
    w = Window.partitionBy("uid").orderBy(F.col("overlap").desc(), F.col("candidate_uid").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.lit(k))


def recommendation_lists(ranked: DataFrame) -> DataFrame:
    """``(uid, candidates)``: each seed's candidates in rank order; at most k long."""
    keys = ["uid", "shard"] if "shard" in ranked.columns else ["uid"]
    packed = F.array_sort(F.collect_list(F.struct("rank", "candidate_uid")))
    return ranked.groupBy(*keys).agg(packed.alias("p")).select(
        *keys, F.transform("p", lambda x: x["candidate_uid"]).alias("candidates")
    )


def publishable_lists(lists: DataFrame, min_candidates: int = 2) -> DataFrame:
    """Lists of at least ``min_candidates``; the store receives only these."""
    return lists.where(F.size("candidates") >= F.lit(min_candidates))


def recommend(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    min_level: int = DEFAULT_MIN_LEVEL,
    num: int = DEFAULT_THRESHOLD,
    k: int = DEFAULT_TOP_K,
    seeds: DataFrame | None = None,
    materialize: bool = True,
) -> DataFrame:
    """``(uid, candidate_uid, overlap, rank, shard)``: one row per seed and kept candidate.

    ``materialize`` is passed to ``co_follow_paths``; turn it off for small
    graphs, where Spark broadcasts the role tables and the second pass is cheap.
    """
    pairs = overlap_counts(co_follow_paths(users, follows, since_ms, min_level, seeds, materialize))
    return top_candidates(overlap_threshold(pairs, num), k).select(
        "uid", "candidate_uid", "overlap", F.col("rank").cast("int").alias("rank"), "shard"
    )


def fan_recommendations(ranked: DataFrame, follows: DataFrame, fans: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Hosts for each fan from the lists of the hosts it follows: ``(uid, candidate_uid, score, sources, rank)``.

    ``ranked`` holds the hosts' lists, one row per host and candidate with its overlap, and ``fans`` a
    ``uid`` column. ``sources`` counts the followed hosts whose list holds the candidate and ``score`` adds
    up its overlaps there. The fan itself and those it follows are left out; the ``k`` best are kept.

    A host's list travels as one row, so the join that gives it to the fans repeats it per edge only, and
    a host followed from everywhere is split over tasks. The joined edge itself marks its host as
    followed, which needs no second join with the edges. The rows are then shuffled once, by fan, for the
    scores and the ranking: before that, hardly any share fan and candidate, and combining them would fill
    a task's memory with all candidates of its edges.
    """
    # The key is made anew, so that the lists are shuffled once more for the join: Spark splits a hot
    # partition only if both sides come straight from a shuffle.
    lists = ranked.groupBy("uid").agg(
        F.collect_list(F.struct("candidate_uid", F.col("overlap").cast("long").alias("overlap"))).alias("listed")
    ).select(F.concat("uid", F.lit("")).alias("followee_uid"), "listed")
    edges = follows.select("follower_uid", "followee_uid").distinct().join(
        fans.select(F.col("uid").alias("follower_uid")), "follower_uid", "left_semi"
    )
    followed = F.array(F.struct(F.col("followee_uid").alias("candidate_uid"), F.lit(None).cast("long").alias("overlap")))
    passed_on = edges.join(lists, "followee_uid", "left").select(
        F.col("follower_uid").alias("uid"), F.inline(F.concat(followed, F.coalesce("listed", F.array())))
    )
    scores = passed_on.where(F.col("candidate_uid") != F.col("uid")).repartition("uid").groupBy("uid", "candidate_uid").agg(
        F.sum("overlap").alias("score"), F.count("overlap").cast("int").alias("sources"), F.count("*").alias("all")
    )
    best = Window.partitionBy("uid").orderBy(F.desc("score"), "candidate_uid")
    return (
        scores.where(F.col("all") == F.col("sources")).drop("all")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    )


def overlap_backtest(pairs: DataFrame, edges: DataFrame, later_events: DataFrame) -> DataFrame:
    """How often pairs of each overlap became follows: ``(overlap, pairs, already, followed, uptake)``.

    ``pairs(uid, candidate_uid, overlap)`` were counted on the graph with ``edges``. ``already`` counts the
    pairs whose host followed the candidate then, ``followed`` the others with a follow among the later
    events, even if it was taken back. ``uptake`` is the share followed of those not yet followed.

    Pairs are unique, so both joins have even keys, and only counts per overlap leave the last stage.
    """
    pair = ["uid", "candidate_uid"]
    named = [F.col("follower_uid").alias("uid"), F.col("followee_uid").alias("candidate_uid")]
    before = edges.select(*named, F.lit(True).alias("before"))
    later = later_events.where(F.col("op") == "follow").select(*named).distinct().withColumn("later", F.lit(True))
    old, new = F.col("before").isNotNull(), F.col("later").isNotNull()
    counts = pairs.select(*pair, "overlap").join(before, pair, "left").join(later, pair, "left").groupBy("overlap").agg(
        F.count("*").alias("pairs"), F.count_if(old).alias("already"), F.count_if(~old & new).alias("followed")
    )
    open_to_follow = F.col("pairs") - F.col("already")
    return counts.withColumn("uptake", F.when(open_to_follow > 0, F.col("followed") / open_to_follow))


def coverage(seeds: DataFrame, ranked: DataFrame, min_candidates: int = 2) -> DataFrame:
    """How many seeds get a list of each length, to see the threshold's effect.

    ``(list_length, seeds, share, publishable, candidates, min_overlap,
    max_overlap, mean_overlap)``, one row per list length; length 0 counts the
    seeds that get no list. ``share`` is the fraction of all seeds,
    ``publishable`` whether lists of that length reach the store, and the
    overlap columns describe the kept candidates of those seeds (NULL at
    length 0).

    ``ranked`` is reduced to one row per seed, then joined to the seeds on
    ``uid``; only the final table of at most k + 1 rows is brought together
    to compute the shares.
    """
    per_seed = ranked.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("overlap").alias("lo"),
        F.max("overlap").alias("hi"),
        F.sum("overlap").alias("total"),
    )
    joined = seeds.select("uid").join(per_seed, "uid", "left")
    by_length = joined.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("list_length")).agg(
        F.count(F.lit(1)).alias("seeds"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("candidates"),
        F.min("lo").alias("min_overlap"),
        F.max("hi").alias("max_overlap"),
        F.sum("total").alias("total"),
    )
    everything = Window.partitionBy(F.lit(0))
    return by_length.select(
        "list_length",
        "seeds",
        (F.col("seeds") / F.sum("seeds").over(everything)).alias("share"),
        (F.col("list_length") >= F.lit(min_candidates)).alias("publishable"),
        "candidates",
        "min_overlap",
        "max_overlap",
        F.when(F.col("candidates") > 0, F.col("total") / F.col("candidates")).alias("mean_overlap"),
    )


def candidate_exposure(ranked: DataFrame, min_candidates: int = 2) -> DataFrame:
    """How often each candidate is recommended, to see whether a few hosts take most slots.

    ``(candidate_uid, lists, served_lists, rank_one, best_rank, mean_rank,
    max_overlap)``: ``lists`` counts the seeds whose list holds the candidate,
    ``served_lists`` those lists long enough to be published, ``rank_one`` the
    lists it heads. ``ranked`` is one row per seed and candidate with its rank.

    The list length is a window per seed over at most k rows, on data already
    partitioned by seed. The count per candidate is combined per task before
    its shuffle, so a candidate in a third of all lists sends one row per task.
    """
    length = F.count(F.lit(1)).over(Window.partitionBy("uid"))
    rows = ranked.select("uid", "candidate_uid", "rank", "overlap", length.alias("n"))
    served = F.count_if(F.col("n") >= F.lit(min_candidates))
    return rows.groupBy("candidate_uid").agg(
        F.count(F.lit(1)).alias("lists"),
        served.alias("served_lists"),
        F.count_if(F.col("rank") == 1).alias("rank_one"),
        F.min("rank").alias("best_rank"),
        F.sum("rank").alias("rank_sum"),
        F.max("overlap").alias("max_overlap"),
    ).select(
        "candidate_uid", "lists", "served_lists", "rank_one", "best_rank",
        (F.col("rank_sum") / F.col("lists")).alias("mean_rank"), "max_overlap",
    )


def shard_balance(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    seeds: DataFrame,
    min_level: int = DEFAULT_MIN_LEVEL,
    num: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Work per seed shard: ``(shard, seeds, fan_edges, paths, pairs, pairs_above)``.

    ``seeds`` has ``uid`` and ``shard``. ``fan_edges`` counts the distinct
    edges from active fans into the shard's seeds, ``paths`` the co-follow
    paths of those seeds (the rows the self-join produces), ``pairs`` the
    distinct seed and candidate pairs and ``pairs_above`` those with overlap
    above ``num``. A shard far above the others holds a popular host's fans.

    The fan edges are checkpointed and read by both the edge count and the
    self-join; the paths are counted through the per-pair overlaps, which are
    combined per task, so no path is shuffled. Each count is at most one row
    per shard before the shards are joined.
    """
    edges = _fan_edges(users, follows, since_ms, min_level, seeds)
    checkpoint_root(users.sparkSession)
    edges = edges.checkpoint()
    per_seed = seeds.groupBy(F.col("shard").cast("int").alias("shard")).agg(F.count_distinct("uid").alias("seeds"))
    per_edge = edges.where(F.col("is_seed")).groupBy("shard").agg(F.count(F.lit(1)).alias("fan_edges"))
    pairs = overlap_counts(_paths_of(edges))
    per_pair = pairs.groupBy("shard").agg(
        F.sum("overlap").alias("paths"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("overlap") > F.lit(num)).alias("pairs_above"),
    )
    out = per_seed.join(per_edge, "shard", "left").join(per_pair, "shard", "left")
    return out.select(
        "shard",
        "seeds",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("fan_edges", "paths", "pairs", "pairs_above")],
    )


def list_uptake(lists: DataFrame, edges: DataFrame, later_events: DataFrame) -> DataFrame:
    """Per list position, the candidates shown, those already followed, and those followed later.

    ``lists(uid, candidates)`` were shown when the graph had ``edges``. A candidate repeated in a
    list counts at its first place. ``uptake`` is the share followed of those not yet followed.
    """
    pair = ["follower_uid", "followee_uid"]
    shown = (
        lists.select(F.col("uid").alias("follower_uid"), F.posexplode("candidates").alias("place", "followee_uid"))
        .groupBy(*pair).agg((F.min("place") + 1).alias("position"))
    )
    later = later_events.where(F.col("op") == "follow").select(*pair).distinct().withColumn("later", F.lit(True))
    old, new = F.col("before").isNotNull(), F.col("later").isNotNull()
    counts = (
        shown.join(edges.select(*pair, F.lit(True).alias("before")), pair, "left").join(later, pair, "left")
        .groupBy("position")
        .agg(F.count("*").alias("shown"), F.count_if(old).alias("already"), F.count_if(~old & new).alias("followed"))
    )
    open_to_follow = F.col("shown") - F.col("already")
    return counts.withColumn("uptake", F.when(open_to_follow > 0, F.col("followed") / open_to_follow))
