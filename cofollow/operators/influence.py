"""How much standing each user has in the follow graph, where a much-followed fan counts for more.

The score is PageRank: with probability 0.85 a reader moves on to one of the users that the current one
follows, else (or if there is none) to any user. The score is the share of time spent at a user.

It is summed as a series: term k holds what paths of k follows bring. Terms are non-negative and every six
of them come from the six before by the same steps. So the least and the greatest ratio of two such blocks
bound the sum of all further terms on both sides. The middle is added, and the rounds end once the bounds are
close enough for every user. Single terms would not do: between users who follow each other they swing for ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.graph import PAIR

DAMPING = 0.85
# Greatest relative error of a score.
PRECISION = 1e-4
# Terms compared at a time; a multiple of the commonest lengths of follow circles.
BLOCK = 6


def _next_terms(state: DataFrame, edges: DataFrame) -> DataFrame:
    """One more follow for every path. The shares are added to the sums by one aggregation per user, combined before its shuffle."""
    moved = edges.join(state.where("term > 0").select(F.col("uid").alias("follower_uid"), "term"), "follower_uid")
    share, none = F.col("term") * F.col("weight"), F.lit(0.0)
    shares = moved.select(F.col("followee_uid").alias("uid"), share.alias("term"), share.alias("block"), none.alias("last"), share.alias("total"))
    known = state.select("uid", none.alias("term"), "block", "last", "total")
    return known.unionAll(shares).groupBy("uid").agg(*(F.sum(c).alias(c) for c in ("term", "block", "last", "total")))


def _rest(state: DataFrame) -> tuple[float, float]:
    """``(factor, error)``: the further terms add about ``factor * block``, with this relative error of the totals."""
    ratio = F.when(F.col("last") > 0, F.col("block") / F.col("last"))
    low, high, part, mass = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("block") / F.col("total")), F.sum("block")).first()
    if not mass:
        return 0.0, 0.0
    # What all further terms hold together; no total is below 1.
    by_mass = mass * DAMPING**BLOCK / (1 - DAMPING**BLOCK)
    if high >= 1:
        return 0.0, by_mass
    low, high = low / (1 - low), high / (1 - high)
    return min(((low + high) / 2, part * (high - low) / 2), (0.0, by_mass), key=lambda bound: bound[1])


def host_influence(users: DataFrame, follows: DataFrame, folder: str, precision: float = PRECISION) -> DataFrame:
    """``(uid, influence, fans)`` of every uid in ``users`` or at an end of ``follows``; all influence adds up to 1.

    Repeated edges count once and self-follows not at all. Every round is written below ``folder``, from
    where the next one starts, also after executors are lost.
    """
    spark = users.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = written(follows.select(*PAIR).distinct(), "pairs")
    ends = pairs.select(F.explode(F.array(*PAIR)).alias("uid"))
    others = pairs.where("follower_uid <> followee_uid")
    followed = others.groupBy("follower_uid").agg((F.lit(DAMPING) / F.count("*")).alias("weight"))
    edges = written(others.join(followed, "follower_uid"), "edges")
    one, none = F.lit(1.0), F.lit(0.0)
    uids = users.select("uid").unionAll(ends).distinct()
    state = written(uids.select("uid", one.alias("term"), one.alias("block"), none.alias("last"), one.alias("total")), "terms-1")
    terms, factor, error = 1, 0.0, 1.0
    # Dividing by the sum of all scores, which may be as far off, doubles the error.
    while error > precision / 2.1:
        if terms % BLOCK == 0:
            state = state.withColumns({"last": F.col("block"), "block": none})
        terms += 1
        state = written(_next_terms(state, edges), f"terms-{terms}")
        if terms % BLOCK == 0 and terms > BLOCK:
            factor, error = _rest(state)
    scored = state.select("uid", (F.col("total") + F.lit(factor) * F.col("block")).alias("score"))
    total = scored.agg(F.sum("score")).first()[0]
    fans = edges.groupBy(F.col("followee_uid").alias("uid")).agg(F.count("*").alias("fans"))
    return scored.join(fans, "uid", "left").select(
        "uid", (F.col("score") / F.lit(total)).alias("influence"), F.coalesce("fans", F.lit(0)).cast("bigint").alias("fans")
    )
