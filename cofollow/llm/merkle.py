"""A Merkle manifest: one digest for a whole dataset, and for each row the proof that it belongs to it.

Rows form one tree per group. Their digests are the leaves, in a fixed order; every three neighbouring
nodes hash to their parent until one is left. The groups' roots are the leaves of a last tree.

All nodes of a level lie at fixed distances in the order of the leaves, so ``lag`` and ``lead`` find a
node's siblings. A window holds one block of ``ARITY ** BLOCK_LEVELS`` nodes. The blocks' top nodes are
the leaves of the next table, so a group of any size is spread over many small windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cofollow.llm.staging import saved

ARITY = 3
# Levels within one block: 2,187 nodes, which a window keeps in memory.
BLOCK_LEVELS = 7

# The siblings of a node on the way to the root: their digests before and after its own.
PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text; a null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(nodes: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace ``key`` by ``place``, the number of a node in its tree from 0, and ``n``, the tree's number of nodes.

    The nodes are sorted over all tasks. Each task's share of a tree is counted, and the shares before
    it are added to its rows' own numbers, so no task sees a whole tree.
    """
    rows = saved(
        nodes.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key")
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).drop("key"),
        folder, name,
    )
    tree = Window.partitionBy("tree")
    shares = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size")).select(
        "tree", "part", F.sum("size").over(tree).alias("n"),
        (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"),
    )
    return rows.join(shares, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _block(levels: int):
    return (F.col("place") / ARITY**levels).cast("long")


def with_siblings(nodes: DataFrame, levels: int) -> DataFrame:
    """Add per level ``digest_<level>``, ``before_<level>`` and ``after_<level>`` to the first leaf of each node.

    A tree whose level has a single node is finished, and passes on its digest unchanged.
    """
    block = Window.partitionBy("tree", "block").orderBy("place")
    out = nodes.withColumn("block", _block(levels)).withColumnRenamed("digest", "digest_0")
    for level in range(levels):
        step, own = ARITY**level, f"digest_{level}"
        slot = _block(level) % ARITY
        before = [F.when(slot >= i, F.lag(own, i * step).over(block)) for i in range(ARITY - 1, 0, -1)]
        after = [F.when(slot < ARITY - i, F.lead(own, i * step).over(block)) for i in range(1, ARITY)]
        out = out.withColumns({f"before_{level}": F.concat_ws("", *before), f"after_{level}": F.concat_ws("", *after)})
        parent = F.when(F.col("n") > step, F.sha2(F.concat(own, f"after_{level}"), 256)).otherwise(F.col(own))
        out = out.withColumn(f"digest_{level + 1}", F.when(F.col("place") % (ARITY * step) == 0, parent))
    return out


def parents(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes that stand ``levels`` above the given ones."""
    return with_siblings(nodes, levels).where(F.col("place") % ARITY**levels == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("n") / ARITY**levels).alias("n"), F.col(f"digest_{levels}").alias("digest")
    )


def with_paths(nodes: DataFrame, tops: DataFrame, levels: int) -> DataFrame:
    """Add ``path`` to each node, and the other columns of ``tops``, which has the paths from ``levels`` above."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    out = with_siblings(nodes, levels).join(tops.withColumnRenamed("place", "block"), ["tree", "block"])
    for level in reversed(range(levels)):
        step = ARITY**level
        slot = _block(level) % ARITY
        above = F.coalesce(*[F.when(slot == i, F.lag("path", i * step).over(block) if i else F.col("path")) for i in range(ARITY)])
        own = F.array(F.struct(F.col(f"before_{level}").alias("before"), F.col(f"after_{level}").alias("after")))
        out = out.withColumn("above", above).withColumn(
            "path", F.when(F.col("place") % step == 0, F.when(F.col("n") > step, F.concat(own, "above")).otherwise(F.col("above")))
        )
    helpers = [f"{c}_{i}" for i in range(levels) for c in ("before", "after")] + [f"digest_{i + 1}" for i in range(levels)]
    return out.withColumnRenamed("digest_0", "digest").drop("above", "block", *helpers)


def climb(nodes: DataFrame, folder: str, name: str) -> tuple[list[tuple[DataFrame, int]], DataFrame]:
    """The tables of nodes from the leaves up, each with its number of levels, and the trees' roots."""
    tiers = []
    while (most := nodes.agg(F.max("n")).first()[0] or 0) > 1:
        levels = next(i for i in range(1, BLOCK_LEVELS + 1) if ARITY**i >= most or i == BLOCK_LEVELS)
        tiers.append((nodes, levels))
        nodes = saved(parents(nodes, levels), folder, f"{name}-{len(tiers)}")
    return tiers, nodes


def manifest(rows: DataFrame, group: str, order: str, leaf: str, folder: str) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to ``rows``, whose digests are in column ``leaf``.

    Each value of ``group`` has a tree with root ``subroot``; null is a group of its own. Its leaves
    ascend by ``order`` (nulls first), ties by digest; repeated rows are leaves of their own. ``root`` is
    over all groups, null first, the others bytewise. ``path`` leads from the leaf to ``root``. Other
    columns stay, and columns that have one of the three names are replaced. An empty table has no root.
    """
    # The group as text that is never null; "" sorts before "=".
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.struct(order, leaf).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    tiers, roots = climb(placed(leaves, folder, "leaves"), folder, "nodes")
    groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("group"))
    upper, root = climb(placed(groups, folder, "groups"), folder, "group-nodes")
    tops = root.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    if not upper:  # at most one group, whose root is the dataset's
        tops = root.select("group", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"), "digest")
    for nodes, levels in reversed(upper):
        tops = with_paths(nodes, tops, levels).drop("n", *(["digest"] if "group" not in nodes.columns else []))
    tops = tops.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root", F.col("digest").alias("subroot"))
    if not tiers:  # no group has more than one row
        tiers = [(roots, 1)]
    for nodes, levels in reversed(tiers):
        tops = with_paths(nodes, tops, levels).drop("n", *(["digest"] if "row" not in nodes.columns else []))
    return tops.select("row.*", *[F.col(c).alias(f"new {c}") for c in ("path", "subroot", "root")]).drop("path", "subroot", "root").withColumnsRenamed(
        {f"new {c}": c for c in ("path", "subroot", "root")}
    )


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all siblings' digests from leaf to root."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded_root(leaf: str | Column, path: str = "path") -> Column:
    """The root that a leaf's digest and the siblings on its path give; a changed row gives another one."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))
