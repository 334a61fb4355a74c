"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.staging import saved


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect each node's neighbours to the least node among them and itself.

    With ``larger_only`` only neighbours above the node move (the node's own link to the least
    one comes from that one's side); otherwise the neighbours below it do, and the node itself.
    """
    if larger_only:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each larger end has one edge and no node is both a larger and a smaller end."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("larger"), F.lit(0).alias("smaller")).unionAll(
        edges.select("b", F.lit(0), F.lit(1))
    )
    per_node = ends.groupBy("node").agg(F.sum("larger").alias("larger"), F.max("smaller").alias("smaller"))
    return per_node.where("larger + smaller > 1 and larger > 0").count() == 0


def connected_components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the least node it can reach: ``(node, component)``.

    Alternates two star-making steps until every component is a star around its least node; the
    number of rounds grows with the logarithm of the longest path. Every round is written below
    ``folder``. Nodes without an edge to another node, and edges with a null end, have no row.
    """
    current = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        folder, f"{name}-0",
    )
    step = 0
    while not _are_stars(current):
        step += 1
        current = saved(_toward_least(_toward_least(current, True), False), folder, f"{name}-{step}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
