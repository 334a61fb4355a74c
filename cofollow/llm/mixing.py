"""Mix the sources of a corpus to target weights by Poisson replication.

A document of a source that should appear ``rate`` times as often as it does gets a number of
copies drawn from the Poisson distribution with that mean. The draw inverts the distribution at a
number made from a hash of the document, so a retried task gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm.staging import read_table, saved, start_run

# Target weights are the sources' sizes to this power: below 1 lifts small sources.
TEMPERATURE = 0.7
# Larger means are drawn as a sum of parts, since exp(-mean) would vanish.
_LARGEST_MEAN = 100.0


def poisson(mean: Column, seeds: list[Column]) -> Column:
    """A Poisson number with ``mean``, decided by the hash of ``seeds``."""
    parts = F.greatest(F.ceil(mean / _LARGEST_MEAN), F.lit(1)).cast("int")
    part = mean / parts

    def draw(i: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*seeds, i), 11).cast("double") + 0.5) / 2.0**53
        start = F.struct(F.exp(-part).alias("p"), F.exp(-part).alias("below"), F.lit(0).alias("n"))
        steps = F.sequence(F.lit(1), F.ceil(part + 12 * F.sqrt(part) + 20).cast("int"))
        return F.aggregate(steps, start, lambda s, k: F.struct(
            (s["p"] * part / k).alias("p"), (s["below"] + s["p"] * part / k).alias("below"),
            (s["n"] + (uniform > s["below"]).cast("int")).alias("n"),
        ), lambda s: s["n"])

    return F.when(mean > 0, F.aggregate(F.transform(F.sequence(F.lit(1), parts), draw), F.lit(0), lambda a, b: a + b)).otherwise(0)


def target_rates(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """``(source, rate)`` that keeps the corpus's size and weighs sources by size ** temperature."""
    sizes = docs.groupBy("source").agg(F.count("*").alias("rows"))
    total = sizes.agg(F.sum("rows").alias("all_rows"), F.sum(F.pow("rows", F.lit(temperature))).alias("all_weights"))
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", (F.pow("rows", F.lit(temperature)) / F.col("all_weights") * F.col("all_rows") / F.col("rows")).alias("rate")
    )


def mixed(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Copies of ``docs(doc_id, text, source, ...)`` at ``rates(source, rate)``, shuffled globally.

    All columns stay, with ``copy`` (from 1) added or replaced. A null source is a source of its
    own; one without a rate, or with a rate of 0, is left out. Rows that repeat another get the
    same number of copies. The output is dealt to partitions and ordered by a hash.
    """
    names = [c for c in docs.columns if c != "copy"]
    # The row's own columns lie in a struct, apart from those made here.
    rows = docs.select(F.struct(*names).alias("row"), F.xxhash64("text").alias("text_hash"))
    rates = rates.select(F.col("source").alias("rated_source"), "rate")
    return (
        rows.join(rates, F.col("row.source").eqNullSafe(F.col("rated_source")))
        .withColumn("copies", poisson(F.col("rate"), [F.lit(seed), F.col("row.doc_id"), F.col("text_hash")]))
        .where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row", "copy", F.xxhash64(F.lit(seed), "row.doc_id", "copy", "row.source", "text_hash").alias("place"))
        .repartition("place").sortWithinPartitions("place").select("row.*", "copy")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table, mixed to tempered source weights."""
    folder = start_run(spark, "mixing")
    docs = read_table(spark, root, "documents")
    # Saved, so that Spark knows the table's size when it chooses how to join it.
    return mixed(docs, saved(target_rates(docs), folder, "rates"))
