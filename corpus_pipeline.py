"""A raw corpus to training documents: quality, near duplicates, benchmark passages, personal data, mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` are the documents its predecessor kept,
and returns a DataFrame that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm import decontamination, mixing, near_duplicates, personal_data, quality
from cofollow.llm.staging import read_table, saved, start_run


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents ranked below the acceptance threshold."""
    folder = start_run(spark, "pipeline-quality")
    model = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"), folder)
    return quality.quality_scores(docs, model).where(F.col("quality_score") >= quality.ACCEPTED).select(docs.columns)


def with_row_key(docs: DataFrame, folder: str) -> DataFrame:
    """``row_key`` numbers the rows, as a doc_id can be missing or repeated, and ``row`` holds their columns.

    Written, so that the numbers stay.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), folder, "rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the least doc_id, if any has one."""
    folder = start_run(spark, "pipeline-near-duplicates")
    rows = with_row_key(docs, folder)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text"), folder)
    kept = (
        rows.select("row_key", "row.doc_id").join(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key")
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    )
    return rows.join(kept.select("first.row_key"), "row_key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that repeat a passage of the benchmark."""
    folder = start_run(spark, "pipeline-decontamination")
    rows = with_row_key(docs, folder)
    matches = decontamination.benchmark_matches(
        rows.select(F.col("row_key").alias("doc_id"), "row.text"), read_table(spark, sf_dir, "benchmark"), folder
    )
    return rows.join(matches.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew; null texts become empty."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = personal_data.personal_spans(docs.select("doc_id", "text", others), start_run(spark, "pipeline-personal-data"))
    redacted = found.select("row.*", F.when(F.size("spans") > 0, personal_data.redacted("text", "spans")).otherwise(F.col("text")).alias("text"))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle the documents so that sources reach their target weights."""
    folder = start_run(spark, "pipeline-mixing")
    return mixing.mixed(docs, saved(mixing.target_rates(docs), folder, "rates"))


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is kept in the run's folder."""
    folder = start_run(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), folder, name)
    return docs
