"""Session settings and intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofollow.session import configure, new_run_dir

# Rows per Arrow batch sent to Python. Texts can be long, so batches are kept small.
ROWS_PER_BATCH = "1000"


def start_run(spark: SparkSession, name: str) -> str:
    """Apply the settings the operators need and name a fresh shared folder for one run."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return new_run_dir(spark, name)


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate table below the run's folder and read it back.

    Later steps then start from shared files, also after executors are lost.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
