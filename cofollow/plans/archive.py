"""Raw day folders of the daily logs turned into typed tables, with a report of what each folder held.

Each log is parsed once into a staged table. From it come the accepted rows, one typed table per log
partitioned by day, the rejected lines with their reasons, and the report. All three are replaced by
day, so a day can be archived again without touching the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import tables
from cofollow.functions import dates
from cofollow.plans.warehouse import LOG_TABLES, Warehouse
from cofollow.session import new_run_dir
from cofollow.sources import activity, daily_logs, levels, ratings
from cofollow.sources.rejects import quarantine_by_day

# Per log, its parser and the columns of its typed table besides the day.
LOGS = {
    "activity": (activity.parse_activity, "uid string, active_ms bigint"),
    "rating": (ratings.parse_graded, "uid string, rating string, rated_s bigint"),
    "level": (levels.parse_levels, "uid string, level int, updated_at timestamp"),
}
REPORT = "source string, lines bigint, repeated bigint, accepted bigint, rejected bigint, users bigint"


def wanted_days(wh: Warehouse, source: str, first_day: str | None, last_day: str | None, allow_missing: bool) -> tuple[list[str], list[str]]:
    """All days from the first to the last, and those that have a folder; by default the log's own first and last."""
    found = daily_logs.list_days(wh.spark, f"{wh.root}/{LOG_TABLES[source]}")
    if not found and not (allow_missing and first_day and last_day):
        raise FileNotFoundError(f"no day folder below {wh.root}/{LOG_TABLES[source]}")
    days = dates.days_between(first_day or found[0], last_day or found[-1])
    missing = [d for d in days if d not in found]
    if missing and not allow_missing:
        raise FileNotFoundError(f"{source} log has no folder for {', '.join(missing)}; pass allow_missing=True to go on without")
    return days, [d for d in days if d in found]


def archive_log(wh: Warehouse, source: str, days: list[str], present: list[str]) -> None:
    """Archive the given days of one log; those without a folder are reported with zeros."""
    parse, columns = LOGS[source]
    names = [c.split(" ")[0] for c in columns.split(", ")]
    lines = (
        daily_logs.read_day_folders(wh.spark, f"{wh.root}/{LOG_TABLES[source]}", present) if present
        else wh.spark.createDataFrame([], "day string, line string")
    )
    # Lines are told apart by their digests, so that counting repeats does not shuffle the texts.
    staged = f"{new_run_dir(wh.spark, 'archive')}/{source}"
    parse(lines).select(
        "day", *names, "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), F.unhex(F.md5("line")).alias("digest")
    ).write.parquet(staged)
    parsed = wh.spark.read.parquet(staged)
    kept = F.col("reason").isNull()
    tables.replace_partitions(parsed.where(kept).select(*names, "day"), wh.path(f"archive/{source}"), "day", days)
    rejects = parsed.where(~kept).select(F.lit(source).alias("source"), "day", "line", "reason")
    quarantine_by_day(rejects, wh.path(f"quarantine/{source}"), days)
    counts = parsed.groupBy("day").agg(
        F.count("*").alias("lines"), F.count_distinct("digest").alias("texts"), F.count_if(kept).alias("accepted"),
        F.count_distinct(F.when(kept, F.col("uid"))).alias("users"),
    )
    count = lambda value: F.coalesce(value, F.lit(0)).cast("bigint")
    report = wh.spark.createDataFrame([(d,) for d in days], "day string").join(counts, "day", "left").select(
        "day", F.lit(source).alias("source"), count(F.col("lines")).alias("lines"), count(F.col("lines") - F.col("texts")).alias("repeated"),
        count(F.col("accepted")).alias("accepted"), count(F.col("lines") - F.col("accepted")).alias("rejected"), count(F.col("users")).alias("users"),
    )
    tables.replace_partitions(report.coalesce(1), wh.path(f"archive_report/{source}"), "day", days)
    tables.remove(wh.spark, staged)


def read_archive(spark: SparkSession, out_dir: str, source: str) -> DataFrame:
    """The typed table of one log (``activity``, ``rating`` or ``level``) with its ``day``."""
    return spark.read.schema(f"{LOGS[source][1]}, day string").parquet(f"{out_dir}/archive/{source}")


def archive_daily_logs(spark: SparkSession, root: str, out_dir: str | None = None, first_day: str | None = None,
                       last_day: str | None = None, allow_missing: bool = False) -> DataFrame:
    """Archive the logs' text folders ``<root>/<log table>/<yyyyMMdd>/``; returns one report row per log and day.

    ``repeated`` counts the lines beyond the first of each text, ``users`` the different uids of accepted
    lines. A day without a folder fails the job before anything is written, unless ``allow_missing``. Give
    ``first_day`` and ``last_day`` to archive a part again; the other days' rows stay as they are.
    """
    wh = Warehouse(spark, root, out_dir=out_dir)
    days = {source: wanted_days(wh, source, first_day, last_day, allow_missing) for source in LOGS}
    reports = []
    for source, (wanted, present) in days.items():
        archive_log(wh, source, wanted, present)
        report = spark.read.schema(f"{REPORT}, day string").parquet(wh.path(f"archive_report/{source}"))
        reports.append(report.where(F.col("day").isin(wanted)))
    return reduce(DataFrame.unionByName, reports).select("source", "day", "lines", "repeated", "accepted", "rejected", "users")
