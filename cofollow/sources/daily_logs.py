"""Daily log folders: one folder of text lines per ``yyyyMMdd`` day.

Logs arrive either as folders ``<root>/<yyyyMMdd>/`` of text files or as a
table of ``(day, line)`` rows. Both give the same ``(day, line)`` DataFrame,
and a filter on ``day`` prunes the rest: for folders the path list is the
pruning, for a table the filter reaches the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import tables
from cofollow.functions import dates


def read_day_folders(spark: SparkSession, root: str, days: list[str], allow_missing: bool = False) -> DataFrame:
    """Lines of the given day folders as ``(day, line)``, the day taken from each file's path.

    A missing folder fails the read unless ``allow_missing`` is set, in which
    case the folders are read through one glob that skips absent days. Only a
    line feed ends a line; a carriage return before it belongs to the line.
    """
    root = root.rstrip("/")
    if allow_missing:
        paths = [f"{root}/{{{','.join(days)}}}"]
    else:
        paths = [f"{root}/{d}" for d in days]
    return _with_day(spark.read.text(paths, lineSep="\n"))


def read_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every day folder as ``(day, line)``; a filter on ``day`` leaves the other folders' files unread."""
    return _with_day(spark.read.text(f"{root.rstrip('/')}/{'[0-9]' * 8}", lineSep="\n"))


def list_days(spark: SparkSession, root: str) -> list[str]:
    """The days that have a folder below ``root``, oldest first."""
    return sorted(name for name in tables.list_folders(spark, root) if re.fullmatch("[0-9]{8}", name))


def _with_day(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{8})/[^/]*$", 1).alias("day"),
        F.col("value").alias("line"),
    )


def scan_day(lines: DataFrame, run_date: str | None = None, day: str | None = None) -> DataFrame:
    """Rows of one day: ``day`` if given (a backfill), else the day before ``run_date``."""
    if day is None:
        if run_date is None:
            raise ValueError("give a run date or a backfill day")
        day = dates.previous_day(run_date)
    return lines.where(F.col("day") == F.lit(day))


def scan_trailing_days(lines: DataFrame, run_date: str, days: int = 30, allow_missing: bool = False) -> DataFrame:
    """Rows of the ``days`` folders from run date minus ``days`` to run date minus 1.

    Unless ``allow_missing`` is set, a day of the window without any row fails
    the job rather than giving partial output. The check reads only the
    distinct day labels of the window, at most ``days`` values.
    """
    window = dates.trailing_days(run_date, days)
    selected = lines.where(F.col("day").isin(window))
    if not allow_missing:
        present = {r[0] for r in selected.select("day").distinct().collect()}
        missing = [d for d in window if d not in present]
        if missing:
            raise FileNotFoundError(f"day folders missing from the window: {', '.join(missing)}")
    return selected
