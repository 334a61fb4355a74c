"""Daily jobs on the users table, and the keyed updates they are built from.

``daily_activity`` and ``daily_levels`` each read one day's folder, quarantine
the lines their reader rejects, and merge the rest into the newest users,
written as a new version, never over the one they read. Every value keeps the
day whose log set it, and only a log of the same or a later day replaces it. So
a late day, a backfill or a rerun can come at any time, before or after other
days and flag refreshes. Backfills write one version per day, so a failed day
can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.functions import dates
from cofollow.operators import users as user_ops
from cofollow.plans.warehouse import Warehouse
from cofollow.sources import activity, daily_logs, levels
from cofollow.sources.rejects import quarantine_by_day


def _require_days(wh: Warehouse, table: str, days: list[str], allow_missing: bool) -> list[str]:
    """The days that have a folder; fails if one has none, unless ``allow_missing``."""
    present = {r[0] for r in wh.table(table).where(F.col("day").isin(days)).select("day").distinct().collect()}
    missing = [d for d in days if d not in present]
    if missing and not allow_missing:
        raise FileNotFoundError(f"{table} has no lines for {', '.join(missing)}; pass allow_missing=True to go on without")
    return [d for d in days if d in present]


def quarantine_activity(wh: Warehouse, days: list[str]) -> None:
    lines = wh.table("activity_lines").where(F.col("day").isin(days))
    quarantine_by_day(activity.activity_rejects(lines), wh.path("quarantine/activity"), days)


def quarantine_levels(wh: Warehouse, days: list[str]) -> None:
    lines = wh.table("level_lines").where(F.col("day").isin(days))
    quarantine_by_day(levels.level_rejects(lines), wh.path("quarantine/level"), days)


def merge_day(wh: Warehouse, day: str, activity_log: bool = True, level_log: bool = True, quarantine: bool = True) -> DataFrame:
    """One day's activity, levels or both merged into the newest users and written as a new version.

    Of the level snapshot, the rows updated since that day's midnight count. Both logs together cost one
    shuffle and one write of the users table, as updates of different columns commute.
    """
    act = updates = None
    if activity_log:
        if quarantine:
            quarantine_activity(wh, [day])
        act = activity.ingest_activity(daily_logs.scan_day(wh.table("activity_lines"), day=day))
    if level_log:
        if quarantine:
            quarantine_levels(wh, [day])
        lines = daily_logs.scan_day(wh.table("level_lines"), day=day)
        updates = levels.changed_levels(levels.valid_level_updates(lines), dates.epoch_ms(dates.parse_day(day)))
    return wh.write_users(user_ops.merge_day(wh.newest_users(), day, act, updates))


def daily_activity(spark: SparkSession, root: str, run_date: str | None = None, day: str | None = None,
                   out_dir: str | None = None, allow_missing: bool = False) -> DataFrame:
    """Apply the day before the run date (or a backfill ``day``) of activity to the users.

    Fails if that day has no lines, unless ``allow_missing``; so do the other daily jobs.
    """
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    _require_days(wh, "activity_lines", [day or wh.day], allow_missing)
    return merge_day(wh, day or wh.day, level_log=False)


def daily_levels(spark: SparkSession, root: str, run_date: str | None = None, day: str | None = None,
                 out_dir: str | None = None, allow_missing: bool = False) -> DataFrame:
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    _require_days(wh, "level_lines", [day or wh.day], allow_missing)
    return merge_day(wh, day or wh.day, activity_log=False)


def refresh_day(wh: Warehouse, day: str, allow_missing: bool = False) -> DataFrame:
    """Activity and levels of one day, applied in one join."""
    for table in ("activity_lines", "level_lines"):
        _require_days(wh, table, [day], allow_missing)
    return merge_day(wh, day)


def daily_refresh(spark: SparkSession, root: str, run_date: str | None = None, out_dir: str | None = None,
                  allow_missing: bool = False) -> DataFrame:
    """Both daily jobs for one day, activity then levels: the users the weekly jobs read."""
    wh = Warehouse(spark, root, out_dir=out_dir, run_date=run_date)
    return refresh_day(wh, wh.day, allow_missing)


def backfill_activity(spark: SparkSession, root: str, first_day: str = None, last_day: str = None,
                      out_dir: str | None = None, allow_missing: bool = False) -> DataFrame:
    """Apply every activity day from ``first_day`` to ``last_day`` in order, one version per day.

    Defaults to every day folder present. A user's time comes from the latest
    day on which it has a valid line, even when an earlier value was larger.
    """
    wh = Warehouse(spark, root, out_dir=out_dir)
    days = _backfill_days(wh, "activity_lines", first_day, last_day, allow_missing)
    quarantine_activity(wh, days)
    result = None
    for day in days:
        result = merge_day(wh, day, level_log=False, quarantine=False)
    return result if result is not None else wh.users()


def backfill_activity_keep_latest(spark: SparkSession, root: str, first_day: str = None, last_day: str = None,
                                  out_dir: str | None = None, allow_missing: bool = False) -> DataFrame:
    """Apply the activity days so that no last-active time moves backwards.

    Keeping the larger value is order-independent and idempotent, so all days
    are applied in one upsert and written as one version.
    """
    wh = Warehouse(spark, root, out_dir=out_dir)
    days = _backfill_days(wh, "activity_lines", first_day, last_day, allow_missing)
    lines = wh.table("activity_lines").where(F.col("day").isin(days))
    quarantine_activity(wh, days)
    return wh.write_users(user_ops.merge_latest_activity(wh.newest_users(), activity.ingest_activity(lines)))


def backfill_levels(spark: SparkSession, root: str, first_day: str = None, last_day: str = None,
                    out_dir: str | None = None, allow_missing: bool = False) -> DataFrame:
    """Apply level snapshots day by day, each with its own midnight filter."""
    wh = Warehouse(spark, root, out_dir=out_dir)
    days = _backfill_days(wh, "level_lines", first_day, last_day, allow_missing)
    quarantine_levels(wh, days)
    result = None
    for day in days:
        result = merge_day(wh, day, activity_log=False, quarantine=False)
    return result if result is not None else wh.users()


def _backfill_days(wh: Warehouse, table: str, first_day: str | None, last_day: str | None,
                   allow_missing: bool) -> list[str]:
    if first_day is None or last_day is None:
        present = sorted(r[0] for r in wh.table(table).select("day").distinct().collect())
        first_day = first_day or present[0]
        last_day = last_day or present[-1]
    return _require_days(wh, table, dates.days_between(first_day, last_day), allow_missing)


# Keyed updates over the whole logs, for inspection and repair.

def upsert_activity(spark: SparkSession, root: str, keep_latest: bool = False) -> DataFrame:
    """Every valid activity line of every day applied to the stored users at once."""
    wh = Warehouse(spark, root)
    return user_ops.upsert_activity(wh.users(), activity.ingest_activity(wh.table("activity_lines")), keep_latest)


def upsert_activity_keep_latest(spark: SparkSession, root: str) -> DataFrame:
    return upsert_activity(spark, root, keep_latest=True)


def upsert_levels(spark: SparkSession, root: str) -> DataFrame:
    """Every valid level row of every day, without the midnight filter, applied at once."""
    wh = Warehouse(spark, root)
    return user_ops.upsert_levels(wh.users(), levels.valid_level_updates(wh.table("level_lines")))


def scan_users(spark: SparkSession, root: str, run_date: str | None = None, min_level: int = 4) -> DataFrame:
    wh = Warehouse(spark, root, run_date=run_date)
    return user_ops.scan_users(wh.users(), wh.since_ms, min_level)


def reset_flags(spark: SparkSession, root: str) -> DataFrame:
    return user_ops.reset_flags(Warehouse(spark, root).users())


def flag_audit(spark: SparkSession, root: str) -> DataFrame:
    return user_ops.flag_audit(Warehouse(spark, root).users())


def clean_flags(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reset every flag 1 to 0, write the users as a new version, and fail unless none is left."""
    wh = Warehouse(spark, root, out_dir=out_dir)
    written = wh.write_users(user_ops.reset_flags(wh.newest_users()))
    user_ops.assert_no_flags(written)
    return written
