"""Date and time columns for the daily and weekly jobs.

Epoch numbers carry their unit in the column name (``_ms`` or ``_s``). Text
times are parsed strictly in an explicit zone, UTC by default, so an impossible
date such as February 30 gives NULL instead of rolling over. Formatting epoch
values as text uses the session zone, which ``cofollow.session.configure`` pins
to UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyyMMdd"
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: str | Column, fmt: str = DATETIME_FORMAT, tz: str = "UTC") -> Column:
    """Timestamp of ``text`` read exactly as ``fmt`` in zone ``tz``; NULL on any mismatch."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("@" + tz)), F.lit(fmt + "'@'VV"))


def strict_epoch_ms(text: str | Column, fmt: str = DATETIME_FORMAT, tz: str = "UTC") -> Column:
    return F.unix_millis(strict_timestamp(text, fmt, tz))


def day_date(day: str | Column) -> Column:
    """A ``yyyyMMdd`` folder label as a date; NULL if it is not one."""
    return F.try_to_date(_col(day), DAY_FORMAT)


def day_start_ms(day: str | Column) -> Column:
    """Epoch milliseconds of 00:00:00 UTC on a ``yyyyMMdd`` day."""
    return F.unix_date(day_date(day)).cast("bigint") * F.lit(MS_PER_DAY)


def normalize_epochs(df: DataFrame, raw: str, out: str, fmt: str = DATETIME_FORMAT) -> DataFrame:
    """Format a column of epoch text: more than 11 characters is milliseconds, else seconds.

    Fractions of a second are dropped, not rounded. A time outside the years 1 to 9999 gives NULL.
    """
    text = _col(raw).cast("string")
    number = text.try_cast("bigint")
    millis = F.length(text) > 11
    first, last = -62_135_596_800, 253_402_300_799
    instant = F.when(millis & number.between(first * 1000, last * 1000 + 999), F.timestamp_millis(number)).when(
        ~millis & number.between(first, last), F.timestamp_seconds(number)
    )
    return df.withColumn(out, F.date_format(instant, fmt))


def parse_datetimes(df: DataFrame, text: str, out: str, fmt: str = DATETIME_FORMAT, tz: str = "UTC") -> DataFrame:
    """Add epoch milliseconds of a date-time text column, strictly; NULL on failure."""
    return df.withColumn(out, strict_epoch_ms(text, fmt, tz))


def add_calendar(df: DataFrame, day: str, days: int = 7, sunday_first: bool = False) -> DataFrame:
    """Add calendar neighbours of a ``yyyyMMdd`` column.

    ``prev_day``; ``week_start`` and ``week_end`` of the ISO week (Monday to
    Sunday, so a Sunday belongs to the week that began six days earlier);
    ``month_start`` and ``month_end``; ``days_before`` and ``days_after``, the
    dates ``days`` before and after.

    With ``sunday_first`` the week runs Sunday to Saturday but is still named by
    its Monday and the Sunday after it, so a Sunday gets the next Monday and
    the next Sunday.
    """
    d = day_date(day)
    if sunday_first:
        week_start = F.date_add(d, 2 - F.dayofweek(d))
        week_end = F.date_add(d, 8 - F.dayofweek(d))
    else:
        week_start = F.trunc(d, "week")
        week_end = F.date_add(week_start, 6)
    return df.select(
        "*",
        F.date_sub(d, 1).alias("prev_day"),
        week_start.alias("week_start"),
        week_end.alias("week_end"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.date_sub(d, days).alias("days_before"),
        F.date_add(d, days).alias("days_after"),
    )


def add_activity_window(df: DataFrame, day: str) -> DataFrame:
    """Add the recommendation window of each run date in a ``yyyyMMdd`` column.

    With the weekday ``w`` counted from Sunday = 0, the window starts on the
    Monday ``w + 6`` days back at 00:00:00 and ends ``w`` days back, on the
    Sunday after it, at 23:59:59, both UTC. ``label`` is the start day.
    """
    d = day_date(day)
    w = F.dayofweek(d) - 1
    start = F.date_sub(d, w + 6)
    end = F.date_sub(d, w)
    return df.select(
        "*",
        (F.unix_date(start).cast("bigint") * MS_PER_DAY).alias("start_ms"),
        ((F.unix_date(end).cast("bigint") * 86_400 + 86_399) * 1000).alias("end_ms"),
        F.date_format(start, DAY_FORMAT).alias("label"),
    )


# Scalar helpers for job parameters computed once on the driver.

def parse_day(day: str | _dt.date) -> _dt.date:
    if isinstance(day, _dt.date):
        return day
    return _dt.datetime.strptime(day, "%Y%m%d" if "-" not in day else "%Y-%m-%d").date()


def day_label(day: _dt.date) -> str:
    return day.strftime("%Y%m%d")


def window_start(run_date: str | _dt.date) -> _dt.date:
    """The Monday 6 to 12 days before a run date (same rule as ``add_activity_window``)."""
    d = parse_day(run_date)
    w = (d.weekday() + 1) % 7  # Sunday = 0
    return d - _dt.timedelta(days=w + 6)


def epoch_ms(day: _dt.date, hour: int = 0) -> int:
    moment = _dt.datetime(day.year, day.month, day.day, hour, tzinfo=_dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def active_since_ms(run_date: str | _dt.date) -> int:
    """Cut-off for "active" in the week's recommendation: the window start, 00:00 UTC."""
    return epoch_ms(window_start(run_date))


def trailing_days(run_date: str | _dt.date, days: int = 30) -> list[str]:
    """The ``days`` day labels from run date minus ``days`` to run date minus 1, oldest first."""
    d = parse_day(run_date)
    return [day_label(d - _dt.timedelta(days=n)) for n in range(days, 0, -1)]


def days_between(first: str, last: str) -> list[str]:
    """Every day label from ``first`` to ``last``, both included."""
    a, b = parse_day(first), parse_day(last)
    return [day_label(a + _dt.timedelta(days=n)) for n in range((b - a).days + 1)]


def previous_day(run_date: str | _dt.date) -> str:
    return day_label(parse_day(run_date) - _dt.timedelta(days=1))
