"""All rejected input in one table: ``(source, day, line, reason)``.

Each reader builds one parsed frame with a ``reason`` column; accepted rows
and rejects are complementary filters of it, so every input row is either
accepted or reported here, never both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cofollow.sources.activity import activity_rejects
from cofollow.sources.levels import level_rejects
from cofollow.sources.lists import list_rejects
from cofollow.sources.ratings import rating_rejects
from cofollow.sources.topic import topic_rejects
from cofollow.tables import replace_partitions


def rejected_records(
    activity_lines: DataFrame | None = None,
    rating_lines: DataFrame | None = None,
    level_lines: DataFrame | None = None,
    messages: DataFrame | None = None,
    list_lines: DataFrame | None = None,
) -> DataFrame:
    parts = []
    if activity_lines is not None:
        parts.append(activity_rejects(activity_lines))
    if rating_lines is not None:
        parts.append(rating_rejects(rating_lines))
    if level_lines is not None:
        parts.append(level_rejects(level_lines))
    if messages is not None:
        parts.append(topic_rejects(messages))
    if list_lines is not None:
        parts.append(list_rejects(list_lines))
    if not parts:
        raise ValueError("give at least one input")
    return reduce(DataFrame.unionByName, parts)


def quarantine(rejects: DataFrame, path: str) -> str:
    """Write rejects to a quarantine folder, replacing an earlier run's."""
    rejects.write.mode("overwrite").parquet(path)
    return path


def quarantine_by_day(rejects: DataFrame, path: str, days: list[str]) -> str:
    """Write the rejects of ``days`` under ``path/day=<day>``, replacing only these days' folders.

    Several days go out in one job. A day that has no rejects any more is emptied.
    """
    replace_partitions(rejects, path, "day", days)
    return path
