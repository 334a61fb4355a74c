"""Weekly rating rules that decide who may be recommended.

From the trailing 30 days of rating lines: remove identical lines across all
days before parsing, keep each host's newest three ratings (newest by
``rated_s``, ties by grade descending in code-point order), and test them:

- three-B rule: three ratings, none containing ``C`` or ``D``;
- two-A rule: three ratings, and the newest two contain none of ``B``, ``C``, ``D``.

Tests are case-sensitive substring exclusions, so ``S``, ``A+``, the empty
grade and lower-case letters pass. A host passing three-B at level 15 or more,
or two-A at level 4 or more, carries flag 1 after the weekly refresh.

The top-three is a ``row_number`` window with limit 3; Spark applies the limit
per task before the shuffle, so a host with very many ratings sends at most
three rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Grade letters each rule excludes, as case-sensitive substrings.
THREE_B_EXCLUDED = ["C", "D"]
TWO_A_EXCLUDED = ["B", "C", "D"]

THREE_B_MIN_LEVEL = 15
TWO_A_MIN_LEVEL = 4


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text, compared exactly, whichever days hold it."""
    return lines.select("line").distinct()


def latest_ratings(ratings: DataFrame, n: int = 3) -> DataFrame:
    """The newest ``n`` ratings per uid as ``(uid, rank, rating, rated_s)``, rank 1 newest."""
    w = Window.partitionBy("uid").orderBy(F.col("rated_s").desc(), F.col("rating").desc())
    ranked = ratings.select("uid", "rating", "rated_s", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select("uid", "rank", "rating", "rated_s")


def rating_history(latest: DataFrame) -> DataFrame:
    """One row per uid: ``history``, its ratings newest first as ``(rating, rated_s)``.

    The input is bounded per uid by ``latest_ratings``, so the list is short.
    """
    packed = F.array_sort(F.collect_list(F.struct("rank", "rating", "rated_s")))
    return latest.groupBy("uid").agg(packed.alias("h")).select(
        "uid", F.transform("h", lambda x: F.struct(x["rating"].alias("rating"), x["rated_s"].alias("rated_s"))).alias("history")
    )


def _avoids(grade, letters: list[str]):
    out = F.lit(True)
    for letter in letters:
        out = out & ~grade.contains(letter)
    return out


def passes_three_b(history):
    return (F.size(history) == 3) & F.forall(history, lambda h: _avoids(h["rating"], THREE_B_EXCLUDED))


def passes_two_a(history):
    newest_two = F.slice(history, 1, 2)
    return (F.size(history) == 3) & F.forall(newest_two, lambda h: _avoids(h["rating"], TWO_A_EXCLUDED))


def rule_flags(history: DataFrame) -> DataFrame:
    """``(uid, three_b, two_a)`` per uid with a history."""
    return history.select(
        "uid", passes_three_b(F.col("history")).alias("three_b"), passes_two_a(F.col("history")).alias("two_a")
    )


def rule_three_b(history: DataFrame) -> DataFrame:
    return history.where(passes_three_b(F.col("history"))).select("uid")


def rule_two_a(history: DataFrame) -> DataFrame:
    return history.where(passes_two_a(F.col("history"))).select("uid")


def qualified_hosts(history: DataFrame, users: DataFrame) -> DataFrame:
    """Users passing a rule at its level gate; NULL level fails, unknown uids are left out."""
    flags = rule_flags(history)
    level = F.col("level")
    ok = (F.col("three_b") & (level >= THREE_B_MIN_LEVEL)) | (F.col("two_a") & (level >= TWO_A_MIN_LEVEL))
    return users.select("uid", "level").join(flags, "uid").where(ok).select("uid")


def refresh_flags(users: DataFrame, history: DataFrame) -> DataFrame:
    """Reset and set in one pass: flag 1 if qualified, else 0 where it was 1, else unchanged."""
    flags = rule_flags(history)
    level = F.col("level")
    ok = (F.col("three_b") & (level >= THREE_B_MIN_LEVEL)) | (F.col("two_a") & (level >= TWO_A_MIN_LEVEL))
    joined = users.join(flags, "uid", "left")
    flag = F.when(F.coalesce(ok, F.lit(False)), F.lit(1)).when(F.col("flag") == 1, F.lit(0)).otherwise(F.col("flag"))
    return joined.withColumn("flag", flag).select(*users.columns)


# Grades the rating service is known to send; anything else is reported as drift.
STANDARD_GRADES = ["S", "A", "B", "C", "D"]

# Seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the range a timestamp holds.
_MIN_SECONDS = -62_135_596_800
_MAX_SECONDS = 253_402_300_799


def level_band(level):
    """The rule gate a level reaches: ``15+``, ``4-14``, ``below 4``, or ``unknown`` for NULL."""
    return (
        F.when(level.isNull(), F.lit("unknown"))
        .when(level >= THREE_B_MIN_LEVEL, F.lit(f"{THREE_B_MIN_LEVEL}+"))
        .when(level >= TWO_A_MIN_LEVEL, F.lit(f"{TWO_A_MIN_LEVEL}-{THREE_B_MIN_LEVEL - 1}"))
        .otherwise(F.lit(f"below {TWO_A_MIN_LEVEL}"))
    )


def grade_drift(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Weekly counts of each grade text per host level band.

    ``(week_start, level_band, rating, ratings, hosts, standard, avoids_c_d,
    avoids_b_c_d)``: ``week_start`` is the Monday (UTC) of the rating time, NULL
    for a time no date can hold; ``hosts`` counts distinct uids; ``standard``
    says whether the grade is one of the known letters, and the two ``avoids``
    columns whether the three-B and the two-A rule would accept it. A grade
    that is not standard but passes a rule (``A+``, ``d``, ``B `` with a
    space, the empty grade) is one the substring rules let through.

    Hosts missing from ``users`` fall in the ``unknown`` band. Levels are
    reduced to one row per uid before the join, so the ratings are shuffled
    once and the users side keeps its partitioning; counting per week, band
    and grade is a partial aggregate per task, so a hot host sends one row per
    grade and week from each task.
    """
    levels = users.groupBy("uid").agg(F.max("level").alias("level"))
    in_range = F.col("rated_s").between(_MIN_SECONDS, _MAX_SECONDS)
    week = F.when(in_range, F.date_trunc("week", F.timestamp_seconds(F.col("rated_s"))).cast("date"))
    rows = ratings.select("uid", "rating", "rated_s").join(levels, "uid", "left").select(
        week.alias("week_start"), level_band(F.col("level")).alias("level_band"), "rating", "uid"
    )
    counted = rows.groupBy("week_start", "level_band", "rating").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("uid").alias("hosts")
    )
    grade = F.col("rating")
    return counted.select(
        "week_start",
        "level_band",
        "rating",
        "ratings",
        "hosts",
        grade.isin(*STANDARD_GRADES).alias("standard"),
        _avoids(grade, THREE_B_EXCLUDED).alias("avoids_c_d"),
        _avoids(grade, TWO_A_EXCLUDED).alias("avoids_b_c_d"),
    )
