"""Keyed updates of the users table ``(uid, last_active_ms, level, flag)``.

Each update is a function from the old table to the new one: aggregate the
batch to one row per uid (a hash aggregate with map-side combining, so a user
with very many lines costs one partial row per task), then one full outer join
on ``uid``. Both sides are unique on the key, so the join has no hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_COLUMNS = ["uid", "last_active_ms", "level", "flag"]
USER_SCHEMA = "uid string, last_active_ms bigint, level int, flag int"
# Stored users also keep the day whose log set the time and the level; NULL if that is not known.
STORED_SCHEMA = f"{USER_SCHEMA}, active_day string, level_day string"


def users_frame(df: DataFrame) -> DataFrame:
    """The stored users columns in order and types; a missing one is NULL."""
    fields = [field.split(" ") for field in STORED_SCHEMA.split(", ")]
    return df.select(*[(F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name) for name, kind in fields])


def upsert_activity(users: DataFrame, activity: DataFrame, keep_latest: bool = False) -> DataFrame:
    """Create unknown users and set each active user's last-active time.

    The batch maximum replaces the stored value, even when smaller, unless
    ``keep_latest`` is set, which keeps the larger of the two. Applying the same
    batch twice gives the same table.
    """
    batch = activity.groupBy("uid").agg(F.max("active_ms").alias("new_ms"))
    joined = users.join(batch, "uid", "full")
    if keep_latest:
        last = F.greatest(F.col("new_ms"), F.col("last_active_ms"))
    else:
        last = F.coalesce(F.col("new_ms"), F.col("last_active_ms"))
    return joined.select("uid", last.alias("last_active_ms"), "level", "flag")


# Orders (updated_at, level) as one number: microseconds * 10^10 + (level + 2^31). The level
# term lies in [0, 2^32), below 10^10, and any timestamp's microseconds fit in a long, so the
# value fits decimal(30, 0) and orders exactly as the pair does.
_LEVEL_SPAN = 10**10
_LEVEL_SHIFT = 2**31


def latest_level_updates(updates: DataFrame) -> DataFrame:
    """One update per uid: the latest ``updated_at``, ties to the higher level.

    Every update has a time and a level (the level reader rejects lines
    lacking either). The maximum is taken over one decimal rather than a
    struct, which Spark can combine in a hash aggregate instead of sorting
    every update by uid.
    """
    micros = F.unix_micros(F.col("updated_at")).cast("decimal(30,0)")
    packed = micros * F.lit(_LEVEL_SPAN).cast("decimal(11,0)") + (F.col("level").cast("bigint") + F.lit(_LEVEL_SHIFT))
    best = updates.groupBy("uid").agg(F.max(packed.cast("decimal(30,0)")).alias("best"))
    level = F.pmod(F.col("best"), F.lit(_LEVEL_SPAN).cast("decimal(11,0)")) - F.lit(_LEVEL_SHIFT)
    return best.select("uid", level.cast("int").alias("new_level"))


def upsert_levels(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Create unknown users and overwrite their level, up or down."""
    joined = users.join(latest_level_updates(updates), "uid", "full")
    return joined.select(
        "uid", "last_active_ms", F.coalesce(F.col("new_level"), F.col("level")).alias("level"), "flag"
    )


def upsert_day(users: DataFrame, activity: DataFrame, updates: DataFrame) -> DataFrame:
    """A day's activity and level updates applied in one join; same result as one after the other."""
    return merge_day(users_frame(users), "", activity, updates).select(*USER_COLUMNS)


def merge_day(users: DataFrame, day: str, activity: DataFrame | None = None, updates: DataFrame | None = None) -> DataFrame:
    """One day's activity, level updates or both, merged into stored users with their days.

    A value set by a later day stays, so days give the same users in any order, and a day applied again
    replaces what it set before.

    Each batch is reduced to one row per uid and the two are joined with each
    other first, which is cheap; the users table is then joined, shuffled and
    written once instead of once per step.
    """
    batches = []
    if activity is not None:
        batches.append(activity.groupBy("uid").agg(F.max("active_ms").alias("new_ms")))
    if updates is not None:
        batches.append(latest_level_updates(updates))
    joined = users.join(reduce(lambda a, b: a.join(b, "uid", "full"), batches), "uid", "full")
    out = {}
    for new, value, set_on in (("new_ms", "last_active_ms", "active_day"), ("new_level", "level", "level_day")):
        if new in joined.columns:
            replaces = F.col(new).isNotNull() & F.coalesce(F.col(set_on) <= F.lit(day), F.lit(True))
            out |= {value: F.when(replaces, F.col(new)).otherwise(F.col(value)), set_on: F.when(replaces, F.lit(day)).otherwise(F.col(set_on))}
    return joined.withColumns(out).select(*users.columns)


def merge_latest_activity(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Activity of any days merged into stored users so that no last-active time moves backwards."""
    batch = activity.groupBy("uid").agg(F.max("active_ms").alias("new_ms"), F.max("day").alias("new_day"))
    return users.join(batch, "uid", "full").withColumns({
        "last_active_ms": F.greatest("new_ms", "last_active_ms"), "active_day": F.greatest("new_day", "active_day"),
    }).select(*users.columns)


def latest_values(activity: DataFrame, updates: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored users made from logs of many days and further ``ids``: each value from the latest day that has one.

    Of that day's activity the latest time counts, of its level rows the last updated, ties to the higher level.
    Rows are first reduced per uid and day, which Spark combines before the shuffle.
    """
    times = activity.groupBy("uid", "day").agg(F.max("active_ms").alias("active_ms"))
    times = times.groupBy("uid").agg(F.max(F.struct("day", "active_ms")).alias("time"))
    steps = updates.groupBy("uid", "day", "updated_at").agg(F.max("level").alias("level"))
    steps = steps.groupBy("uid").agg(F.max(F.struct("day", "updated_at", "level")).alias("step"))
    return users_frame(times.join(steps, "uid", "full").join(ids.select("uid").distinct(), "uid", "full").select(
        "uid", F.col("time.active_ms").alias("last_active_ms"), F.col("time.day").alias("active_day"),
        F.col("step.level").alias("level"), F.col("step.day").alias("level_day"),
    ))


def reset_flags(users: DataFrame) -> DataFrame:
    """Flag 1 becomes 0; any other flag, NULL included, stays."""
    return users.withColumn("flag", F.when(F.col("flag") == 1, F.lit(0)).otherwise(F.col("flag")))


def set_flags(users: DataFrame, qualified: DataFrame, reset: bool = False) -> DataFrame:
    """Flag 1 on existing users listed in ``qualified`` (a ``uid`` column); nobody is created.

    With ``reset`` other flags of 1 become 0 in the same pass, so the weekly
    refresh is one plan and one write.
    """
    hits = qualified.select("uid").distinct().withColumn("_hit", F.lit(True))
    joined = users.join(hits, "uid", "left")
    other = F.when(F.col("flag") == 1, F.lit(0)).otherwise(F.col("flag")) if reset else F.col("flag")
    flag = F.when(F.col("_hit"), F.lit(1)).otherwise(other)
    return joined.withColumn("flag", flag).select(*users.columns)


def flag_audit(users: DataFrame) -> DataFrame:
    """One row: how many users carry flag 1, and whether that is zero."""
    flagged = F.count_if(F.col("flag") == 1)
    return users.agg(flagged.alias("flagged")).select("flagged", (F.col("flagged") == 0).alias("ok"))


def assert_no_flags(users: DataFrame) -> int:
    """Fail unless no user carries flag 1; returns the count."""
    flagged = flag_audit(users).first()["flagged"]
    if flagged:
        raise RuntimeError(f"{flagged} users still carry flag 1 after the reset")
    return flagged


def scan_users(users: DataFrame, since_ms: int, min_level: int = 4) -> DataFrame:
    """Users active since ``since_ms`` at or above ``min_level``; NULL fails both tests."""
    return users.where((F.col("last_active_ms") >= F.lit(since_ms)) & (F.col("level") >= F.lit(min_level)))


def ensure_users(users: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Add ids of ``new_ids`` (a ``uid`` column) missing from ``users``, with no properties."""
    fresh = new_ids.select("uid").distinct().join(users.select("uid"), "uid", "left_anti")
    return users.unionByName(fresh, allowMissingColumns=True)
