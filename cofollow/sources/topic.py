"""The shared server-event topic: decode record payloads into event rows.

A record is identified by ``(msg_partition, msg_offset)``; redelivered copies
are identical rows. A payload is decoded when it is non-empty, valid UTF-8 and
one JSON object. Null and empty payloads are skipped without a report; other
undecodable payloads are rejects. Ids come from ``followeruid`` and
``followuid`` as text: a JSON string exactly as written (no trimming), a JSON
integer as its digits, NULL when absent or JSON null.

Relation records are keyed by the followed user, so one popular host's records
share a topic partition. Nothing here groups by that key: decoding is a map,
and the one aggregation, removing redelivered copies, is keyed by the record
position, which is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cofollow.functions.jsonfields import integer_value, is_object, non_empty, parse_fields, with_parsed

SOURCE = "follow"

# Event types of the topic that change the follow graph.
FOLLOW_TYPE = "user_relation_follow"
UNFOLLOW_TYPE = "user_relation_unfollow"

# 9999-12-31 23:59:59 UTC in epoch seconds.
LAST_SECOND = 253_402_300_799

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_topic", T.StringType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

POSITION = ["msg_partition", "msg_offset", "msg_ts"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every record decoded once, with its routing and its reject reason.

    Columns: position, ``skip`` (null or empty payload), ``parsed`` (one JSON
    object), ``type``,
    ``follower_uid``, ``followee_uid``, ``op`` (follow, unfollow or NULL),
    ``routed`` (a relation event naming both users), ``event_s`` (the payload's own
    time in epoch seconds, if it is an integer), ``reject`` (the reason
    the record is reported, else NULL) and ``payload`` (the text of a reported
    record only, so the frame stays narrow). The readers below take this frame,
    so a job that needs several of them can decode once and stage or persist it.
    """
    value = F.col("msg_value")
    flags = messages.select(
        *POSITION,
        (value.isNull() | (F.length(value) == 0)).alias("skip"),
        F.is_valid_utf8(value).alias("utf8"),
        "msg_value",
    )
    payload = F.when(F.col("utf8"), F.col("msg_value").cast("string"))
    decoded = with_parsed(flags, parse_fields(payload, ["type", "followeruid", "followuid", "timestamp"], strings=("type",)), "j",
                          *POSITION, "skip", "utf8", "msg_value")
    kind = F.col("j.type")
    follower, followee = F.col("j.followeruid"), F.col("j.followuid")
    op = F.when(kind == F.lit(FOLLOW_TYPE), F.lit("follow")).when(kind == F.lit(UNFOLLOW_TYPE), F.lit("unfollow"))
    named = non_empty(follower) & non_empty(followee)
    reject = (
        F.when(F.col("skip"), F.lit(None).cast("string"))
        .when(~F.col("utf8"), F.lit("payload is not valid UTF-8"))
        .when(~is_object(F.col("j")), F.lit("payload is not a JSON object"))
        .when(op.isNotNull() & ~named, F.lit("relation event lacks an id"))
    )
    text = F.when(F.col("utf8"), F.col("msg_value").cast("string")).otherwise(F.make_valid_utf8("msg_value"))
    return decoded.select(
        *POSITION,
        "skip",
        (~F.col("skip") & F.col("utf8") & is_object(F.col("j"))).alias("parsed"),
        kind.alias("type"),
        follower.alias("follower_uid"),
        followee.alias("followee_uid"),
        op.alias("op"),
        (op.isNotNull() & named).alias("routed"),
        integer_value(F.col("j.timestamp")).alias("event_s"),
        reject.alias("reject"),
        F.when(reject.isNotNull(), text).alias("payload"),
    )


def records_of(decoded: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded records of every type: ``(position, type, follower_uid, followee_uid)``."""
    out = decoded.where(F.col("parsed")).select(*POSITION, "type", "follower_uid", "followee_uid")
    return out.distinct() if dedupe else out


def events_of(decoded: DataFrame, dedupe: bool = False) -> DataFrame:
    """Routed follow and unfollow events: ``(position, follower_uid, followee_uid, op)``."""
    out = decoded.where(F.col("routed")).select(*POSITION, "follower_uid", "followee_uid", "op")
    return out.distinct() if dedupe else out


def timed_follows(decoded: DataFrame) -> DataFrame:
    """Follow events with their own time: ``(follower_uid, followee_uid, followed_s)``.

    Events whose time is no integer, or outside the years 1970 to 9999, are left out.
    """
    timed = F.col("routed") & (F.col("op") == "follow") & F.col("event_s").between(0, LAST_SECOND)
    return decoded.where(timed).select("follower_uid", "followee_uid", F.col("event_s").alias("followed_s"))


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Reported records, once per record position, as ``(source, day, line, reason)``."""
    return (
        decoded.where(F.col("reject").isNotNull())
        .select("msg_partition", "msg_offset", F.col("payload").alias("line"), F.col("reject").alias("reason"))
        .distinct()
        .select(F.lit(SOURCE).alias("source"), F.lit(None).cast("string").alias("day"), "line", "reason")
    )


def ingest_follow_events(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded records ``(msg_partition, msg_offset, msg_ts, type, follower_uid, followee_uid)``.

    Records of every type appear. With ``dedupe`` each record position appears
    once; copies are identical, so a distinct over the narrow decoded columns
    (a hash aggregate with map-side combining) removes them.
    """
    return records_of(decode_messages(messages), dedupe)


def route_follow_events(events: DataFrame) -> DataFrame:
    """Follow and unfollow events naming both users, as ``(position, follower_uid, followee_uid, op)``.

    Types match exactly, so upper-case variants are other events. Ids are not
    trimmed: an id with a trailing space is another user, and "0" is an id.
    Self-follows are kept.
    """
    kind = F.col("type")
    op = F.when(kind == F.lit(FOLLOW_TYPE), F.lit("follow")).when(kind == F.lit(UNFOLLOW_TYPE), F.lit("unfollow"))
    keep = op.isNotNull() & non_empty(F.col("follower_uid")) & non_empty(F.col("followee_uid"))
    return events.where(keep).select(*POSITION, "follower_uid", "followee_uid", op.alias("op"))


def follow_events(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Routed relation events straight from raw records.

    The graph operators are idempotent per event (last event per pair, distinct
    ids, set union and difference), so redelivered copies need not be removed
    before them; ``dedupe`` gives one row per record position.
    """
    return events_of(decode_messages(messages), dedupe)


def topic_rejects(messages: DataFrame) -> DataFrame:
    """Undecodable non-empty payloads, and relation events lacking an id, once per record."""
    return rejects_of(decode_messages(messages))


def stream_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition, the newest folded record, the newest record and the records between.

    ``commits(msg_partition, msg_offset)`` names the records up to which the graph was written. A
    lower offset written later is a replay and takes nothing back. Redelivered records count once.
    """
    folded = commits.groupBy("msg_partition").agg(F.max("msg_offset").alias("folded_offset"))
    is_folded = F.coalesce(F.col("msg_offset") <= F.col("folded_offset"), F.lit(False))
    return (
        messages.select(*POSITION).join(folded, "msg_partition", "left")
        .groupBy("msg_partition", "folded_offset")
        .agg(
            F.max(F.when(is_folded, F.col("msg_ts"))).alias("folded_ts"),
            F.max("msg_offset").alias("newest_offset"),
            F.max("msg_ts").alias("newest_ts"),
            F.count_distinct(F.when(~is_folded, F.col("msg_offset"))).alias("records_behind"),
        )
    )
