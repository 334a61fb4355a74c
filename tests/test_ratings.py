"""Weekly flag rules on a hand-made rating log."""

import json

from cofollow.operators import ratings as R
from cofollow.operators.users import flag_audit, reset_flags, set_flags
from cofollow.sources.ratings import ingest_ratings, rating_rejects, valid_ratings

USERS = "uid string, last_active_ms bigint, level int, flag int"


def rating_line(uid, grade, ts, **extra):
    record = {"id": "10000000000000000001", "uid": uid, "nickname": "n", "rating": grade, "timestamp": ts}
    record.update(extra)
    return json.dumps(record)


def hand_ratings(spark):
    # Grades per host, newest first.
    grades = {
        "r1": "A A D", "r2": "B B B", "r3": "B B B", "r4": "A A", "r5": "A B C",
        "r6": "S A B", "r7": "B A A D", "r8": "A A A", "r9": "A A",
    }
    lines = []
    for uid, seq in grades.items():
        for i, g in enumerate(seq.split()):
            lines.append(("20260110", rating_line(uid, g, 1768000000 - i * 100)))
    lines.append(("20260111", lines[-1][1]))  # an identical copy of one r9 line in the next day's folder
    users = [
        ("r1", 1, 4, None), ("r2", 1, 15, 0), ("r3", 1, 14, 1), ("r4", 1, 20, None), ("r5", 1, 20, 1),
        ("r6", 1, 3, None), ("r7", 1, 15, None), ("r9", 1, 20, None), ("r10", 1, 20, 1),
    ]
    return spark.createDataFrame(lines, "day string, line string"), spark.createDataFrame(users, USERS)


def history_of(lines):
    return R.rating_history(R.latest_ratings(valid_ratings(ingest_ratings(R.distinct_lines(lines).selectExpr("'x' AS day", "line")))))


def test_weekly_flags(spark):
    lines, users = hand_ratings(spark)
    out = {r.uid: r.flag for r in R.refresh_flags(users, history_of(lines)).collect()}
    assert out == {"r1": 1, "r2": 1, "r3": 0, "r4": None, "r5": 0, "r6": None, "r7": 1, "r9": None, "r10": 0}


def test_set_without_reset_and_qualified(spark):
    lines, users = hand_ratings(spark)
    q = R.qualified_hosts(history_of(lines), users)
    assert sorted(r.uid for r in q.collect()) == ["r1", "r2", "r7"]
    out = {r.uid: r.flag for r in set_flags(users, q).collect()}
    assert out["r3"] == 1 and out["r5"] == 1 and out["r1"] == 1 and "r8" not in out


def test_substring_rules_are_case_sensitive(spark):
    rows = []
    for uid, seq in {"s1": ["S", "A+", ""], "s2": ["d", "A", "A"], "s3": ["B ", "A", "A"], "s4": ["A", "A", "c"]}.items():
        rows += [("d", rating_line(uid, g, 100 - i)) for i, g in enumerate(seq)]
    h = history_of(spark.createDataFrame(rows, "day string, line string"))
    assert sorted(r.uid for r in R.rule_three_b(h).collect()) == ["s1", "s2", "s3", "s4"]
    assert sorted(r.uid for r in R.rule_two_a(h).collect()) == ["s1", "s2", "s4"]


def test_history_order_and_ties(spark):
    rows = [("d", rating_line("t", g, ts)) for g, ts in [("A", 5), ("B", 5), ("C", 4), ("S", 3)]]
    h = history_of(spark.createDataFrame(rows, "day string, line string")).first()
    assert [(x.rating, x.rated_s) for x in h.history] == [("B", 5), ("A", 5), ("C", 4)]


def test_grade_zero_and_bad_lines_are_rejected(spark):
    # Made-up rating lines for the test; the ones in ``bad`` are deliberately malformed.
    good = rating_line("u", "0", 5)
    bad = ['', '{"uid":"u","rating":"A"', rating_line("u", "A", "x"), json.dumps({"uid": "u", "timestamp": 5})]
    lines = spark.createDataFrame([("d", x) for x in [good, rating_line("u", "00", "7")] + bad], "day string, line string")
    kept = valid_ratings(ingest_ratings(lines)).collect()
    assert [(r.rating, r.rated_s) for r in kept] == [("00", 7)]
    assert rating_rejects(lines).count() == 5


def test_reset_and_audit(spark):
    users = spark.createDataFrame([("a", 1, 1, 1), ("b", 1, 1, 0), ("c", 1, 1, None)], USERS)
    assert flag_audit(users).first().asDict() == {"flagged": 1, "ok": False}
    reset = reset_flags(users)
    assert sorted((r.uid, r.flag) for r in reset.collect()) == [("a", 0), ("b", 0), ("c", None)]
    assert flag_audit(reset).first().asDict() == {"flagged": 0, "ok": True}
