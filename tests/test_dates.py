"""Date and time columns."""

import datetime as dt

from cofollow.functions import dates


def test_mixed_epochs(spark):
    df = spark.createDataFrame([("1706614998",), ("1706614998000",), ("1769904000999",)], "raw string")
    out = [r.t for r in dates.normalize_epochs(df, "raw", "t").collect()]
    assert out == ["2024-01-30 11:43:18", "2024-01-30 11:43:18", "2026-02-01 00:00:00"]


def test_strict_datetimes(spark):
    texts = ["2024-01-30 11:43:18", "2024-02-30 00:00:00", " 2024-01-30 11:43:18", "2024-01-30 25:00:00", "2024-1-30 11:43:18"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = [r.ms for r in dates.parse_datetimes(df, "text", "ms").collect()]
    assert out == [1706614998000, None, None, None, None]


def test_activity_window(spark):
    days = [(f"202401{d}",) for d in range(28, 32)] + [("20240201",), ("20240202",), ("20240203",)]
    out = dates.add_activity_window(spark.createDataFrame(days, "day string"), "day").collect()
    assert {r.label for r in out} == {"20240122"}
    assert {r.start_ms for r in out} == {1705881600000}
    assert {r.end_ms for r in out} == {1706486399000}
    assert dates.window_start("2024-01-28") == dt.date(2024, 1, 22) == dates.window_start("20240203")
    assert dates.active_since_ms("2026-02-01") == 1769385600000


def test_trailing_days():
    window = dates.trailing_days("2024-01-31")
    assert window[0] == "20240101" and window[-1] == "20240130" and len(window) == 30


def test_calendar(spark):
    df = spark.createDataFrame([("20260201",), ("20260126",)], "day string")
    out = {r.day: r for r in dates.add_calendar(df, "day").collect()}
    sunday = out["20260201"]
    assert sunday.week_start == dt.date(2026, 1, 26) and sunday.week_end == dt.date(2026, 2, 1)
    assert sunday.prev_day == dt.date(2026, 1, 31) and sunday.month_end == dt.date(2026, 2, 28)
    assert out["20260126"].days_before == dt.date(2026, 1, 19) and out["20260126"].days_after == dt.date(2026, 2, 2)


def test_calendar_sunday_first(spark):
    df = spark.createDataFrame([("20260201",), ("20260131",)], "day string")
    out = {r.day: r for r in dates.add_calendar(df, "day", sunday_first=True).collect()}
    assert out["20260201"].week_start == dt.date(2026, 2, 2) and out["20260201"].week_end == dt.date(2026, 2, 8)
    assert out["20260131"].week_start == dt.date(2026, 1, 26) and out["20260131"].week_end == dt.date(2026, 2, 1)
