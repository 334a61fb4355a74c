"""Archive of the logs' day folders: reports, typed tables, missing days and reruns of one day."""

import datetime as dt

import pytest

from cofollow.plans import daily
from cofollow.plans.archive import archive_daily_logs, read_archive

LEVEL = "1\t{}\t10\t{}\t2026-01-01 00:00:00\t2026-01-31 10:00:00\t0\t{}"
# Made-up log lines: valid, repeated, blank and broken ones, and one that ends in a carriage return.
LOGS = {
    "activity_lines": {
        "20260130": ['{"uid":"a","UnixtimeStamp":"5"}'] * 2 + ["", "{"],
        "20260131": ['{"uid":"a","UnixtimeStamp":6}', '{"uid":"b","UnixtimeStamp":"7"}'],
    },
    "rating_lines": {"20260131": ['{"uid":"a","rating":"A","timestamp":1}', '{"uid":"a","rating":"0","timestamp":1}']},
    "level_lines": {"20260131": [LEVEL.format("a", 4, "1"), LEVEL.format("a", 4, "1\r"), LEVEL.format("b", "x", "1")]},
}


@pytest.fixture()
def root(tmp_path):
    for log, days in LOGS.items():
        for day, lines in days.items():
            write_day(tmp_path, log, day, lines)
    return tmp_path / "logs"


def write_day(tmp_path, log, day, lines):
    folder = tmp_path / "logs" / log / day
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part-0.txt").write_bytes("".join(f"{line}\n" for line in lines).encode())


def report(df):
    return {(r.source, r.day): tuple(r)[2:] for r in df.collect()}


def test_rerun_of_one_day_leaves_the_others(spark, root, tmp_path, out_dir):
    first = report(archive_daily_logs(spark, str(root), out_dir))
    assert first == {
        ("activity", "20260130"): (4, 1, 2, 2, 1), ("activity", "20260131"): (2, 0, 2, 0, 2),
        ("rating", "20260131"): (2, 0, 1, 1, 1), ("level", "20260131"): (3, 0, 2, 1, 1),
    }
    assert sorted(map(tuple, read_archive(spark, out_dir, "activity").collect())) == [
        ("a", 5, "20260130"), ("a", 5, "20260130"), ("a", 6, "20260131"), ("b", 7, "20260131"),
    ]
    assert [tuple(r) for r in read_archive(spark, out_dir, "level").distinct().collect()] == [("a", 4, dt.datetime(2026, 1, 31, 10), "20260131")]
    # The day is delivered again without a valid line, and the other day's folder changes unnoticed.
    write_day(tmp_path, "activity_lines", "20260131", ["{"])
    write_day(tmp_path, "activity_lines", "20260130", [])
    again = report(archive_daily_logs(spark, str(root), out_dir, "20260131", "20260131"))
    assert again == {**{k: v for k, v in first.items() if k[1] == "20260131"}, ("activity", "20260131"): (1, 0, 0, 1, 0)}
    assert {r.day for r in read_archive(spark, out_dir, "activity").collect()} == {"20260130"}
    rejects = spark.read.parquet(f"{out_dir}/quarantine/activity")
    assert sorted((str(r.day), r.line, r.reason) for r in rejects.collect()) == [
        ("20260130", "", "not a JSON object"), ("20260130", "{", "not a JSON object"), ("20260131", "{", "not a JSON object"),
    ]


def test_missing_folder_fails_unless_allowed(spark, root, tmp_path, out_dir):
    write_day(tmp_path, "rating_lines", "20260129", [""])
    with pytest.raises(FileNotFoundError, match="rating log has no folder for 20260130"):
        archive_daily_logs(spark, str(root), out_dir)
    assert not (tmp_path / "run").exists()
    got = report(archive_daily_logs(spark, str(root), out_dir, allow_missing=True))
    assert got["rating", "20260130"] == (0, 0, 0, 0, 0) and got["rating", "20260129"] == (1, 0, 0, 1, 0)


def test_jobs_read_log_folders_like_log_tables(spark, root, tmp_path, out_dir):
    users = spark.createDataFrame([("a", 1, 1, None)], "uid string, last_active_ms long, level int, flag int")
    users.write.parquet(f"{root}/graph_users.parquet")
    got = daily.daily_refresh(spark, str(root), out_dir=out_dir)
    assert sorted(map(tuple, got.collect())) == [("a", 6, 4, None), ("b", 7, None, None)]
    with pytest.raises(FileNotFoundError, match="20260129"):
        daily.daily_activity(spark, str(root), day="20260129", out_dir=out_dir)
