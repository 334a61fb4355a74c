"""Files: export and import round trip, file counts, overwrite, seed shards, day scans."""

import pytest
from pyspark.sql import functions as F

from cofollow.sources import daily_logs, lists


def test_export_import_round_trip(spark, tmp_path):
    data = [("h1", ["c1", "c2"]), ("h2", ["c3"]), ("h3", ["c1", "c4", "c5"])]
    df = spark.createDataFrame(data, "uid string, candidates array<string>")
    path = str(tmp_path / "lists")
    lists.export_recommendations(df, path, n_files=2)
    assert len([p for p in (tmp_path / "lists").iterdir() if p.name.startswith("part-")]) == 2
    back = lists.import_recommendations(spark.read.text(path).select(F.lit(0).alias("shard"), F.col("value").alias("line")))
    assert sorted((r.uid, list(r.candidates)) for r in back.collect()) == sorted(data)
    lists.export_recommendations(df.limit(1), path, n_files=1)
    assert spark.read.text(path).count() == 1


def test_seed_shards_round_trip(spark, tmp_path):
    seeds = spark.createDataFrame([(f"7000000000000000{i:02d}",) for i in range(60)], "uid string")
    path = lists.shard_seeds(seeds, str(tmp_path / "seeds"), n=20)
    back = lists.read_seed_shards(spark, path)
    assert back.count() == 60 and back.select("uid").distinct().count() == 60
    one = back.select("shard").first()[0]
    only = lists.read_seed_shards(spark, path, [one])
    assert sorted(r.uid for r in only.collect()) == sorted(r.uid for r in back.where(F.col("shard") == one).collect())
    again = lists.read_seed_shards(spark, lists.shard_seeds(seeds, str(tmp_path / "seeds2"), n=20))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in back.collect())


def test_day_folders(spark, tmp_path):
    for day, text in [("20260130", "a\nb"), ("20260131", "c")]:
        (tmp_path / day).mkdir()
        (tmp_path / day / "part-0.txt").write_text(text)
    got = daily_logs.read_day_folders(spark, str(tmp_path), ["20260130", "20260131"])
    assert sorted(tuple(r) for r in got.collect()) == [("20260130", "a"), ("20260130", "b"), ("20260131", "c")]
    with pytest.raises(Exception):
        daily_logs.read_day_folders(spark, str(tmp_path), ["20260129", "20260130"]).count()
    some = daily_logs.read_day_folders(spark, str(tmp_path), ["20260129", "20260130"], allow_missing=True)
    assert some.count() == 2


def test_trailing_days_fail_on_a_missing_day(spark):
    lines = spark.createDataFrame([(f"202601{d:02d}", "x") for d in range(2, 32) if d != 15], "day string, line string")
    with pytest.raises(FileNotFoundError):
        daily_logs.scan_trailing_days(lines, "2026-02-01")
    assert daily_logs.scan_trailing_days(lines, "2026-02-01", allow_missing=True).count() == 29


def test_day_filter_reaches_the_scan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/activity_lines.parquet")
    plan = daily_logs.scan_day(lines, run_date="2026-02-01")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(day,20260131)" in plan
    window = daily_logs.scan_trailing_days(lines, "2026-01-22", days=2)
    assert "In(day, [20260120,20260121])" in window._jdf.queryExecution().executedPlan().toString()
