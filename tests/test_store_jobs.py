"""The jobs that write to the key-value store send what they return, and fail if a write fails."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cofollow.operators import serving
from cofollow.plans import weekly

AT = dt.datetime(2026, 2, 1, 4, tzinfo=dt.timezone.utc)
JOBS = [weekly.weekly_publish, weekly.load_lists_to_store, weekly.weekly_refresh]


class RefusingClient(serving.JsonLinesStoreClient):
    def flush(self):
        raise ConnectionError("the store refused the write")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_send_the_published_lists(spark, sf001, out_dir, tmp_path, job):
    folder = str(tmp_path / "sent")
    after = job(spark, sf001, out_dir=out_dir, client_factory=lambda: serving.JsonLinesStoreClient(folder))
    sent = spark.read.json(folder)
    expires = F.timestamp_seconds(F.lit(int(AT.timestamp()) + serving.LIST_TTL_SECONDS))
    published = after.where(F.col("key").startswith(serving.KEY_PREFIX) & (F.col("expires_at") == expires))
    rows = lambda df: sorted((r.key, tuple(r["items"])) for r in df.select("key", "items").collect())
    assert rows(sent) == rows(published) != []


def test_refused_write_leaves_no_new_store_version(spark, sf001, out_dir, tmp_path):
    folder = str(tmp_path / "sent")
    for job in (weekly.load_lists_to_store, weekly.prune_served_lists):
        with pytest.raises(Exception, match="refused"):
            job(spark, sf001, out_dir=out_dir, client_factory=lambda: RefusingClient(folder))
    assert not os.path.exists(f"{out_dir}/store")


def test_pruning_by_hand(spark):
    p = serving.KEY_PREFIX
    later = dt.datetime(2026, 2, 1, 5)
    snapshot = spark.createDataFrame(
        [(p + "a", ["x", "gone", "y", "x"], later), (p + "b", ["x", "gone"], later), (p + "c", ["x", "y"], later),
         (p + "d", [], later), ("other:e", ["gone"], later), (p + "f", ["x", "y"], dt.datetime(2026, 2, 1, 4))],
        "key string, items array<string>, expires_at timestamp",
    )
    eligible = spark.createDataFrame([("x",), ("y",)], "uid string")
    pruned = serving.prune_lists(snapshot, eligible, AT)
    assert {r.key: r.kept for r in pruned.collect()} == {
        p + "a": ["x", "y", "x"], p + "b": None, p + "c": ["x", "y"], p + "d": None, "other:e": ["gone"],
    }
    entries = {r.key: (r["items"], r.ttl_seconds) for r in serving.pruning_entries(pruned, AT).collect()}
    assert entries == {p + "a": (["x", "y", "x"], 3600), p + "b": (None, 3600), p + "d": (None, 3600)}
