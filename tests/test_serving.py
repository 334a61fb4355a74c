"""Publishing: the commands a store client receives, batching, failures, and the store afterwards."""

import datetime as dt
import json
import os

import pytest

from cofollow.operators import serving

ENTRIES = "key string, items array<string>, ttl_seconds int"


class RecordingClient:
    """Writes what it receives to a folder, one file per client, for the test to read back."""

    def __init__(self, folder, fail_on=None):
        self.folder, self.fail_on = folder, fail_on
        self.log = []
        self.name = os.path.join(folder, f"client-{os.getpid()}-{id(self)}.json")

    def replace_list(self, key, items, ttl_seconds):
        if key == self.fail_on:
            raise ConnectionError("write refused")
        self.log.append(["replace", key, items, ttl_seconds])

    def flush(self):
        self.log.append(["flush"])

    def close(self):
        with open(self.name, "w") as out:
            json.dump(self.log, out)


def read_logs(folder):
    logs = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as f:
            logs.append(json.load(f))
    return logs


def test_batches_of_the_given_size(spark, tmp_path):
    entries = spark.createDataFrame([(f"k{i}", ["a", "b"], 60) for i in range(12)], ENTRIES).coalesce(1)
    folder = str(tmp_path)
    serving.publish_entries(entries, lambda: RecordingClient(folder), batch_size=5)
    (log,) = read_logs(folder)
    sizes, n = [], 0
    for cmd in log:
        if cmd[0] == "flush":
            sizes.append(n)
            n = 0
        else:
            n += 1
    assert sizes == [5, 5, 2]
    assert [c[1] for c in log if c[0] == "replace"] == [f"k{i}" for i in range(12)]


def test_a_failed_write_fails_the_job(spark, tmp_path):
    entries = spark.createDataFrame([("k1", ["a", "b"], 60), ("k2", ["a", "b"], 60)], ENTRIES)
    with pytest.raises(Exception):
        serving.publish_entries(entries, lambda: RecordingClient(str(tmp_path), fail_on="k2"))


def test_store_after_publish(spark):
    at = dt.datetime(2026, 2, 1, 4, tzinfo=dt.timezone.utc)
    snap = spark.createDataFrame(
        [("p:a", ["x"], dt.datetime(2026, 2, 5)), ("p:b", ["y"], dt.datetime(2026, 2, 1, 4)), ("other", ["z"], dt.datetime(2026, 3, 1))],
        "key string, items array<string>, expires_at timestamp",
    )
    entries = spark.createDataFrame([("p:a", ["c1", "c2"], 2592000), ("p:c", ["c3", "c1"], 2592000)], ENTRIES)
    got = {r.key: (list(r.items), r.expires_at) for r in serving.store_after_publish(snap, entries, at).collect()}
    assert got == {
        "p:a": (["c1", "c2"], dt.datetime(2026, 3, 3, 4)),
        "p:c": (["c3", "c1"], dt.datetime(2026, 3, 3, 4)),
        "other": (["z"], dt.datetime(2026, 3, 1)),
    }


def test_json_lines_client(spark, tmp_path):
    entries = spark.createDataFrame([(f"k{i}", ["a", "é"], 9) for i in range(7)], ENTRIES).coalesce(1)
    folder = str(tmp_path / "bulk")
    serving.publish_entries(entries, lambda: serving.JsonLinesStoreClient(folder), batch_size=3)
    files = sorted(os.listdir(folder))
    assert len(files) == 3
    back = spark.read.json(folder)
    assert back.count() == 7 and back.where("items[1] = 'é'").count() == 7
