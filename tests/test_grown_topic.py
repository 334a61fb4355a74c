"""A topic file replaced by a longer one under the same name, with all output kept."""

import os

import pytest
from pyspark.sql import functions as F

from cofollow import tables
from cofollow.plans import graph, weekly
from cofollow.streaming import follow_graph as stream


@pytest.fixture()
def root(sf001, tmp_path):
    """The given tables, linked, without the topic."""
    folder = tmp_path / "warehouse"
    folder.mkdir()
    for name in os.listdir(sf001):
        if name != "relation_messages.parquet":
            (folder / name).symlink_to(f"{sf001}/{name}")
    return str(folder)


def write_topic(spark, sf001, root, share):
    """The first part of every topic partition, as one file that always has the same name."""
    rows = spark.read.parquet(f"{sf001}/relation_messages.parquet")
    first, last = F.min("msg_offset"), F.max("msg_offset")
    last = rows.groupBy("msg_partition").agg((first + (last - first) * share).alias("last"))
    part = rows.join(last, "msg_partition").where(F.col("msg_offset") <= F.col("last")).select(*rows.columns)
    part.toPandas().to_parquet(f"{root}/relation_messages.parquet", coerce_timestamps="us")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def refreshed_edges(spark, root, out_dir):
    weekly.weekly_refresh(spark, root, out_dir=out_dir)
    return tables.read_latest(spark, f"{out_dir}/follows")


@pytest.mark.parametrize("job", [graph.maintain_follow_graph, graph.follow_stream, refreshed_edges], ids=lambda j: j.__name__)
def test_new_records_under_the_old_name_are_read(spark, sf001, root, tmp_path, job):
    results = []
    for share in (0.4, 0.7, 1.0):
        write_topic(spark, sf001, root, share)
        results.append(rows(job(spark, root, out_dir=str(tmp_path / "kept"))))
    assert results[2] == rows(job(spark, root, out_dir=str(tmp_path / "fresh")))
    assert results[2] == rows(job(spark, root, out_dir=str(tmp_path / "kept")))
    assert results[0] != results[1] and results[1] != results[2]


def test_running_stream_deletes_its_folded_batches(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/relation_messages.parquet")
    source, state = str(tmp_path / "topic"), str(tmp_path / "state")
    messages.repartition(9, "msg_offset").write.parquet(source)
    follows = spark.read.parquet(f"{sf001}/graph_follows.parquet")
    records = stream.read_topic_stream(spark, source, max_files_per_trigger=1)
    stream.run_until_caught_up(stream.maintain_follow_graph(records, state, str(tmp_path / "progress"), compact_every=1, merge_every=2))
    # Full folds after batches 1, 3, 5 and 7; what the one after batch 5 covers is gone.
    assert sorted(os.listdir(f"{state}/ops_base")) == ["v=000000000005", "v=000000000007"]
    assert sorted(os.listdir(f"{state}/ops")) == [f"batch={i:012d}" for i in (6, 7, 8)]
    assert rows(stream.current_edges(spark, state, follows)) == rows(graph.rebuild_follow_graph(spark, sf001, out_dir=str(tmp_path / "batch")))
