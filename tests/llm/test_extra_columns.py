"""Columns that happen to have the names the stages use inside come back unchanged."""

import pytest

import corpus_pipeline

NAMES = ["row_key", "row", "found", "loose", "base", "spans", "proposed", "component_id", "place", "copies", "rate", "text_hash", "rated_source", "unnamed"]


@pytest.mark.parametrize("stage", [f for name, f in corpus_pipeline.STAGES if name != "quality"], ids=lambda f: f.__name__)
def test_stage_keeps_other_columns(spark, tmp_path, stage):
    spark.createDataFrame([(1, "no such passage")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, f"text {i} of its own", "en", "web", 18, *(f"{name} {i}" for name in NAMES)) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES))
    got = stage(spark, docs, str(tmp_path))
    assert [c for c in got.columns if c != "copy"] == docs.columns
    kept = {tuple(r) for r in got.select(*docs.columns).collect()}
    assert kept <= {(*r[:4], len(r[1]), *r[5:]) for r in rows} | set(rows) and len(kept) >= 4


def test_rows_without_an_id_are_spread(spark):
    from cofollow.llm import mixing

    docs = spark.range(4000).selectExpr("cast(null as long) doc_id", "concat('text ', id) text", "'web' source")
    rates = spark.createDataFrame([("web", 1.0)], "source string, rate double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions would be joined
    try:
        sizes = mixing.mixed(docs, rates).rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) < 0.6 * sum(sizes)
