"""Clustered files with bloom filters, and merges into a bucketed table."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators.upsert import ConflictingSourceRows, upsert
from kestrel.plans import stored_layouts
from kestrel.sources import layout
from tests.conftest import data_dir


def rows_scanned(df) -> int:
    """Rows that the file scan of ``df`` gave out when it ran."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    leaves = execution.executedPlan().collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size()))


def test_a_lookup_reads_few_row_groups(spark, scratch):
    # The key does not follow the order of the files, so only bloom filters can tell.
    rows = spark.range(200_000).select((F.col("id") % 10).alias("place"), F.xxhash64("id").alias("key"), "id")
    scanned = []
    for name, blooms in (("plain", []), ("filtered", ["key"])):
        layout.write_clustered(rows, f"{scratch}/{name}", ["place", "id"], blooms, 1 << 17, 20_000)
        found = layout.lookup(spark.read.parquet(f"{scratch}/{name}"), rows.where("id IN (7, 77777)"), "key")
        assert sorted(r.id for r in found.collect()) == [7, 77777]
        scanned.append(rows_scanned(found))
    assert scanned[1] < scanned[0] / 2


def test_long_lists_are_joined_and_nulls_never_found(spark, monkeypatch):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    wanted = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    for pushed in (1_000, 1):
        monkeypatch.setattr(layout, "PUSHED_VALUES", pushed)
        assert sorted(r.v for r in layout.lookup(stored, wanted, "k").collect()) == ["a", "b"]
    assert layout.lookup(stored, wanted.limit(0), "k").count() == 0


def test_contradicting_rows_of_a_batch_are_an_error(spark):
    with pytest.raises(ConflictingSourceRows):
        stored_layouts.bulk_correction_merge(spark, data_dir("odd"))


def test_a_large_merge_does_not_shuffle_the_bucketed_table(spark, scratch):
    rows = spark.range(1_000).selectExpr("id AS item_id", "id * 2 AS v")
    spark.sql("DROP TABLE IF EXISTS merged_in_buckets")
    table = layout.save_bucketed(rows, "merged_in_buckets", f"{scratch}/t", "item_id", 1_000)
    source = spark.range(900, 1_100).selectExpr("id AS item_id", "0L AS v")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = upsert(table, source, "item_id", 0, source_rows=200)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert merged.count() == 1_100 and merged.where("v = 0").count() == 201
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql("DROP TABLE merged_in_buckets")
    # One exchange of the corrections for the update and one for the inserts.
    assert plan.count("Exchange hashpartitioning") == 2, plan
