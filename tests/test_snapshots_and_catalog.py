"""Versioned snapshot tables, correction batches and catalog registration."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kestrel.operators import corrections, snapshots
from kestrel.operators.upsert import ConflictingSourceRows
from kestrel.sources import catalog

KV = "k long, v string"


def test_versions_history_and_time_travel(spark, scratch):
    path = f"{scratch}/t"
    assert snapshots.write_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], KV), path) == 0
    assert snapshots.write_snapshot(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], KV), path) == 1
    hist = snapshots.snapshot_history(spark, path).collect()
    assert [(r.version, r.row_count) for r in hist] == [(1, 3), (0, 2)]
    assert hist[0].written_at >= hist[1].written_at
    assert snapshots.read_version(spark, path).count() == 2
    assert snapshots.read_current(spark, path).count() == 3
    with pytest.raises(ValueError):
        snapshots.read_version(spark, path, 7)


def test_unfinished_write_is_never_read_nor_reused(spark, scratch):
    path = f"{scratch}/t"
    snapshots.write_snapshot(spark.createDataFrame([(1, "a")], KV), path)
    # A write that stopped before its commit: data files but no _SUCCESS marker.
    spark.createDataFrame([(9, "z")], KV).write.parquet(f"{path}/version=1")
    os.remove(f"{path}/version=1/_SUCCESS")
    assert snapshots.committed_versions(spark, path) == [0]
    assert [tuple(r) for r in snapshots.read_current(spark, path).collect()] == [(1, "a")]
    assert snapshots.write_snapshot(spark.createDataFrame([(2, "b")], KV), path) == 2
    assert [r.version for r in snapshots.snapshot_history(spark, path).collect()] == [2, 0]


def test_empty_version_counts_zero_rows(spark, scratch):
    path = f"{scratch}/t"
    snapshots.write_snapshot(spark.createDataFrame([(1, "a")], KV), path)
    snapshots.write_snapshot(spark.createDataFrame([], KV), path)
    assert [(r.version, r.row_count) for r in snapshots.snapshot_history(spark, path).collect()] == [(1, 0), (0, 1)]


def _prepare(df):
    return df.where(F.col("v") != "skip")


def test_correction_batches_resume_and_keep_version_zero(spark, scratch):
    path = f"{scratch}/t"
    snapshots.write_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], KV), path)
    batches = spark.createDataFrame(
        [(1, 1, "a1"), (1, 3, "c1"), (1, 3, "c1"), (2, 1, "a2"), (2, 4, "skip"), (3, None, "n3"), (4, 9, "skip")],
        "batch_id int, k long, v string",
    )
    assert corrections.apply_correction_batches(spark, path, batches, _prepare, key="k", stop_after=1) == [1]
    assert corrections.apply_correction_batches(spark, path, batches, _prepare, key="k") == [2, 3, 4]
    assert corrections.apply_correction_batches(spark, path, batches, _prepare, key="k") == []
    assert corrections.applied_batches(spark, path) == {1: 1, 2: 2, 3: 3, 4: 4}
    final = sorted(map(tuple, snapshots.read_current(spark, path).collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert final == [(1, "a2"), (2, "b"), (3, "c1"), (None, "n3")]
    assert sorted(map(tuple, snapshots.read_version(spark, path, 0).collect())) == [(1, "a"), (2, "b")]
    assert snapshots.committed_versions(spark, path) == [0, 1, 2, 3, 4]


def test_conflicting_batch_fails_before_anything_is_written(spark, scratch):
    path = f"{scratch}/t"
    snapshots.write_snapshot(spark.createDataFrame([(1, "a")], KV), path)
    batches = spark.createDataFrame([(1, 1, "x"), (2, 1, "y"), (2, 1, "z")], "batch_id int, k long, v string")
    with pytest.raises(ConflictingSourceRows):
        corrections.apply_correction_batches(spark, path, batches, _prepare, key="k")
    assert snapshots.committed_versions(spark, path) == [0]


def test_quoting():
    assert catalog.quote_identifier("a`b") == "`a``b`"
    assert catalog.quote_literal("it's \\ here") == "'it\\'s \\\\ here'"
    assert catalog.qualified_name("t", "d", "c") == "`c`.`d`.`t`"


def test_register_twice_scan_and_drop_keeps_files(spark, scratch):
    path = f"{scratch}/it's data"
    spark.createDataFrame([(1, "a"), (1, "a")], KV).write.parquet(path)
    # Reserved words as names need quoting to work at all.
    name = catalog.register_table(spark, path, "select", "kestrel_test_db", database_location=f"{scratch}/db")
    assert catalog.register_table(spark, path, "select", "kestrel_test_db", database_location=f"{scratch}/db") == name
    assert catalog.scan_table(spark, name).count() == 2
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)
    assert not catalog.table_exists(spark, name)
    assert spark.read.parquet(path).count() == 2


def test_catalog_refuses_names_it_cannot_hold(spark, scratch):
    spark.createDataFrame([(1, "a")], KV).write.parquet(f"{scratch}/d")
    with pytest.raises(AnalysisException):
        catalog.register_table(spark, f"{scratch}/d", "a b", "kestrel_test_db", database_location=f"{scratch}/db")


def test_history_counts_versions_written_without_a_row_marker(spark, scratch):
    path = f"{scratch}/t"
    snapshots.write_snapshot(spark.createDataFrame([(1, "a")], KV), path)
    # A version written by plain Spark, without the row-count marker.
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], KV).write.parquet(f"{path}/version=1")
    assert [(r.version, r.row_count) for r in snapshots.snapshot_history(spark, path).collect()] == [(1, 3), (0, 1)]
