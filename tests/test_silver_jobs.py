"""Silver-table jobs and approximate summaries on the given tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import corrections, snapshots
from kestrel.operators.upsert import upsert
from kestrel.plans import landing, retail, silver
from kestrel.runtime import shared_work_dir
from tests.conftest import data_dir


def test_version_history_laws(spark):
    base = data_dir("sf0.001")
    hist = silver.version_history(spark, base).collect()
    batches = spark.read.parquet(f"{base}/item_corrections.parquet").select("batch_id").distinct().count()
    assert [r.version for r in hist] == list(range(batches, -1, -1))
    times = [r.written_at for r in reversed(hist)]
    assert times == sorted(times)
    assert hist[-1].row_count == retail.enriched_items(spark, base).count()


def test_correction_merge_resumes_after_a_stop(spark):
    base = data_dir("sf0.001")
    path = shared_work_dir(spark, "silver_resume")
    snapshots.write_snapshot(retail.enriched_items(spark, base), path)
    raw = spark.read.parquet(f"{base}/item_corrections.parquet")
    first = corrections.apply_correction_batches(spark, path, raw, silver.prepare_corrections, stop_after=3)
    assert len(first) == 3
    silver.run_correction_merge(spark, base, path)
    resumed = sorted(map(tuple, snapshots.read_current(spark, path).collect()), key=repr)
    fresh = sorted(map(tuple, silver.correction_merge_job(spark, base).collect()), key=repr)
    assert resumed == fresh


def test_stop_around_a_version_inserts_null_keys_once(spark, monkeypatch):
    table = spark.createDataFrame([(1, "a")], "k long, v string")
    raw = spark.createDataFrame([(1, None, "new"), (2, 1, "b")], "batch_id int, k long, v string")
    write = snapshots.write_snapshot

    def stops_after(*args):
        write(*args)
        raise KeyboardInterrupt

    def stops_before(*args):
        raise KeyboardInterrupt

    for stops in (stops_after, stops_before):
        path = shared_work_dir(spark, "stopped")
        write(table, path)
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(snapshots, "write_snapshot", stops)
            corrections.apply_correction_batches(spark, path, raw, lambda rows: rows, key="k")
        corrections.apply_correction_batches(spark, path, raw, lambda rows: rows, key="k")
        rows = snapshots.read_current(spark, path).collect()
        assert sorted(map(repr, map(tuple, rows))) == ["(1, 'b')", "(None, 'new')"]


def test_curation_job_returns_its_own_rows_under_a_used_name(spark):
    path = shared_work_dir(spark, "silver_again")
    names = {"database": "kestrel_again", "table": "sales"}
    silver.sales_curation_job(spark, data_dir("sf0.001"), table_path=path, **names)
    second = silver.sales_curation_job(spark, data_dir("sf0.01"), table_path=path, **names)
    assert second.count() == retail.enriched_items(spark, data_dir("sf0.01")).count()
    with pytest.raises(ValueError, match="another folder"):
        silver.register_silver_table(spark, data_dir("sf0.001"), **names)


def test_upsert_batch_twice_gives_same_rows(spark):
    base = data_dir("sf0.001")
    once = silver.upsert_items(spark, base)
    raw = spark.read.parquet(f"{base}/item_corrections.parquet").where(F.col("batch_id") == 1)
    source = silver.prepare_corrections(raw).drop("batch_id")
    twice = upsert(once, source, key="item_id")
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_curation_writes_new_versions_and_keeps_old_ones(spark):
    base = data_dir("sf0.001")
    path = shared_work_dir(spark, "silver_curation")
    lines = spark.read.parquet(f"{base}/line_items.parquet")
    name0, v0 = silver.curate_sales(spark, lines, path, "kestrel_curation", "sales_enriched_t")
    name1, v1 = silver.curate_sales(spark, lines, path, "kestrel_curation", "sales_enriched_t")
    assert (v0, v1, name0) == (0, 1, name1)
    assert snapshots.read_version(spark, path, 0).count() == snapshots.read_version(spark, path, 1).count()
    # The table stays registered over the version it was first created on.
    assert spark.table(name0).count() == snapshots.read_version(spark, path, 0).count()


def test_approx_orders_within_bounds(spark):
    base = data_dir("sf0.1")
    approx = {(r.country, r.category): r for r in retail.approx_country_category_orders(spark, base).collect()}
    exact = {(r.country, r.category): r for r in retail.country_category_revenue(spark, base).collect()}
    assert approx.keys() == exact.keys()
    errors = []
    for k, e in exact.items():
        a = approx[k]
        assert (a.units, a.revenue) == (e.units, e.revenue) or (a.revenue != a.revenue and e.revenue != e.revenue)
        if e.orders == 1:
            assert a.approx_orders == 1
        if e.orders:
            errors.append(abs(a.approx_orders - e.orders) / e.orders)
    assert max(errors) <= 0.2
    assert sum(err <= 0.1 for err in errors) >= 0.95 * len(errors)


def test_single_day_equals_daily_rows(spark):
    base = data_dir("sf0.01")
    day = {tuple(r) for r in landing.single_day_country_revenue(spark, base, "2025-06-15").collect()}
    daily = {
        (r.country, r.orders, r.units, r.revenue)
        for r in retail.daily_country_revenue(spark, base).where(F.col("ds") == F.lit(dt.date(2025, 6, 15))).collect()
    }
    assert day == daily


def test_batch_audit_follows_the_merge(spark):
    base = data_dir("sf0.001")
    audit = {r.batch_id: r for r in silver.correction_batch_audit(spark, base).collect()}
    hist = {r.version: r.row_count for r in silver.version_history(spark, base).collect()}
    for b, r in audit.items():
        assert r.received_rows >= r.passing_rows >= r.distinct_rows == r.matched_items + r.inserted_rows
        # Matched rows are replaced in place, so each version grows by the inserted rows.
        assert hist[b] - hist[b - 1] == r.inserted_rows


def test_basket_profile_percentiles_by_rank(spark):
    base = data_dir("sf0.01")
    lines = np.sort(np.array([r.lines for r in retail.order_totals(spark, base).collect()]))
    p = retail.order_basket_profile(spark, base).first()
    assert (p.orders, p.lines, p.max_lines) == (len(lines), int(lines.sum()), int(lines.max()))
    assert p.largest_order_share == lines.max() / lines.sum()
    for q, v in ((0.5, p.p50_lines), (0.9, p.p90_lines), (0.99, p.p99_lines)):
        assert (lines < v).mean() <= q + 1e-3 and (lines <= v).mean() >= q - 1e-3
