"""Edge cases of the operators on small rows built here, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kestrel.functions.price_band import price_band, price_band_pandas, price_band_udf
from kestrel.functions.time import utc_date, utc_hour
from kestrel.ml import regression as reg
from kestrel.operators import relational as rel
from kestrel.operators import snapshots
from kestrel.operators import retail, stats
from kestrel.operators.upsert import ConflictingSourceRows, upsert
from kestrel.sources import csv_files

NAN = float("nan")
SALES = "order_id long, item_id long, category string, country string, price double, quantity int, ts timestamp"


def ts(h, m=0, s=0, us=0):
    return dt.datetime(2025, 6, 1, h, m, s, us)


def test_filter_sales_bounds_case_nulls_and_nan(spark):
    rows = [
        (1, 1, "Books", "CA", 50.0, 1, ts(1)),
        (1, 2, "Books", "US", 50.01, 1, ts(1)),
        (1, 3, "Books", "UK", 60.0, 1, ts(1)),
        (1, 4, "Books", "CA", None, 1, ts(1)),
        (1, 5, "Books", "us", 70.0, 1, ts(1)),
        (1, 6, "Books", " US", 70.0, 1, ts(1)),
        (1, 7, "Books", None, 70.0, 1, ts(1)),
        (1, 8, "Books", "US", NAN, 1, ts(1)),
        (1, 9, "Books", "CA", -70.0, 1, ts(1)),
    ]
    got = sorted(r.item_id for r in retail.filter_sales(spark.createDataFrame(rows, SALES)).collect())
    assert got == [2, 8]


def test_enrich_revenue_and_utc_hour_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(1, 1, "B", "US", 60.0, 2, ts(23, 59, 59, 999999)), (1, 2, "B", "US", 60.0, None, None)], SALES)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = {r.item_id: r for r in retail.enrich_sales(df).withColumn("ds", utc_date("ts")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[1].revenue == 120.0 and rows[1].hour == 23 and rows[1].ds == dt.date(2025, 6, 1)
    assert rows[2].revenue is None and rows[2].hour is None and rows[2].ds is None


def test_utc_hour_before_1970(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 22, 30),)], "t timestamp")
    r = df.select(utc_hour("t").alias("h"), utc_date("t").alias("d")).first()
    assert (r.h, r.d) == (22, dt.date(1969, 12, 31))


def test_clean_measurements_keeps_nan_and_drops_zero_and_null(spark):
    rows = [(1, 0.0, 3.0, 5), (2, None, 3.0, 5), (3, NAN, 3.0, 5), (4, 9.4, 3.0, 5), (5, 9.4, 3.0, None), (6, 9.4, -1.0, 5)]
    df = spark.createDataFrame(rows, "sample_id long, alcohol double, ph double, quality int")
    kept = rel.clean_measurements(df, "quality", ("alcohol", "ph"))
    assert sorted(r.sample_id for r in kept.collect()) == [3, 4]
    assert [r.sample_id for r in rel.complete_rows(kept, ["alcohol", "ph"]).collect()] == [4]


def test_lookup_left_keeps_unmatched_and_null_keys(spark):
    fact = spark.createDataFrame([("Books", 1), ("Garden", 2), (None, 3), (" Books", 4)], "category string, n int")
    dim = spark.createDataFrame([("Books", "Media"), ("Toys", "Hardgoods")], "category string, dept string")
    for joined in (rel.lookup_left(fact, dim), rel.lookup_left(fact, dim, max_broadcast_rows=0)):
        assert joined.columns == ["category", "n", "dept"]
        assert sorted((r.n, r.dept) for r in joined.collect()) == [(1, "Media"), (2, None), (3, None), (4, None)]


def test_revenue_summary_counts_orders_once_and_keeps_null_groups(spark):
    rows = [
        (7, 1, "Books", "US", 60.0, 2, ts(1)),
        (7, 2, "Books", "US", 55.5, 1, ts(2)),
        (8, 3, None, "US", 70.0, None, ts(2)),
        (None, 4, None, "US", 80.0, 1, ts(2)),
        (9, 5, "Games", "CA", NAN, 1, ts(2)),
    ]
    out = {(r.country, r.category): r for r in retail.revenue_summary(spark.createDataFrame(rows, SALES)).collect()}
    assert (out[("US", "Books")].orders, out[("US", "Books")].units, out[("US", "Books")].revenue) == (1, 3, 175.5)
    assert (out[("US", None)].orders, out[("US", None)].units, out[("US", None)].revenue) == (1, 1, 80.0)
    assert math.isnan(out[("CA", "Games")].revenue)


def test_revenue_summary_rounds_half_away_from_zero(spark):
    rows = [(1, 1, "A", "US", 0.125, 1, ts(1)), (1, 2, "B", "US", -0.125, 1, ts(1))]
    out = {r.category: r.revenue for r in retail.revenue_summary(spark.createDataFrame(rows, SALES)).collect()}
    assert out == {"A": 0.13, "B": -0.13}


def test_rank_within_dense_nan_first_null_last(spark):
    df = spark.createDataFrame(
        [("US", "a", 100.0), ("US", "b", 100.0), ("US", "c", 90.0), ("US", "d", None), ("US", "e", NAN), ("CA", "f", 5.0)],
        "country string, category string, revenue double",
    )
    got = {r.category: r.rev_rank_in_country for r in retail.rank_within(df).collect()}
    assert got == {"e": 1, "a": 2, "b": 2, "c": 3, "d": 4, "f": 1}


@pytest.mark.parametrize("band", [price_band, price_band_udf, price_band_pandas])
def test_price_band_forms_agree(spark, band):
    prices = [None, 39.99, 40.0, 74.99, 75.0, NAN, 0.0, -5.0, 1e9]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, price double")
    got = [r.b for r in df.select("i", band("price").alias("b")).orderBy("i").collect()]
    assert got == ["unknown", "low", "mid", "mid", "high", "low", "low", "low", "high"]


def test_native_price_band_has_no_python_stage(spark):
    df = spark.createDataFrame([(1.0,)], "price double").select(price_band("price"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_summary_stats_with_nulls_and_empty(spark):
    df = spark.createDataFrame([(5,), (7,), (None,)], "quality int")
    r = stats.summary_stats(df, "quality").first()
    assert (r.total_rows, r.avg_quality, r.min_quality, r.max_quality) == (3, 6.0, 5, 7)
    r = stats.summary_stats(df.where("false"), "quality").first()
    assert (r.total_rows, r.avg_quality, r.min_quality, r.max_quality) == (0, None, None, None)


def test_correlation_constant_single_and_nan(spark):
    schema = "alcohol double, quality int"
    const = spark.createDataFrame([(1.0, 3), (1.0, 5), (1.0, 7)], schema)
    single = spark.createDataFrame([(1.0, 3)], schema)
    perfect = spark.createDataFrame([(1.0, 3), (2.0, 5), (NAN, 100), (None, 1), (3.0, 7)], schema)
    assert stats.correlation(const).first()[0] is None
    assert stats.correlation(single).first()[0] is None
    assert stats.correlation(perfect).first()[0] == pytest.approx(1.0)
    assert -1.0 <= stats.correlation(perfect).first()[0] <= 1.0


def test_binned_average_bins_and_skips_nan(spark):
    df = spark.createDataFrame([(9.0, 5), (9.99, None), (10.0, 6), (None, 4), (NAN, 9), (0.0, 3)], "alcohol double, quality int")
    got = [(r.alcohol_bin, r.avg_quality, r.count_wines) for r in stats.binned_average(df).collect()]
    assert got == [(None, 4.0, 1), (0, 3.0, 1), (9, 5.0, 2), (10, 6.0, 1)]


def test_column_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, 3), (NAN, None), (None, 5), (0.0, 4)], "x double, quality int")
    got = {r.column_name: r for r in stats.column_profile(df, ["x", "quality"]).collect()}
    assert (got["x"].present, got["x"].missing, got["x"].mean, got["x"].min, got["x"].max) == (2, 2, 0.5, 0.0, 1.0)
    assert (got["quality"].present, got["quality"].missing, got["quality"].mean) == (3, 1, 4.0)


def test_count_by_orders_null_first(spark):
    df = spark.createDataFrame([(5,), (None,), (3,), (5,)], "quality int")
    assert [(r.quality, r.cnt) for r in rel.count_by(df, "quality").collect()] == [(None, 1), (3, 1), (5, 2)]


def test_top_k_latest_first_nulls_last_ties_by_key(spark):
    rows = [(1, i, "B", "US", 60.0, 1, t) for i, t in [(5, ts(3)), (2, ts(3)), (3, None), (4, ts(1)), (1, ts(2))]]
    df = spark.createDataFrame(rows, SALES)
    assert [r.item_id for r in rel.top_k(df, "ts", 4).collect()] == [2, 5, 1, 4]
    assert [r.item_id for r in rel.top_k(df, "ts", 10).collect()] == [2, 5, 1, 4, 3]


def test_adjust_rows_smallest_keys_and_null_quantity(spark):
    rows = [(1, 3, "B", "US", 60.0, 1, ts(1)), (1, 1, "B", "US", 60.0, None, ts(1)), (1, 2, "B", "US", 60.0, 4, ts(1))]
    got = [(r.item_id, r.quantity) for r in retail.adjust_rows(spark.createDataFrame(rows, SALES), n=2).orderBy("item_id").collect()]
    assert got == [(1, None), (2, 14)]
    assert retail.adjust_rows(spark.createDataFrame(rows[:1], SALES), n=2).count() == 1


def test_order_totals_all_null_quantity_and_nan(spark):
    rows = [(1, 1, "B", "US", 10.0, None, ts(1)), (1, 2, "B", "US", None, 2, ts(1)), (2, 3, "B", "US", NAN, 1, ts(1))]
    got = {r.order_id: r for r in retail.order_totals(spark.createDataFrame(rows, SALES)).collect()}
    assert (got[1].lines, got[1].units, got[1].revenue) == (2, 2, None)
    assert math.isnan(got[2].revenue)


KV = "k long, v string"


@pytest.mark.parametrize("bound", [1000, 0])
def test_upsert_semantics(spark, bound):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], KV)
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "d"), (3, "c")], KV)
    got = sorted(upsert(target, source, key="k", broadcast_max_rows=bound).collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in got] == [(1, "a"), (2, None), (2, None), (3, "c"), (None, "d")]


@pytest.mark.parametrize("bound", [1000, 0])
def test_upsert_twice_is_idempotent_for_keyed_rows(spark, bound):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    source = spark.createDataFrame([(2, "x"), (3, "c")], KV)
    once = upsert(target, source, key="k", broadcast_max_rows=bound)
    twice = upsert(once, source, key="k", broadcast_max_rows=bound)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, "a"), (2, "x"), (3, "c")]


def test_upsert_rejects_two_rows_for_one_key(spark):
    target = spark.createDataFrame([(1, "a")], KV)
    source = spark.createDataFrame([(1, "b"), (1, "c")], KV)
    with pytest.raises(ConflictingSourceRows):
        upsert(target, source, key="k")


def test_screen_strict_bounds_nan_and_order(spark):
    rows = [(1, 0.5, 0.1, 5), (2, 0.51, 0.39, 6), (3, NAN, 0.1, None), (4, 0.9, NAN, 7), (5, 0.9, 0.4, 7), (6, 0.6, 0.2, 8)]
    df = spark.createDataFrame(rows, "sample_id long, citric_acid double, volatile_acidity double, quality int")
    assert [r.sample_id for r in rel.screen(df).collect()] == [6, 2, 3]


def test_drop_incomplete_projects_and_drops_nan(spark):
    df = spark.createDataFrame([(1, 2.0, 3), (None, 2.0, 3), (1, NAN, 3), (1, 2.0, None)], "quantity int, price double, hour int")
    assert [tuple(r) for r in rel.drop_incomplete(df, ["quantity", "price", "hour"]).collect()] == [(1, 2.0, 3)]


def test_materialize_caches_and_counts(spark):
    df = spark.range(10)
    cached, n = rel.materialize(df)
    assert n == 10 and cached.is_cached
    cached.unpersist()


def test_sort_rows_null_placement(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "x int")
    assert [r.x for r in rel.sort_rows(df, "x").collect()] == [None, 1, 2]
    assert [r.x for r in rel.sort_rows(df, "x", descending=True).collect()] == [2, 1, None]


def test_inferred_csv(spark, scratch):
    with open(f"{scratch}/w.csv", "w") as fh:
        fh.write('"citric acid";"quality"\n0.56;6\n')
    df = csv_files.read_csv_inferred(spark, f"{scratch}/w.csv", sep=";")
    assert [(f.name, f.dataType.typeName()) for f in df.schema.fields] == [("citric_acid", "double"), ("quality", "integer")]
    assert tuple(df.first()) == (0.56, 6)


def test_query_view_and_sql_summary_agree(spark):
    rows = [(7, 1, "Books", "US", 60.0, 2, ts(1)), (7, 2, "Books", "US", 55.5, 1, ts(2)), (8, 3, "Games", "CA", 70.0, 1, ts(2))]
    df = retail.enrich_sales(spark.createDataFrame(rows, SALES))
    a = sorted(map(tuple, retail.revenue_summary(df).collect()))
    b = sorted(map(tuple, retail.revenue_summary_sql(df).collect()))
    assert a == b
    assert rel.query_view(df, "v_sales", "SELECT count(*) AS n FROM v_sales").first().n == 3


@pytest.mark.parametrize("bound", [1_000_000, 0])
def test_upsert_with_a_hot_key_of_many_copies(spark, bound):
    # One key's copies make up a third of the target.
    target = spark.range(3000).selectExpr("CASE WHEN id < 1000 THEN 7 ELSE id END AS k", "'t' AS v")
    source = spark.createDataFrame([(7, "new"), (5000, "ins")], KV)
    out = upsert(target, source, key="k", broadcast_max_rows=bound)
    counts = {(r.k, r.v): r["count"] for r in out.groupBy("k", "v").count().collect()}
    assert counts[(7, "new")] == 1000 and counts[(5000, "ins")] == 1 and (7, "t") not in counts
    assert out.count() == 3001


@pytest.mark.parametrize("bound", [1000, 0])
def test_upsert_with_known_new_rows_equals_lookup(spark, bound):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "z")], KV)
    source = spark.createDataFrame([(2, "x"), (3, "c"), (None, "d")], KV)
    new_rows = source.where("k IS NULL OR k = 3")
    known = upsert(target, source, key="k", broadcast_max_rows=bound, source_rows=3, new_rows=new_rows)
    looked_up = upsert(target, source, key="k", broadcast_max_rows=bound)
    assert sorted(map(repr, known.collect())) == sorted(map(repr, looked_up.collect()))


def test_project_preview_and_read_as_of(spark, scratch):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0)], "k long, v string, x double")
    assert rel.project(df, keep=["k", "x"]).columns == ["k", "x"]
    assert rel.project(df, drop=["v"]).columns == ["k", "x"]
    assert rel.preview(df, 1).count() == 1
    snapshots.write_snapshot(df, f"{scratch}/t")
    snapshots.write_snapshot(df.limit(1), f"{scratch}/t")
    assert snapshots.read_as_of(spark, f"{scratch}/t").count() == 2
    assert snapshots.read_as_of(spark, f"{scratch}/t", 1).count() == 1


def test_elastic_net_helper_and_metric_aliases(spark):
    rows = [(float(i), float(2 * i + 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, y double")
    model = reg.fit_elastic_net(df, ["x"], "y", reg=0.0, l1_ratio=0.0)
    preds = reg.predict(model, df)
    assert reg.evaluate_rmse(preds, "y") == pytest.approx(0.0, abs=1e-9)
    assert reg.evaluate_r2(preds, "y") == pytest.approx(1.0)


def test_utc_date_of_an_end_marker(spark):
    row = spark.range(1).select(utc_date(F.expr("timestamp_micros(253402300799999999)")).alias("d")).first()
    assert row.d == dt.date(9999, 12, 31)


def test_is_small_checks_rows_and_bytes(spark):
    df = spark.range(100).select(F.lit("x" * 1000).alias("text"))
    assert rel.is_small(df) and not rel.is_small(df, max_rows=99) and not rel.is_small(df, max_bytes=99_000)


def test_drift_equals_a_plain_computation(spark):
    import numpy as np

    from kestrel.plans.wine_stats import drift

    rng = np.random.default_rng(7)
    left = [float(v) for v in rng.normal(0, 1, 700).round(2)] + [None, float("nan")]
    right = [float(v) for v in rng.normal(0.4, 1, 300).round(2)]
    schema = "a double, b int"
    one = spark.createDataFrame([(v, 1) for v in left], schema)
    two = spark.createDataFrame([(v, None) for v in right], schema)
    got = {r.column_name: r for r in drift(one, two, ("a", "b")).collect()}
    x = np.array(left[:700])
    every = np.union1d(x, right)
    gaps = [abs((x <= v).mean() - (np.array(right) <= v).mean()) for v in every]
    assert abs(got["a"].ks_distance - max(gaps)) < 1e-12
    assert (got["a"].sample_values, got["a"].landed_values) == (700, 300)
    assert (got["b"].landed_values, got["b"].landed_mean, got["b"].ks_distance) == (0, None, None)
    twice = {r.column_name: r for r in drift(one, two.union(two), ("a", "b")).collect()}
    assert abs(twice["a"].ks_distance - got["a"].ks_distance) < 1e-12


def test_row_changes_compares_bags(spark):
    from kestrel.plans.silver import row_changes

    nan = float("nan")
    before = spark.createDataFrame([(1, nan), (1, nan), (2, None), (3, 1.0)], "k int, v double")
    after = spark.createDataFrame([(1, nan), (2, None), (3, 2.0), (3, 2.0)], "k int, v double")
    got = {(r.change, r.copies, r.k, str(r.v)) for r in row_changes(before, after).collect()}
    assert got == {("removed", 1, 1, "nan"), ("removed", 1, 3, "1.0"), ("added", 2, 3, "2.0")}
    assert row_changes(before, before).isEmpty()
