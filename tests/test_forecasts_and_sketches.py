"""Forecasts, order sketches, quantiles, classification and the live revenue stream."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.time import utc_date
from kestrel.operators import forecast, order_sketches, snapshots, stats
from kestrel.plans import models, retail, sales_table
from kestrel.runtime import shared_work_dir
from tests.conftest import data_dir


def test_forecast_is_close_to_the_better_simple_one(spark):
    base = data_dir("sf0.1")
    found = retail.demand_forecast_job(spark, base).collect()
    known = [r[0] for r in spark.read.parquet(f"{base}/category_depts.parquet").select("category").collect()]
    lines = spark.read.parquet(f"{base}/line_items.parquet").distinct().where(F.col("category").isin(known))
    lines = lines.where("ts is not null and quantity is not null").groupBy("category", utc_date("ts").alias("ds"))
    units = {(r[0], r[1]): r[2] for r in lines.agg(F.sum("quantity")).collect()}
    first, last = min(d for _, d in units), max(d for _, d in units)
    begin = last - dt.timedelta(6)
    week = [begin + dt.timedelta(k) for k in range(7)]
    sold = {c for c, d in units if d < begin}
    assert sorted((r["category"], r["ds"]) for r in found) == sorted((c, d) for c in sold for d in week)
    mean = {c: sum(n for (k, d), n in units.items() if k == c and d < begin) / (begin - first).days for c in sold}
    missed = defaultdict(float)
    for r in found:
        key = r["category"], r["ds"]
        assert r["last_week_units"] == units.get((key[0], key[1] - dt.timedelta(7)), 0)
        for name, value in (("ours", r["forecast_units"]), ("last", r["last_week_units"]), ("mean", mean[key[0]])):
            missed[name] += abs(value - units.get(key, 0))
    assert missed["ours"] <= 1.2 * min(missed["last"], missed["mean"])


def test_forecast_knows_nothing_of_the_week_itself(spark):
    days = [("a", dt.date(2025, 1, 1) + dt.timedelta(k), k % 7) for k in range(30)]
    demand = spark.createDataFrame([*days, ("new", dt.date(2025, 1, 29), 5)], "category string, ds date, units long")
    first = dt.date(2025, 1, 22)
    rows = lambda df: sorted(map(tuple, forecast.next_week(df, first).collect()))
    assert rows(demand) == rows(demand.where(F.col("ds") < first)) and len(rows(demand)) == 7
    # The demand repeats every week, so the forecast is right.
    assert [r[3] for r in rows(demand)] == [k % 7 for k in range(21, 28)]
    assert forecast.next_week(demand.limit(0)).count() == 0


def test_rolling_orders_near_exact_and_same_in_several_runs(spark):
    base, path = data_dir("sf0.01"), shared_work_dir(spark, "orders")
    lines = spark.read.parquet(f"{base}/line_items.parquet")
    once = {(r[0], r[1]): r[2] for r in retail.rolling_order_counts_job(spark, base).collect()}
    for k in (2, 0, 1, 1):
        order_sketches.add_lines(spark, lines.where(F.col("item_id") % 3 == k), path)
    parts = order_sketches.rolling_orders(snapshots.read_current(spark, path))
    assert {(r[0], r[1]): r[2] for r in parts.collect()} == pytest.approx(once, rel=0.05)  # sketches merge in any order
    orders = defaultdict(set)
    dated = lines.where("ts is not null").select(utc_date("ts").alias("ds"), "country", "order_id").distinct().collect()
    last = max(r["ds"] for r in dated)
    for r in dated:
        for k in range(7):
            if r["ds"] + dt.timedelta(k) <= last:
                orders[r["ds"] + dt.timedelta(k), r["country"]].add(r["order_id"])
    assert once.keys() == orders.keys()
    errors = [abs(once[k] - len(v)) / len(v) for k, v in orders.items()]
    assert max(errors) <= 0.2 and np.mean(np.array(errors) <= 0.1) >= 0.95
    assert all(once[k] == 1 for k, v in orders.items() if len(v) == 1)


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_exact_quantiles(spark, accuracy):
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 10, 997):
        a, b = rng.normal(size=n), rng.integers(0, 4, n).astype(float)
        rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, float("nan"))]
        df = spark.createDataFrame(rows, "a double, b double").withColumn("c", F.lit(None).cast("double"))
        found = stats.exact_quantiles(df, ["a", "b", "c"], (0.0, 0.25, 0.75, 1.0), accuracy)
        assert "c" not in found
        assert found["a"] == pytest.approx(np.quantile(a, [0, 0.25, 0.75, 1]).tolist())
        assert found["b"] == pytest.approx(np.quantile(b, [0, 0.25, 0.75, 1]).tolist())


def chance(scores, good):
    """How often a good sample scores above another one; ties count half."""
    high, low = np.sort(scores[good]), np.sort(scores[~good])
    return (np.searchsorted(low, high, "left") + np.searchsorted(low, high, "right")).mean() / 2 / len(low)


def test_good_wines_are_told_apart(spark):
    base = data_dir("sf0.1")
    found = models.good_wine_classifier_job(spark, base)
    rows = {r["sample_id"]: r for r in found.collect()}
    complete = models.wine_model_rows(spark, base).dropDuplicates(["sample_id"])
    assert abs(len(rows) / complete.count() - 0.2) <= 0.01
    weights = {r["term"]: r["value"] for r in models.wine_ridge_fit(spark, base).collect()}
    linear = {r["sample_id"]: sum(weights[c] * r[c] for c in models.WINE_FEATURES) for r in complete.collect()}
    good = np.array([r["quality"] >= 7 for r in rows.values()])
    probability = np.array([r["probability"] for r in rows.values()])
    assert chance(probability, good) >= chance(np.array([linear[k] for k in rows]), good) - 0.02
    assert abs(probability.mean() - good.mean()) <= 0.02
    assert {r[0] for r in models.good_wine_classifier_job(spark, data_dir("sf0.001"), good=99).select("probability").collect()} == {0.0}


def test_live_revenue_survives_repeats_and_restarts(spark, scratch):
    base = data_dir("sf0.001")
    text = spark.read.parquet(f"{base}/landed_text.parquet").where("file_path like 'raw/sales_csv/%'").cache()
    at_once = sorted(map(repr, sales_table.live_revenue_stream_job(spark, base).collect()))
    landing, path = f"{scratch}/landing", shared_work_dir(spark, "live")
    for k in (2, 0, 2, 1):  # out of order, and one part twice
        text.where(F.col("line_no") % 3 == k).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(text.schema).parquet(landing)
        sales_table.follow_landed_sales(stream, path).awaitTermination()
    assert sorted(map(repr, snapshots.read_current(spark, f"{path}/hourly").collect())) == at_once
    text.unpersist()
