"""Retail sales reports over landed sale lines (``line_items``) and the
category dimension (``category_depts``).

Every function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.  "Premium North American" lines are those
priced above 50 in Canada or the United States, compared exactly as landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.price_band import price_band
from kestrel.functions.time import utc_date
from kestrel.operators import forecast, order_sketches, retail, snapshots
from kestrel.operators import relational as rel
from kestrel.runtime import read_table, shared_work_dir


def _line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "line_items")


def premium_na_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines priced above 50 in CA or US, all seven columns unchanged."""
    return retail.filter_sales(_line_items(spark, base_dir).select(*retail.SALE_COLUMNS))


def enriched_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium North American lines with line revenue and UTC hour added."""
    return retail.premium_enriched(_line_items(spark, base_dir))


def items_with_dept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched lines with their category's department; lines whose category
    has none keep a null ``dept``."""
    dim = read_table(spark, base_dir, "category_depts").select("category", "dept")
    return rel.lookup_left(enriched_items(spark, base_dir), dim, on="category")


def price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale line's price band: unknown, low, mid or high."""
    li = _line_items(spark, base_dir)
    return li.select("item_id", "price", price_band("price").alias("price_band"))


def price_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium North American lines per price band, in band order."""
    banded = enriched_items(spark, base_dir).select(price_band("price").alias("price_band"))
    return rel.count_by(banded, "price_band", "cnt")


def latest_items(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most recent enriched lines, latest first, ties by item_id."""
    return rel.top_k(enriched_items(spark, base_dir), by="ts", k=k, tiebreak=("item_id",))


def complete_model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, price and hour of enriched lines, rows with a null or NaN dropped."""
    return rel.drop_incomplete(enriched_items(spark, base_dir), ["quantity", "price", "hour"])


def correction_batch_from_top_items(spark: SparkSession, base_dir: str, n: int = 2, delta: int = 10) -> DataFrame:
    """The first ``n`` enriched lines by item_id with quantity raised by ``delta``;
    revenue is left as it was."""
    return retail.adjust_rows(enriched_items(spark, base_dir), n=n, col="quantity", delta=delta, key="item_id")


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and revenue per order over every landed line."""
    return retail.order_totals(_line_items(spark, base_dir))


def approx_country_category_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue summary with an approximate (HyperLogLog++) distinct order count."""
    return retail.approx_revenue_summary(premium_na_items(spark, base_dir), by=("country", "category"))


def country_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and revenue per country and category, highest revenue first."""
    summary = retail.revenue_summary(premium_na_items(spark, base_dir), by=("country", "category"))
    return summary.orderBy(F.col("revenue").desc_nulls_last())


def country_category_revenue_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary as ``country_category_revenue``, written in SQL."""
    return retail.revenue_summary_sql(enriched_items(spark, base_dir))


def country_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country and category summary ranked by revenue within each country."""
    summary = retail.revenue_summary(premium_na_items(spark, base_dir), by=("country", "category"))
    ranked = retail.rank_within(summary, by="country", order="revenue", out="rev_rank_in_country")
    return ranked.orderBy(F.col("revenue").desc_nulls_last())


def daily_country_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and revenue per UTC sale date and country."""
    dated = premium_na_items(spark, base_dir).withColumn("ds", utc_date("ts"))
    return retail.revenue_summary(dated, by=("ds", "country")).select("ds", "country", "orders", "units", "revenue")


def daily_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per UTC sale date and country with its change from the day before
    and its seven-day moving average."""
    dated = premium_na_items(spark, base_dir).where("ts is not null").withColumn("ds", utc_date("ts"))
    revenue = F.round(F.coalesce(F.sum(retail.line_revenue()), F.lit(0.0)), 2)
    return retail.daily_trend(dated.groupBy("ds", "country").agg(revenue.alias("revenue")))


def hourly_revenue_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and revenue per UTC hour of day, null hour first."""
    summary = retail.revenue_summary(enriched_items(spark, base_dir), by=("hour",))
    return summary.orderBy(F.col("hour").asc_nulls_first())


def dept_revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and revenue per country and department; the department
    lookup is a checked broadcast, so sale lines are not shuffled for it."""
    dim = read_table(spark, base_dir, "category_depts").select("category", "dept")
    with_dept = rel.lookup_left(premium_na_items(spark, base_dir), dim, on="category")
    summary = retail.revenue_summary(with_dept, by=("country", "dept"))
    return summary.orderBy(F.col("revenue").desc_nulls_last())


def order_basket_profile(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Basket sizes over all landed lines: the number of orders, approximate
    median, 90th and 99th percentile and the maximum of lines per order, and
    the largest order's share of all lines, to watch standing bulk orders.

    Lines are first counted per order (partially aggregated, so a huge order
    is one row per task before the shuffle); the percentiles are then a
    single approximate aggregation over one row per order.
    """
    per_order = retail.order_totals(_line_items(spark, base_dir)).select("order_id", "lines")
    pct = F.percentile_approx("lines", [0.5, 0.9, 0.99], accuracy)
    return per_order.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        pct.getItem(0).alias("p50_lines"),
        pct.getItem(1).alias("p90_lines"),
        pct.getItem(2).alias("p99_lines"),
        F.max("lines").alias("max_lines"),
        F.try_divide(F.max("lines"), F.sum("lines")).alias("largest_order_share"),
    )


def rolling_order_counts_job(spark: SparkSession, base_dir: str, path: str | None = None, days: int = 7) -> DataFrame:
    """Add the sale lines to the daily summary at ``path``, then read from it how many
    different orders each country had in the ``days`` days up to each date."""
    path = path or shared_work_dir(spark, "daily_orders")
    order_sketches.add_lines(spark, _line_items(spark, base_dir), path)
    return order_sketches.rolling_orders(snapshots.read_current(spark, path), days)


def demand_forecast_job(spark: SparkSession, base_dir: str, first_day: dt.date | None = None) -> DataFrame:
    """Units that each known category will sell per day in the week from ``first_day``
    on, by default the last week of the table."""
    known = read_table(spark, base_dir, "category_depts").select("category").distinct()
    side = F.broadcast(known) if rel.is_small(known) else known
    lines = _line_items(spark, base_dir).select(*retail.SALE_COLUMNS).distinct()
    dated = lines.where("ts is not null and quantity is not null").join(side, "category", "left_semi")
    demand = dated.groupBy("category", utc_date("ts").alias("ds")).agg(F.sum("quantity").alias("units"))
    return forecast.next_week(demand, first_day)


def category_affinity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which known categories are bought together, compared with chance."""
    known = read_table(spark, base_dir, "category_depts").select("category").distinct()
    side = F.broadcast(known) if rel.is_small(known) else known
    lines = _line_items(spark, base_dir).select("order_id", "category")
    return retail.category_affinity(lines.join(side, "category", "left_semi"))
