"""Scalar expression families over sale lines: arithmetic, casts, rounding,
literal-list lookups and UTC calendar parts.  All are native Catalyst
expressions; values that would make an ANSI-mode cast or division fail (NaN
prices, zero quantities) give null instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.time import utc_date, utc_hour
from kestrel.runtime import read_table

# The category and country cycles of generated sale lines, in position order.
CATEGORY_CYCLE = ["Books", "Games", "Electronics", "Grocery", "Clothing"]
COUNTRY_CYCLE = ["CA", "US", "UK", "DE", "FR", "JP", "CN"]


def _finite(c):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def scalar_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: order id mod 10 (the dividend's sign kept), quantity plus
    ten, revenue, price per unit of quantity (null for zero quantity), price
    truncated toward zero, rounded revenue and the price rounded down."""
    li = read_table(spark, base_dir, "line_items")
    price = F.col("price")
    return li.select(
        "item_id",
        (F.col("order_id") % F.lit(10)).alias("order_mod_10"),
        (F.col("quantity") + F.lit(10)).alias("quantity_plus_10"),
        (price * F.col("quantity")).alias("revenue"),
        F.try_divide(price, F.col("quantity")).alias("price_per_quantity"),
        F.when(_finite("price"), price.cast("int")).alias("price_int"),
        F.round(price * F.col("quantity"), 2).alias("revenue_rounded"),
        F.when(_finite("price"), F.floor(price)).alias("price_floor"),
    )


def scalar_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: the category and country at the line's position in the
    generator's literal cycles (one-based ``element_at``)."""
    li = read_table(spark, base_dir, "line_items")
    cats = F.array(*[F.lit(c) for c in CATEGORY_CYCLE])
    ctys = F.array(*[F.lit(c) for c in COUNTRY_CYCLE])
    return li.select(
        "item_id",
        F.element_at(cats, (F.pmod(F.col("item_id"), F.lit(len(CATEGORY_CYCLE))) + 1).cast("int")).alias("category_slot"),
        F.element_at(ctys, (F.pmod(F.col("item_id"), F.lit(len(COUNTRY_CYCLE))) + 1).cast("int")).alias("country_slot"),
    )


def scalar_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: UTC date and hour of the sale, and the sale time shifted back
    by a per-line number of hours (item id mod 72)."""
    li = read_table(spark, base_dir, "line_items")
    return li.select(
        "item_id",
        "ts",
        utc_date("ts").alias("ds"),
        utc_hour("ts").alias("hour"),
        (F.col("ts") - F.make_dt_interval(hours=(F.pmod(F.col("item_id"), F.lit(72))).cast("int"))).alias("ts_shifted"),
    )
