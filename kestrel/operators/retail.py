"""Retail sale-line operators: the premium filter, enrichment and revenue summaries.

Sale lines carry ``order_id, item_id, category, country, price, quantity, ts``.
Money is a double, as landed.  Text keys are compared exactly as written:
case, spaces and Unicode form matter and null is its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.time import utc_date, utc_hour

SALE_COLUMNS = ("order_id", "item_id", "category", "country", "price", "quantity", "ts")
ENRICHED_COLUMNS = SALE_COLUMNS + ("revenue", "hour")


def filter_sales(df: DataFrame, min_price: float = 50.0, countries: Sequence[str] = ("CA", "US")) -> DataFrame:
    """Keep lines priced strictly above ``min_price`` in one of ``countries``.

    Null price or country fails; NaN is above every number and passes, as in
    Spark's ordering.  Both predicates reach the Parquet scan as pushed filters.
    """
    return df.where((F.col("price") > F.lit(float(min_price))) & F.col("country").isin(list(countries)))


def enrich_sales(df: DataFrame) -> DataFrame:
    """Add ``revenue`` = price * quantity and ``hour`` = UTC hour of ``ts``."""
    return df.withColumns(
        {
            "revenue": F.col("price") * F.col("quantity"),
            "hour": utc_hour("ts"),
        }
    )


def premium_enriched(line_items: DataFrame) -> DataFrame:
    """The enriched premium North American lines in their canonical column order."""
    return enrich_sales(filter_sales(line_items.select(*SALE_COLUMNS))).select(*ENRICHED_COLUMNS)


def line_revenue() -> Column:
    return F.col("price") * F.col("quantity")


def revenue_summary(
    df: DataFrame,
    by: Sequence[str] = ("country", "category"),
    revenue: Column | None = None,
    order_col: str = "order_id",
) -> DataFrame:
    """Per group: exact distinct non-null ``orders``, summed ``units`` and
    ``revenue`` summed, then rounded half away from zero to 2 places.

    Planned as two aggregations instead of Spark's distinct-count expansion:
    the first groups by (group, order) and is partially aggregated on the map
    side, so an order holding a large share of all lines collapses to one row
    per task before any shuffle; the second counts orders per group.
    """
    rev = line_revenue() if revenue is None else revenue
    keys = [F.col(c) for c in by]
    per_order = df.groupBy(*keys, F.col(order_col)).agg(
        F.sum("quantity").alias("_units"), F.sum(rev).alias("_revenue")
    )
    return per_order.groupBy(*by).agg(
        F.count(order_col).alias("orders"),
        F.sum("_units").alias("units"),
        F.round(F.sum("_revenue"), 2).alias("revenue"),
    )


def revenue_summary_sql(enriched: DataFrame, view_name: str = "sales_enriched") -> DataFrame:
    """The same summary written in SQL over a session view, recomputing
    price * quantity; it must equal ``revenue_summary`` by country and category."""
    spark = enriched.sparkSession
    enriched.createOrReplaceTempView(view_name)
    return spark.sql(
        f"""
        SELECT country, category,
               COUNT(DISTINCT order_id) AS orders,
               SUM(quantity) AS units,
               ROUND(SUM(price * quantity), 2) AS revenue
        FROM `{view_name.replace('`', '``')}`
        GROUP BY country, category
        ORDER BY revenue DESC
        """
    )


def approx_revenue_summary(
    df: DataFrame, by: Sequence[str] = ("country", "category"), rsd: float = 0.02
) -> DataFrame:
    """``revenue_summary`` with a HyperLogLog++ order count, for inputs where the
    exact distinct count's per-order shuffle is too costly.  Sums stay exact."""
    return df.groupBy(*by).agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
        F.sum("quantity").alias("units"),
        F.round(F.sum(line_revenue()), 2).alias("revenue"),
    )


def rank_within(
    df: DataFrame, by: str = "country", order: str = "revenue", out: str = "rev_rank_in_country"
) -> DataFrame:
    """Dense rank by ``order`` descending within ``by``: ties share a rank and
    leave no gap; NaN ranks first and null last.  Meant for summaries, whose
    partitions hold one row per group, not for raw lines."""
    w = Window.partitionBy(by).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn(out, F.dense_rank().over(w))


def order_totals(df: DataFrame) -> DataFrame:
    """Lines, units and revenue per order; partial aggregation keeps a huge
    standing order from landing on one reducer as raw rows."""
    return df.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.round(F.sum(line_revenue()), 2).alias("revenue"),
    )


def adjust_rows(df: DataFrame, n: int = 2, col: str = "quantity", delta: int = 10, key: str = "item_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key`` with ``col`` shifted by ``delta``:
    a small correction batch.  Other columns keep their values."""
    first = df.orderBy(F.col(key).asc_nulls_last()).limit(n)
    return first.withColumn(col, (F.col(col) + F.lit(delta)).cast(df.schema[col].dataType))


def daily_trend(daily: DataFrame, days: int = 7) -> DataFrame:
    """Change from the day before and moving average of each country's revenue.

    ``daily`` has one row per ``ds`` and ``country``.  A day without a row counts
    as revenue 0, except those before the country's first day: the change is
    null on that day, and the average leaves them out.
    """
    own = Window.partitionBy("country")
    by_day = own.orderBy("_day")
    age = F.col("_day") - F.min("_day").over(own)
    before = F.coalesce(F.sum("revenue").over(by_day.rangeBetween(-1, -1)), F.lit(0.0))
    return daily.withColumn("_day", F.unix_date("ds")).select(
        "ds",
        "country",
        "revenue",
        F.when(age > 0, F.round(F.col("revenue") - before, 2)).alias("revenue_change"),
        (F.sum("revenue").over(by_day.rangeBetween(1 - days, 0)) / F.least(age + 1, F.lit(days))).alias(
            f"revenue_avg_{days}d"
        ),
    )


def category_affinity(lines: DataFrame) -> DataFrame:
    """Per pair of categories that an order holds together: the orders holding
    each and both, and ``lift``, how many times more often than by chance.

    Orders with the same set of categories are counted together first, so pairs
    are formed once per different set and not once per order.
    """
    baskets = (
        lines.groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("basket"))
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    held = baskets.select(F.explode("basket").alias("category"), "orders").groupBy("category").agg(F.sum("orders").alias("n"))
    both = (
        baskets.select("orders", "basket", F.posexplode("basket").alias("place", "category_a"))
        .select("orders", "category_a", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("orders").alias("orders_both"))
    )
    all_orders = baskets.select(F.sum("orders").cast("double")).scalar()
    return (
        both.join(held.select(F.col("category").alias("category_a"), F.col("n").alias("orders_a")), "category_a")
        .join(held.select(F.col("category").alias("category_b"), F.col("n").alias("orders_b")), "category_b")
        .select(
            "category_a",
            "category_b",
            "orders_a",
            "orders_b",
            "orders_both",
            (F.col("orders_both") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )
