"""Distinct orders over any range of days, from one small sketch for each day.

A HyperLogLog sketch of the orders of a day and country takes a few kilobytes,
however many sale lines there are.  Sketches merge without counting an order twice, so
a range of days is answered from the stored sketches alone.  Adding lines that a
sketch holds already changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.time import utc_date
from kestrel.operators import snapshots

#: 2^12 registers: a standard error of about 1.6 %.
SKETCH_BITS = 12
COLUMNS = ("ds", "country", "orders")


def daily_sketches(lines: DataFrame) -> DataFrame:
    """A sketch of the orders of each UTC date and country; lines without time are left out."""
    dated = lines.where("ts is not null").select(utc_date("ts").alias("ds"), "country", "order_id")
    return dated.groupBy("ds", "country").agg(F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"))


def add_lines(spark: SparkSession, lines: DataFrame, path: str) -> int:
    """Add the orders of ``lines`` to the daily summary at ``path``."""
    summary = daily_sketches(lines)
    if snapshots.committed_versions(spark, path):
        both = snapshots.read_current(spark, path).select(*COLUMNS).union(summary)
        summary = both.groupBy("ds", "country").agg(F.hll_union_agg("orders").alias("orders"))
    return snapshots.write_snapshot(summary, path)


def rolling_orders(summary: DataFrame, days: int = 7) -> DataFrame:
    """Approximate distinct orders per country in the ``days`` days up to each date."""
    last = summary.agg(F.max("ds").alias("last"))
    reached = F.explode(F.sequence("ds", F.date_add("ds", days - 1)))
    ranges = summary.select(reached.alias("ds"), "country", "orders")
    merged = ranges.groupBy("ds", "country").agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"))
    return merged.where(F.col("ds") <= last.scalar())
