"""Raw-zone jobs: landing sale lines as partitioned CSV, reading them back,
and parsing landed text lines with a quarantine for bad ones.

Jobs that write take a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``), so every executor can reach it and no run
overwrites another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import retail
from kestrel.runtime import read_table, shared_work_dir
from kestrel.sources import csv_files
from kestrel.sources import landed_text as lt


def land_sales(spark: SparkSession, base_dir: str) -> str:
    """Land every line_items row as headered CSV partitioned by UTC date in a
    fresh folder; returns the folder."""
    path = shared_work_dir(spark, "sales_csv")
    li = read_table(spark, base_dir, "line_items").select(*retail.SALE_COLUMNS)
    csv_files.write_csv_partitioned(li, path, ts="ts", partition_col="ds")
    return path


def land_and_reload_sales_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land line_items as date-partitioned CSV, then read it back with the
    declared seven-column schema plus ``ds`` from the folder names."""
    path = land_sales(spark, base_dir)
    return csv_files.read_csv_typed(spark, path)


def country_revenue_for_day(sales: DataFrame, day: dt.date) -> DataFrame:
    """Revenue per country for one ``ds``; the date filter prunes partitions."""
    one_day = sales.where(F.col("ds") == F.lit(day))
    return retail.revenue_summary(retail.filter_sales(one_day), by=("country",)).select(
        "country", "orders", "units", "revenue"
    )


def single_day_country_revenue(
    spark: SparkSession, base_dir: str, day: str = "2025-06-15", landed_path: str | None = None
) -> DataFrame:
    """Revenue per country for one sale date, reading only that date's folder
    of the sales CSV at ``landed_path``; without a path the lines are landed first."""
    path = landed_path or land_sales(spark, base_dir)
    return country_revenue_for_day(csv_files.read_csv_typed(spark, path), dt.date.fromisoformat(day))


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_text")


def ingest_sales_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed sales lines as typed rows with their file, line number and ``ds``."""
    parsed = lt.parse_sales_lines(_landed(spark, base_dir))
    return lt.valid_rows(parsed, lt.SALES_OUTPUT)


def sales_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid landed sales lines with file, line number, text and reason."""
    return lt.quarantined_rows(lt.parse_sales_lines(_landed(spark, base_dir)))


def landing_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed sales file: data, valid and quarantined lines and header check."""
    return lt.sales_landing_report(_landed(spark, base_dir))


def ingest_wine_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed wine measurement lines as typed rows."""
    parsed = lt.parse_wine_lines(_landed(spark, base_dir))
    return lt.valid_rows(parsed, lt.WINE_OUTPUT)


def wine_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid landed wine lines with file, line number, text and reason."""
    return lt.quarantined_rows(lt.parse_wine_lines(_landed(spark, base_dir)))


def landed_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw landed text to the ranked country and category report: valid
    sales lines only, premium North American filter, summary and rank."""
    sales = ingest_sales_csv(spark, base_dir).select(*retail.SALE_COLUMNS)
    summary = retail.revenue_summary(retail.filter_sales(sales), by=("country", "category"))
    ranked = retail.rank_within(summary, by="country", order="revenue", out="rev_rank_in_country")
    return ranked.orderBy(F.col("revenue").desc_nulls_last())


def landed_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type of every column in each landed file, and the lines that spoil it."""
    return lt.schema_report(_landed(spark, base_dir))
