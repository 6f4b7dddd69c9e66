"""Jobs that keep lasting sales tables up to date, run after run.

The sales table holds every landed line once, and late corrections applied to it by
batch (see ``kestrel.operators.corrections``): a correction replaces the line with its
item_id or adds a line.  Different rows for one item in one batch contradict each other
and are quarantined.  The landed table is loaded from text files as they arrive.

Every job takes the folder of its table and does only what is new since the last run.
Without a folder it starts a table of its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.time import MICROS_PER_HOUR, utc_date
from kestrel.operators import corrections, retail, snapshots
from kestrel.operators.relational import is_small, lookup_left
from kestrel.runtime import read_table, shared_work_dir
from kestrel.sources import catalog, files
from kestrel.sources import landed_text as lt
from kestrel.streaming import ticks

KEY = "item_id"
GOLD_KEYS = ("ds", "country", "dept")
HOURLY_KEYS = ("hour_start", "country")
_BUILT_FROM = "_built_from"
_SOURCE_MARK = re.compile(r"^version=(\d+)\.source=(\d+)$")

LOADED_COLUMNS = (KEY, "order_id", "category", "country", "price", "quantity", "ts", "file_path", "line_no")
LOADED_FILES, QUARANTINE = "loaded_files", "quarantine"


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if is_small(df) else df


def update_sales_table(spark: SparkSession, line_items: DataFrame, changes: DataFrame, path: str, **options) -> None:
    """Create the sales table at ``path`` from ``line_items`` if absent, then apply
    the batches of ``changes`` that it lacks."""
    if not snapshots.committed_versions(spark, path):
        snapshots.write_snapshot(line_items.select(*retail.SALE_COLUMNS).distinct(), path)
    corrections.apply_correction_batches(spark, path, changes, lambda rows: rows, key=KEY, quarantine=True, **options)


def _kept_sales(spark: SparkSession, base_dir: str, path: str | None) -> str:
    path = path or shared_work_dir(spark, "sales_table")
    update_sales_table(spark, read_table(spark, base_dir, "line_items"), read_table(spark, base_dir, "item_corrections"), path)
    return path


def correction_withdrawal_job(
    spark: SparkSession, base_dir: str, batch_id: int = 6, table_path: str | None = None
) -> DataFrame:
    """The sales table after all corrections but those of the faulty ``batch_id``."""
    path = _kept_sales(spark, base_dir, table_path)
    corrections.withdraw_batch(spark, path, batch_id)
    return snapshots.read_current(spark, path)


# ---------------------------------------------------------------- history


def line_history(spark: SparkSession, path: str, key: str = KEY) -> DataFrame:
    """One row for each line and period in which its values stayed the same.

    ``from_batch`` brought the values (0: the line as landed) and ``to_batch`` replaced
    them (null: they still hold).  Only lines that a batch touched are compared, each
    with its own changes, at most one a batch.
    """
    full, since, _ = snapshots.current_parts(spark, path)
    lines = spark.read.parquet(snapshots.version_path(path, full))
    columns = lines.columns
    landed = lines.select(F.lit(0).alias("from_batch"), *columns)
    if not since:
        return landed.select("from_batch", F.lit(None).cast("int").alias("to_batch"), *columns)
    batches = [(version, batch) for batch, version in corrections.applied_batches(spark, path).items()]
    named = spark.createDataFrame(batches, "version int, from_batch int")
    changed = snapshots.read_changes(spark, path, since).join(F.broadcast(named), "version").select("from_batch", *columns)
    touched = _small(changed.select(key).where(F.col(key).isNotNull()).distinct())
    values = F.struct(*columns)
    in_order = Window.partitionBy(key).orderBy("from_batch")
    periods = (
        landed.join(touched, key, "left_semi")
        .unionByName(changed.where(F.col(key).isNotNull()))
        .withColumn("_before", F.lag(values).over(in_order))
        .where(~values.eqNullSafe(F.col("_before")))
        .withColumn("to_batch", F.lead("from_batch").over(in_order))
    )
    still = landed.join(touched, key, "left_anti").unionByName(changed.where(F.col(key).isNull()))
    still = still.withColumn("to_batch", F.lit(None).cast("int"))
    order = ["from_batch", "to_batch", *columns]
    return periods.select(*order).union(still.select(*order))


def sales_line_history_job(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Every sales line's values over time, as the correction batches changed them."""
    return line_history(spark, _kept_sales(spark, base_dir, table_path))


# ---------------------------------------------------------------- gold


def _premium_lines(sales: DataFrame, depts: DataFrame) -> DataFrame:
    """Premium North American lines with the keys of the gold table."""
    dated = retail.filter_sales(sales).withColumn("ds", utc_date("ts"))
    return lookup_left(dated, depts.select("category", "dept"), on="category")


def _sources(spark: SparkSession, summary: str) -> dict[int, int]:
    """The version of the sales table that each version of a summary was built from."""
    found = (_SOURCE_MARK.match(e.name) for e in files.list_entries(spark, f"{summary}/{_BUILT_FROM}"))
    return {int(m[1]): int(m[2]) for m in found if m}


def _same_group(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in keys:
        same = same & a[c].eqNullSafe(b[f"_{c}"])
    return same


def refresh_revenue(
    spark: SparkSession,
    sales_path: str,
    summary_path: str,
    grouped: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> int:
    """Bring a stored revenue summary up to the newest version of the sales table;
    returns the summary's newest version.

    ``grouped`` picks the lines that count and adds the columns ``keys``.  Only groups
    that a changed line belongs or belonged to are computed again.
    """
    newest = snapshots.committed_versions(spark, sales_path)[-1]
    built = snapshots.committed_versions(spark, summary_path)
    source = _sources(spark, summary_path)[built[-1]] if built else None
    if source == newest:
        return built[-1]
    lines = grouped(snapshots.read_current(spark, sales_path).select(*retail.SALE_COLUMNS))
    columns = [*keys, "orders", "units", "revenue"]
    if source is None:
        summary = retail.revenue_summary(lines, by=keys).select(*columns)
    else:
        changed = snapshots.changes_between(spark, sales_path, source, newest)
        touched = _small(changed.select(KEY).where(F.col(KEY).isNotNull()).distinct())
        moved = changed.where(F.col(KEY).isNull()).select(*retail.SALE_COLUMNS)
        for version in (source, newest):
            table = snapshots.read_version(spark, sales_path, version)
            moved = moved.union(table.join(touched, KEY, "left_semi").select(*retail.SALE_COLUMNS))
        groups = _small(grouped(moved).select(*(F.col(c).alias(f"_{c}") for c in keys)).distinct())
        again = retail.revenue_summary(lines.join(groups, _same_group(lines, groups, keys), "left_semi"), by=keys)
        old = snapshots.read_current(spark, summary_path)
        others = old.join(groups, _same_group(old, groups, keys), "left_anti")
        summary = others.select(*columns).union(again.select(*columns))
    version = snapshots.next_version(spark, summary_path)
    files.make_dir(spark, f"{summary_path}/{_BUILT_FROM}/version={version}.source={newest}")
    return snapshots.write_snapshot(summary, summary_path, version)


def refresh_gold(spark: SparkSession, sales_path: str, gold_path: str, depts: DataFrame) -> int:
    """Refresh the gold table: daily revenue per country and department."""
    return refresh_revenue(spark, sales_path, gold_path, lambda sales: _premium_lines(sales, depts), GOLD_KEYS)


def sales_gold_refresh_job(
    spark: SparkSession,
    base_dir: str,
    base_path: str | None = None,
    database: str = "gold",
    table: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Apply new corrections to the sales table under ``base_path`` and publish daily
    revenue per country and department as a registered table, which it returns."""
    path = (base_path or shared_work_dir(spark, "sales_gold")).rstrip("/")
    _kept_sales(spark, base_dir, f"{path}/silver")
    version = refresh_gold(spark, f"{path}/silver", f"{path}/gold", read_table(spark, base_dir, "category_depts"))
    name = catalog.publish_table(
        spark,
        snapshots.version_path(f"{path}/gold", version),
        table or "daily_revenue_" + re.sub(r"\W", "_", path.rsplit("/", 1)[-1]).lower(),
        database,
        catalog_name,
        database_location=f"{path}/_databases/gold",
        within=f"{path}/gold",
    )
    return catalog.scan_table(spark, name)


# ---------------------------------------------------------------- landed files


def load_landed_sales(spark: SparkSession, lines: DataFrame, path: str) -> int | None:
    """Load the sales files in ``lines`` that the table at ``path`` lacks.

    The table keeps each item's last valid line, by file path and then line number,
    in whatever order files arrive.  The names of loaded files and the invalid lines
    are stored with the version that the load makes and count only once it is
    committed, so a stop neither skips nor repeats a file.  Returns the version, or
    None if no file is new.  A file is loaded once; lines added to it later are not.
    """
    sales = lines.where(F.col("file_path").startswith(lt.SALES_PREFIX))
    loaded = snapshots.read_beside(spark, path, LOADED_FILES, "file_path string")
    new_files = sales.select("file_path").distinct().join(loaded.select("file_path"), "file_path", "left_anti")
    begun = bool(snapshots.committed_versions(spark, path))
    if begun and new_files.isEmpty():
        return None
    version = snapshots.next_version(spark, path)
    snapshots.write_beside(new_files, path, LOADED_FILES, version)
    new_files = spark.read.schema("file_path string").parquet(f"{path}/_{LOADED_FILES}/version={version}")
    merge_landed_lines(sales.join(_small(new_files), "file_path", "left_semi"), path, version)
    return version


def merge_landed_lines(lines: DataFrame, path: str, version: int) -> None:
    """Make ``version`` of the landed table from its newest one and some text lines.

    A line replaces what the table holds for its item only if it comes later by file
    path and line number, so lines that come again or out of order change nothing.
    """
    spark = lines.sparkSession
    parsed = lt.parse_sales_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        snapshots.write_beside(lt.quarantined_rows(parsed), path, QUARANTINE, version)
        place, whole = F.struct("file_path", "line_no"), F.struct(*LOADED_COLUMNS)
        last = parsed.where("reason is null").groupBy(KEY).agg(F.max_by(whole, place).alias("_last")).select("_last.*")
        if not snapshots.committed_versions(spark, path):
            snapshots.write_snapshot(last, path, version)
            return
        table = snapshots.read_current_flagged(spark, path)
        held = table.select(KEY, place.alias("_held"), snapshots.NEW).join(_small(last.select(KEY)), KEY, "left_semi")
        newer = last.join(held, KEY, "left").where(F.col("_held").isNull() | (place > F.col("_held")))
        changes = newer.select(*LOADED_COLUMNS, F.coalesce(snapshots.NEW, F.lit(True)).alias(snapshots.NEW))
        snapshots.write_changes(changes, path, version, KEY)
        snapshots.fold(spark, path)
    finally:
        parsed.unpersist()


def landed_sales_load_job(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The latest landed row of every item, after loading the files that are new."""
    path = (table_path or shared_work_dir(spark, "landed_sales")).rstrip("/")
    load_landed_sales(spark, read_table(spark, base_dir, "landed_text"), path)
    return snapshots.read_current(spark, path)


def landed_sales_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The invalid lines of all files loaded into the table at ``table_path``, once each."""
    kinds = "file_path string, line_no bigint, text string, reason string"
    return snapshots.read_beside(spark, table_path, QUARANTINE, kinds).drop("version").distinct()


# ---------------------------------------------------------------- live revenue


def _hourly(sales: DataFrame) -> DataFrame:
    micros = F.unix_micros("ts")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
    return sales.where("ts is not null").withColumn("hour_start", hour)


def follow_landed_sales(stream: DataFrame, path: str) -> StreamingQuery:
    """Keep hourly revenue per country under ``path`` up to date with a stream of
    landed text lines, until all lines that are there have been read.

    Each trigger merges its lines into the landed table and computes only the hours
    and countries again that they touch.  Both tables and the stream's progress lie
    under ``path``; a trigger that is repeated after a stop changes nothing.
    """
    spark, lines, hourly = stream.sparkSession, f"{path}/lines", f"{path}/hourly"

    def publish(batch: DataFrame, _: int) -> None:
        merge_landed_lines(batch, lines, snapshots.next_version(spark, lines))
        refresh_revenue(spark, lines, hourly, _hourly, HOURLY_KEYS)

    writer = stream.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(publish)
    return writer.trigger(availableNow=True).start()


def live_revenue_stream_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Hourly revenue per country, after the stream has read every landed file."""
    path = (path or shared_work_dir(spark, "live_revenue")).rstrip("/")
    landed = read_table(spark, base_dir, "landed_text")
    _, n_files = ticks.land_for_replay(landed, f"{path}/landing/all", "file_path")
    stream = ticks.replay_stream(spark, f"{path}/landing", landed.schema, math.ceil(n_files / 2))
    follow_landed_sales(stream, path).awaitTermination()
    return snapshots.read_current(spark, f"{path}/hourly")
