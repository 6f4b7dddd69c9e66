"""Silver sales table jobs: curated snapshots, upserts of correction batches,
version history and time travel, and catalog registration.

The silver table holds enriched premium North American sale lines as a
versioned Parquet snapshot table (see ``kestrel.operators.snapshots``).  Each
job writes into a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import corrections, retail, snapshots
from kestrel.operators import relational as rel
from kestrel.operators.upsert import upsert
from kestrel.runtime import read_table, shared_dir, shared_work_dir
from kestrel.sources import catalog


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.premium_enriched(read_table(spark, base_dir, "line_items"))


def prepare_corrections(batch: DataFrame) -> DataFrame:
    """Raw correction rows shaped like silver rows (same filter and
    enrichment), keeping their ``batch_id``."""
    return retail.enrich_sales(retail.filter_sales(batch)).select("batch_id", *retail.ENRICHED_COLUMNS)


def write_version(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the enriched rows as a new version of the snapshot table at
    ``table_path`` (by default a new one) and return that version's rows with
    their ``version`` number."""
    path = table_path or shared_work_dir(spark, "silver_sales")
    v = snapshots.write_snapshot(_enriched(spark, base_dir), path)
    return snapshots.read_version(spark, path, v).select(F.lit(v).cast("int").alias("version"), *retail.ENRICHED_COLUMNS)


def upsert_items(spark: SparkSession, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Merge one correction batch into the enriched rows by item_id; the merged
    rows are stored as version 1 of a fresh silver table and returned."""
    path = shared_work_dir(spark, "silver_sales")
    snapshots.write_snapshot(_enriched(spark, base_dir), path)
    raw = read_table(spark, base_dir, "item_corrections").where(F.col("batch_id") == F.lit(batch_id))
    source = prepare_corrections(raw).select(*retail.ENRICHED_COLUMNS)
    merged = upsert(snapshots.read_current(spark, path), source, key="item_id")
    v = snapshots.write_snapshot(merged, path)
    return snapshots.read_version(spark, path, v)


def run_correction_merge(spark: SparkSession, base_dir: str, table_path: str | None = None) -> str:
    """Create the silver table (version 0) if absent, then apply every
    correction batch not yet applied.  Returns the table folder."""
    path = table_path or shared_work_dir(spark, "silver_sales")
    if not snapshots.committed_versions(spark, path):
        snapshots.write_snapshot(_enriched(spark, base_dir), path)
    corrections.apply_correction_batches(
        spark, path, read_table(spark, base_dir, "item_corrections"), prepare_corrections, key="item_id"
    )
    return path


def correction_merge_job(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply all correction batches to the silver table at ``table_path``, one
    version each; the final version's rows.  Without a path the table is new."""
    return snapshots.read_current(spark, run_correction_merge(spark, base_dir, table_path))


def version_history(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Versions of the silver table after all corrections, newest first."""
    return snapshots.snapshot_history(spark, run_correction_merge(spark, base_dir, table_path))


def read_version_as_of(
    spark: SparkSession, base_dir: str, version: int | str = "earliest", table_path: str | None = None
) -> DataFrame:
    """The silver table as of an earlier version, by default the earliest."""
    return snapshots.read_version(spark, run_correction_merge(spark, base_dir, table_path), version)


def read_current_version(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The newest version of the silver table after all corrections."""
    return snapshots.read_current(spark, run_correction_merge(spark, base_dir, table_path))


def revenue_change(before: DataFrame, after: DataFrame, by=("country", "category")) -> DataFrame:
    """Units and revenue per group before and after, with the rounded change.

    Both sides are tagged and grouped in one aggregation, so no join is
    needed and a group present on one side only gets nulls on the other.
    """
    rev = retail.line_revenue()
    tagged = before.select(*by, "price", "quantity", F.lit(0).alias("_side")).unionByName(
        after.select(*by, "price", "quantity", F.lit(1).alias("_side"))
    )
    per_side = tagged.groupBy(*by).agg(
        F.count(F.when(F.col("_side") == 0, F.lit(1))).alias("_n_before"),
        F.count(F.when(F.col("_side") == 1, F.lit(1))).alias("_n_after"),
        F.sum(F.when(F.col("_side") == 0, F.col("quantity"))).alias("units_before"),
        F.sum(F.when(F.col("_side") == 0, rev)).alias("_rev_before"),
        F.sum(F.when(F.col("_side") == 1, F.col("quantity"))).alias("units_after"),
        F.sum(F.when(F.col("_side") == 1, rev)).alias("_rev_after"),
    )
    rb = F.when(F.col("_n_before") > 0, F.round("_rev_before", 2))
    ra = F.when(F.col("_n_after") > 0, F.round("_rev_after", 2))
    return per_side.select(
        *by,
        F.when(F.col("_n_before") > 0, F.col("units_before")).alias("units_before"),
        rb.alias("revenue_before"),
        F.when(F.col("_n_after") > 0, F.col("units_after")).alias("units_after"),
        ra.alias("revenue_after"),
        F.round(ra - rb, 2).alias("revenue_delta"),
    )


def revenue_change_after_corrections(
    spark: SparkSession, base_dir: str, table_path: str | None = None
) -> DataFrame:
    """Revenue per country and category in version 0 and in the newest version."""
    path = run_correction_merge(spark, base_dir, table_path)
    return revenue_change(snapshots.read_version(spark, path, "earliest"), snapshots.read_current(spark, path))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each different row that two tables of the same columns hold in different
    numbers: ``change`` ('removed' or 'added'), ``copies``, then the row.

    Nulls equal each other, and so do NaNs.
    """
    signed = before.withColumn("_copies", F.lit(-1)).unionByName(after.withColumn("_copies", F.lit(1)))
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .where("_copies <> 0")
        .select(
            F.when(F.col("_copies") < 0, "removed").otherwise("added").alias("change"),
            F.abs("_copies").alias("copies"),
            *before.columns,
        )
    )


def silver_version_changes(
    spark: SparkSession,
    base_dir: str,
    from_version: int | str = "earliest",
    to_version: int | str = "latest",
    table_path: str | None = None,
) -> DataFrame:
    """The rows that differ between two versions of the corrected silver table."""
    path = run_correction_merge(spark, base_dir, table_path)
    before, after = (snapshots.read_version(spark, path, v) for v in (from_version, to_version))
    return row_changes(before.select(*retail.ENRICHED_COLUMNS), after.select(*retail.ENRICHED_COLUMNS))


def curate_sales(
    spark: SparkSession,
    line_items: DataFrame,
    base_path: str,
    database: str,
    table: str,
    catalog_name: str | None = None,
) -> tuple[str, int]:
    """Write the enriched lines as a new silver version and let the table read it,
    registering it if its name is free.  Returns (qualified name, version)."""
    v = snapshots.write_snapshot(retail.premium_enriched(line_items), base_path)
    name = catalog.publish_table(
        spark,
        snapshots.version_path(base_path, v),
        table,
        database,
        catalog_name,
        database_location=f"{base_path.rstrip('/')}/_databases/{uuid.uuid5(uuid.NAMESPACE_URL, database).hex}",
        within=base_path,
    )
    return name, v


def sales_curation_job(
    spark: SparkSession,
    base_dir: str,
    database: str = "silver",
    table: str | None = None,
    table_path: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Curate landed lines into the silver table at ``table_path``, let the
    registered table read them, and return the rows of the version just written."""
    path = table_path or shared_work_dir(spark, "silver_sales")
    table = table or f"sales_enriched_{uuid.uuid4().hex[:8]}"
    lines = read_table(spark, base_dir, "line_items")
    _, version = curate_sales(spark, lines, path, database, table, catalog_name)
    return snapshots.read_version(spark, path, version)


def register_silver_table(
    spark: SparkSession,
    base_dir: str,
    database: str = "silver",
    table: str | None = None,
    table_path: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Register the newest full version of the silver table as an external table and
    scan it by its qualified name.

    The silver table at ``table_path`` is written only if there is none.  Without a
    path, a given name has its own folder, so a second call changes nothing.  A name
    that already stands for another folder is an error.
    """
    if table_path is None and table is not None:
        table_path = shared_dir(spark, "silver_sales", base_dir, catalog_name or "", database, table)
    path = table_path or shared_work_dir(spark, "silver_sales")
    if not snapshots.committed_versions(spark, path):
        snapshots.write_snapshot(_enriched(spark, base_dir), path)
    version, _, _ = snapshots.current_parts(spark, path)
    name = catalog.publish_table(
        spark,
        snapshots.version_path(path, version),
        table or f"sales_enriched_{uuid.uuid4().hex[:8]}",
        database,
        catalog_name,
        database_location=f"{path}/_databases/silver",
    )
    return catalog.scan_table(spark, name)


def drop_registered_table(spark: SparkSession, base_dir: str, database: str = "silver") -> DataFrame:
    """Register the silver table, drop it (twice: dropping an absent table is
    no error), and read the rows left at its location."""
    path = shared_work_dir(spark, "silver_sales")
    v = snapshots.write_snapshot(_enriched(spark, base_dir), path)
    location = snapshots.version_path(path, v)
    name = catalog.register_table(
        spark, location, f"sales_enriched_{uuid.uuid4().hex[:8]}", database, database_location=f"{path}/_databases/silver"
    )
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)
    if catalog.table_exists(spark, name):
        raise RuntimeError(f"{name} still resolves after the drop")
    return spark.read.parquet(location)


def batch_audit(line_items: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per correction batch, what the merge job does with it.

    ``received_rows`` raw rows; ``passing_rows`` those passing the silver
    filter; ``distinct_rows`` after dropping exact repeats; ``matched_items``
    distinct keys already in the table when the batch applies (in version 0
    or inserted by an earlier batch); ``inserted_rows`` rows added, null keys
    included.  Computed in one pass over the batches without replaying the
    merges: the table's key column is only scanned, against the correction
    keys, broadcast when their count allows.
    """
    received = corrections.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received_rows"))
    prepared = prepare_corrections(corrections)
    passing = prepared.groupBy("batch_id").agg(F.count(F.lit(1)).alias("passing_rows"))
    distinct_rows = prepared.dropDuplicates()
    first_seen = (
        distinct_rows.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.min("batch_id").alias("_first_batch"))
    )
    keys = first_seen.select("item_id")
    side = F.broadcast(keys) if rel.is_small(keys) else keys
    in_table = (
        retail.premium_enriched(line_items).select("item_id").join(side, "item_id", "left_semi").distinct()
        .withColumn("_in_table", F.lit(True))
    )
    keyed = distinct_rows.join(first_seen.join(in_table, "item_id", "left"), "item_id", "left")
    matched = F.col("item_id").isNotNull() & (F.col("_in_table").isNotNull() | (F.col("_first_batch") < F.col("batch_id")))
    per_batch = keyed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.when(matched, F.col("item_id"))).alias("matched_items"),
        F.count(F.when(~matched, F.lit(1))).alias("inserted_rows"),
    )
    return (
        received.join(passing, "batch_id", "left")
        .join(per_batch, "batch_id", "left")
        .select(
            "batch_id",
            "received_rows",
            F.coalesce("passing_rows", F.lit(0).cast("long")).alias("passing_rows"),
            F.coalesce("distinct_rows", F.lit(0).cast("long")).alias("distinct_rows"),
            F.coalesce("matched_items", F.lit(0).cast("long")).alias("matched_items"),
            F.coalesce("inserted_rows", F.lit(0).cast("long")).alias("inserted_rows"),
        )
        .orderBy("batch_id")
    )


def correction_batch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per correction batch: rows received, passing the filter, left after
    dropping repeats, items matched and rows inserted by the merge."""
    return batch_audit(read_table(spark, base_dir, "line_items"), read_table(spark, base_dir, "item_corrections"))
