"""Resumable application of late correction batches to a snapshot table.

Each batch, in increasing batch id, is prepared like the table's rows,
de-duplicated, and becomes one change set of the table (see
``kestrel.operators.snapshots``): it writes its own rows, not the table again.
Before version V is written, an empty marker folder
``<table>/_applied_batches/batch=B.version=V`` names the batch it will hold.  The
batch counts as applied once V is committed, in the same instant, so a rerun after a
stop at any point applies each batch exactly once.

All pending batches are prepared and written once to a staging folder partitioned by
batch (``<table>/_staged_batches/run-*``), which cuts their lineage.  Staging scans
the table's keys once and marks the rows whose key is new.  The staging folder is
removed when the run ends.

Different rows for one key in one batch contradict each other.  Either the run fails
before any batch is applied, or such rows are quarantined with the version that would
have held them, and the rest of the batch is applied.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import snapshots
from kestrel.operators.relational import is_small
from kestrel.operators.upsert import ConflictingSourceRows
from kestrel.sources import files

APPLIED_DIR = "_applied_batches"
QUARANTINE = "quarantine"
_MARK = re.compile(r"^batch=(-?\d+)\.version=(\d+)$")


def _marks(spark: SparkSession, table_path: str) -> list[tuple[int, int]]:
    """Every marked (batch, version), whether or not the version was committed."""
    entries = files.list_entries(spark, f"{table_path.rstrip('/')}/{APPLIED_DIR}")
    found = [_MARK.match(e.name) for e in entries if e.is_dir]
    return [(int(m.group(1)), int(m.group(2))) for m in found if m]


def applied_batches(spark: SparkSession, table_path: str) -> dict[int, int]:
    """Applied batches of the table, mapped to the version each produced."""
    committed = set(snapshots.committed_versions(spark, table_path))
    return {batch: version for batch, version in _marks(spark, table_path) if version in committed}


def _record(spark: SparkSession, table_path: str, batch_id: int, version: int) -> None:
    files.make_dir(spark, f"{table_path.rstrip('/')}/{APPLIED_DIR}/batch={int(batch_id)}.version={int(version)}")


_ADDS, _CLASHES = "_adds", "_clashes"


def _flagged(rows: DataFrame, spark: SparkSession, table_path: str, key: str, batch_col: str) -> DataFrame:
    """``rows`` (de-duplicated batches) with three flags: ``NEW`` if the last full
    version lacks the key, ``_adds`` if the table grows by this row, and ``_clashes``
    if its batch holds other rows for the key.

    The table's key column is only scanned, against the batch keys (broadcast when
    their size allows).
    """
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key, batch_col).agg((F.count("*") > 1).alias(_CLASHES))
    last_full, since, _ = snapshots.current_parts(spark, table_path)
    full = spark.read.parquet(snapshots.version_path(table_path, last_full))
    keys = per_key.select(key).distinct()
    side = F.broadcast(keys) if is_small(keys) else keys
    held = full.select(key).join(side, key, "left_semi").distinct().withColumn("_held", F.lit(True))
    if since:
        earlier = snapshots.read_changes(spark, table_path, since).where(snapshots.NEW).select(key)
        held = held.union(earlier.distinct().withColumn("_held", F.lit(False)))
    first = per_key.where(~F.col(_CLASHES)).groupBy(key).agg(F.min(batch_col).alias("_first"))
    known = per_key.join(first, key, "left").join(held, key, "left")
    flagged = rows.join(known, [key, batch_col], "left")
    no_key = F.col(key).isNull()
    return flagged.select(
        *rows.columns,
        (no_key | ~F.coalesce("_held", F.lit(False))).alias(snapshots.NEW),
        (no_key | (F.col("_held").isNull() & (F.col("_first") == F.col(batch_col)))).alias(_ADDS),
        F.coalesce(_CLASHES, F.lit(False)).alias(_CLASHES),
    )


def apply_correction_batches(
    spark: SparkSession,
    table_path: str,
    corrections: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    key: str = "item_id",
    batch_col: str = "batch_id",
    stop_after: int | None = None,
    quarantine: bool = False,
) -> list[int]:
    """Apply every batch of ``corrections`` not yet applied; returns the batch
    ids applied by this call.

    ``prepare`` turns raw rows into rows shaped like the table (for sale
    lines: the premium filter and enrichment) and keeps ``batch_col``.  A batch whose
    rows all fail ``prepare`` still makes a version, unchanged.  ``stop_after`` ends
    the run after that many batches, as a stop would.  With ``quarantine``, different
    rows for one key in one batch are set aside (``quarantined_corrections``) instead
    of making the run fail.
    """
    done = applied_batches(spark, table_path)
    schema = snapshots.read_current(spark, table_path).schema
    columns = schema.fieldNames()
    # Batch ids form a short list (one id per arrival); only they reach the driver.
    ids = sorted(int(r[0]) for r in corrections.select(batch_col).distinct().collect() if r[0] is not None)
    pending = [b for b in ids if b not in done][:stop_after]
    if not pending:
        return []
    staging = f"{table_path.rstrip('/')}/_staged_batches/run-{uuid.uuid4().hex[:12]}"
    rows = prepare(corrections.where(F.col(batch_col).isin(pending))).select(batch_col, *columns).dropDuplicates()
    staged_rows = _flagged(rows, spark, table_path, key, batch_col)
    staged_rows.write.mode("errorifexists").partitionBy(batch_col).parquet(staging)
    try:
        flags = [T.StructField(f, T.BooleanType()) for f in (snapshots.NEW, _ADDS, _CLASHES)]
        batch_field = T.StructField(batch_col, corrections.schema[batch_col].dataType)
        staged = spark.read.schema(T.StructType([*schema.fields, *flags, batch_field])).parquet(staging)
        grown = F.count(F.when(F.col(_ADDS) & ~F.col(_CLASHES), 1)).alias("grown")
        clashing = F.count(F.when(F.col(_CLASHES), 1)).alias("clashing")
        # One small row for each batch.
        profiles = {r[batch_col]: (r["grown"], r["clashing"]) for r in staged.groupBy(batch_col).agg(grown, clashing).collect()}
        for b in pending:
            if not quarantine and profiles.get(b, (0, 0))[1]:
                raise ConflictingSourceRows(f"correction batch {b} holds several different rows for one {key}")
        total = snapshots.row_count(spark, table_path, snapshots.committed_versions(spark, table_path)[-1])
        for b in pending:
            added, set_aside = profiles.get(b, (0, 0))
            total += added
            batch = staged.where(F.col(batch_col) == F.lit(b))
            version = snapshots.next_version(spark, table_path)
            _record(spark, table_path, b, version)
            if set_aside:
                snapshots.write_beside(batch.where(_CLASHES).select(batch_col, *columns), table_path, QUARANTINE, version)
            changes = batch.where(~F.col(_CLASHES)).select(*columns, snapshots.NEW)
            snapshots.write_changes(changes, table_path, version, key, total)
        snapshots.fold(spark, table_path)
    finally:
        files.remove_tree(spark, staging)
    return pending


def quarantined_corrections(spark: SparkSession, table_path: str, batch_col: str = "batch_id") -> DataFrame:
    """Rows that were not applied because their batch held others for the same key."""
    schema = snapshots.read_version(spark, table_path).schema
    stored = T.StructType([T.StructField(batch_col, T.IntegerType()), *schema.fields])
    return snapshots.read_beside(spark, table_path, QUARANTINE, stored).drop("version")


def withdraw_batch(spark: SparkSession, table_path: str, batch_id: int) -> int | None:
    """Make a new version of the table without the correction batch ``batch_id``.

    Returns its number, or None where there is nothing to do: the batch was never
    applied or is withdrawn already.  It stays on record as applied, so no later run
    brings it back.
    """
    version = applied_batches(spark, table_path).get(batch_id)
    committed = snapshots.committed_versions(spark, table_path)
    gone = {s.without for v, s in snapshots.change_sets(spark, table_path).items() if v in committed}
    if version is None or version in gone:
        return None
    return snapshots.withdraw(spark, table_path, version)
