"""Keyed upsert (merge) of a batch of source rows into a target table.

Semantics, as in SQL ``MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED
INSERT *``: every target row whose key equals a source key takes all source
columns, nulls included (repeated target rows each do); source rows without a
match are inserted, and a null key never matches, so such rows are always
inserted; other target rows stay.  Two different source rows with one key are
an error.  Exact repeated source rows count once, so merging a batch twice
gives the same rows as merging it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source batches up to this many rows are broadcast, so the target is only
# scanned, never shuffled.  Larger batches take a shuffled left join.
BROADCAST_SOURCE_MAX_ROWS = 1_000_000

_S = "_src_"


class ConflictingSourceRows(ValueError):
    """Raised when two different source rows carry the same key."""


def dedupe_source(source: DataFrame) -> DataFrame:
    return source.dropDuplicates()


def source_profile(source: DataFrame, key: str) -> tuple[int, int]:
    """(rows, most rows sharing one non-null key) of a de-duplicated source, in one job."""
    per_key = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.max(F.when(F.col(key).isNotNull(), F.col("_n"))), F.lit(0)).alias("widest"),
    ).first()
    return int(row["rows"]), int(row["widest"])


def check_unique_keys(source: DataFrame, key: str) -> int:
    """Fail when two different (already de-duplicated) source rows share a key;
    returns the number of source rows."""
    rows, widest = source_profile(source, key)
    if widest > 1:
        clash = source.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).first()
        raise ConflictingSourceRows(f"several different source rows have {key} = {clash[key]}")
    return rows


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str = "item_id",
    broadcast_max_rows: int = BROADCAST_SOURCE_MAX_ROWS,
    source_rows: int | None = None,
    new_rows: DataFrame | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``; the result has the target's columns.

    One small job de-duplicates and profiles the batch (row count and key
    clashes) unless the caller already did both and passes ``source_rows``,
    the row count of its de-duplicated, clash-free batch.  A batch up to
    ``broadcast_max_rows`` rows is broadcast, a larger one shuffled.

    A caller that already knows which source rows are new to the target
    (null keys and keys the target lacks) passes them as ``new_rows``; the
    merge then reads the target once, for the update, instead of also
    looking the batch keys up in it.
    """
    cols = target.columns
    if source_rows is None:
        src = dedupe_source(source.select(*cols))
        rows = check_unique_keys(src, key)
    else:
        src, rows = source.select(*cols), source_rows
    if new_rows is not None:
        s = _renamed(src, cols)
        side = F.broadcast(s) if rows <= broadcast_max_rows else s
        updated = target.join(side, target[key] == s[_S + key], "left").select(*_take_source_when_hit(cols))
        return updated.unionByName(new_rows.select(*cols))
    if rows <= broadcast_max_rows:
        return _upsert_broadcast(target, src, key, cols)
    return _upsert_shuffle(target, src, key, cols)


def _non_null_keys(src: DataFrame, key: str) -> DataFrame:
    # The batch is de-duplicated and clash-free here, so its keys are unique.
    return src.select(key).where(F.col(key).isNotNull())


def _renamed(src: DataFrame, cols: list[str]) -> DataFrame:
    return src.select(*[F.col(c).alias(_S + c) for c in cols], F.lit(True).alias(_S + "hit"))


def _take_source_when_hit(cols: list[str]) -> list:
    hit = F.col(_S + "hit").isNotNull()
    return [F.when(hit, F.col(_S + c)).otherwise(F.col(c)).alias(c) for c in cols]


def _upsert_broadcast(target: DataFrame, src: DataFrame, key: str, cols: list[str]) -> DataFrame:
    s = _renamed(src, cols)
    updated = target.join(F.broadcast(s), target[key] == s[_S + key], "left").select(*_take_source_when_hit(cols))
    # Keys of the batch that occur in the target: a scan of the target's key
    # column against the broadcast batch keys, small by construction.
    batch_keys = _non_null_keys(src, key)
    matched = target.select(key).join(F.broadcast(batch_keys), key, "left_semi").distinct()
    inserted = src.join(matched, key, "left_anti")
    return updated.unionByName(inserted)


def _upsert_shuffle(target: DataFrame, src: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Large batches: a shuffled left join updates the target, and source rows
    whose key is absent from the target's distinct keys are inserted.

    A left join (not a full outer one) lets adaptive execution split a key
    whose copies fill a large share of the target; the distinct target keys
    are partially aggregated before their shuffle, so such copies collapse.
    """
    s = _renamed(src, cols)
    updated = target.join(s, target[key] == s[_S + key], "left").select(*_take_source_when_hit(cols))
    target_keys = target.select(key).where(F.col(key).isNotNull()).distinct()
    inserted = src.join(target_keys, key, "left_anti")
    return updated.unionByName(inserted)
