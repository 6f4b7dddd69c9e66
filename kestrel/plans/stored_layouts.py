"""Jobs on sales tables stored for fast lookups and merges (see ``kestrel.sources.layout``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import retail
from kestrel.operators.upsert import BROADCAST_SOURCE_MAX_ROWS, ConflictingSourceRows, upsert
from kestrel.plans.silver import prepare_corrections
from kestrel.runtime import read_table, shared_work_dir
from kestrel.sources import catalog, layout


def corrected_item_lookup(spark: SparkSession, base_dir: str, items: int = 50) -> DataFrame:
    """The landed sale lines of the ``items`` items corrected last, to show what was wrong.

    The lines are stored in order of country and time, as reports read them, with a
    bloom filter for the item, so the lookup reads few row groups.
    """
    path = shared_work_dir(spark, "clustered_sales")
    layout.write_clustered(read_table(spark, base_dir, "line_items"), path, ["country", "ts", "item_id"], ["item_id"])
    last = (
        read_table(spark, base_dir, "item_corrections")
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.max("received_at").alias("received_at"))
        .orderBy(F.desc_nulls_last("received_at"), "item_id")
        .limit(items)
    )
    return layout.lookup(spark.read.parquet(path), last, "item_id")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """What all correction batches together leave of each item: the row of its last batch.

    Rows without an item stay, once for each batch.  Different rows for one item in one
    batch are an error.
    """
    rows = prepare_corrections(corrections).dropDuplicates()
    keyed = rows.where(F.col("item_id").isNotNull())
    per_item = keyed.groupBy("item_id", "batch_id").agg(
        F.count("*").alias("rows"), F.first(F.struct(*retail.ENRICHED_COLUMNS)).alias("row")
    )
    last = per_item.groupBy("item_id").agg(F.max("rows").alias("rows"), F.max_by("row", "batch_id").alias("row"))
    clash = last.where("rows > 1").first()
    if clash:
        raise ConflictingSourceRows(f"several different rows of one batch have item_id = {clash['item_id']}")
    return last.select("row.*").unionByName(rows.where(F.col("item_id").isNull()).select(*retail.ENRICHED_COLUMNS))


def bulk_correction_merge(
    spark: SparkSession, base_dir: str, broadcast_max_rows: int = BROADCAST_SOURCE_MAX_ROWS
) -> DataFrame:
    """The silver table after all correction batches, merged at once.

    For backlogs too long to merge batch by batch.  The table is stored in buckets of the
    item, so corrections too many to broadcast are shuffled to it, and the table stays.
    """
    path = shared_work_dir(spark, "bucketed_silver")
    enriched = retail.premium_enriched(read_table(spark, base_dir, "line_items"))
    name = f"bucketed_silver_{uuid.uuid4().hex[:12]}"
    table = layout.save_bucketed(enriched, name, f"{path}/table", "item_id", enriched.count())
    try:
        staged = f"{path}/corrections"
        latest_corrections(read_table(spark, base_dir, "item_corrections")).write.parquet(staged)
        source = spark.read.parquet(staged)
        merged = upsert(table, source, "item_id", broadcast_max_rows, source_rows=source.count())
        merged.write.parquet(f"{path}/merged")
    finally:
        catalog.drop_table(spark, catalog.quote_identifier(name))
    return spark.read.parquet(f"{path}/merged")
