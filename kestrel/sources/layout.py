"""Parquet layouts that let later jobs read or shuffle less.

*Clustered* files are sorted by range, so each file and row group holds few values of
the leading columns; bloom filters tell which row groups may hold a value of a column
that the order does not follow.  *Bucketed* tables are stored by the hash of a key, so
joins and aggregations on that key need no shuffle of the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values that a lookup pushes down to the files as literals; longer lists are joined.
PUSHED_VALUES = 1_000
ROWS_PER_BUCKET = 5_000_000


def write_clustered(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    blooms: Sequence[str] = (),
    row_group_bytes: int = 32 << 20,
    distinct_per_group: int = 1_000_000,
) -> None:
    """Write ``df`` to ``path`` sorted by the columns ``by``, with bloom filters for ``blooms``.

    Name a column of many values last in ``by``, so that a value of the first that
    fills a large share of the rows is spread over several files.  A filter is made for
    ``distinct_per_group`` values, about a byte each.
    """
    writer = df.repartitionByRange(*by).sortWithinPartitions(*by).write
    writer = writer.option("parquet.block.size", row_group_bytes)
    for column in blooms:
        # No filter is written for a column that is held as a dictionary.
        writer = (
            writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
            .option(f"parquet.bloom.filter.expected.ndv#{column}", distinct_per_group)
            .option(f"parquet.enable.dictionary#{column}", "false")
        )
    writer.parquet(path)


def lookup(stored: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows of ``stored`` whose ``column`` is among the values of ``wanted``.

    Up to ``PUSHED_VALUES`` values become a filter that the files' statistics and bloom
    filters answer; more are joined.  Nulls are never found.
    """
    keys = wanted.select(column).where(F.col(column).isNotNull()).distinct()
    few = [row[0] for row in keys.limit(PUSHED_VALUES + 1).collect()]
    if len(few) > PUSHED_VALUES:
        return stored.join(keys, column, "left_semi").select(*stored.columns)
    return stored.where(F.col(column).isin(few))


def save_bucketed(df: DataFrame, table: str, path: str, key: str, rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Store ``df`` as an external table at ``path`` in buckets of ``key``, one file each.

    ``rows`` is about how many there are; it sets the number of buckets, which is a
    power of two, so that tables of different sizes still join bucket by bucket.
    """
    buckets = 8 << max(0, math.ceil(math.log2(max(1, rows) / rows_per_bucket / 8)))
    spark: SparkSession = df.sparkSession
    (
        df.repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)
