"""Headered CSV folders: landing partitioned by date and reading back typed.

The options make the round trip exact: no whitespace trimming, RFC 4180
quote doubling, timestamps with microseconds and a zone offset, NaN as
``NaN``, and null written as an empty field while an empty string is written
as ``""``.  Records may span lines (quoted newlines), so reads parse whole
files; ``max_records_per_file`` keeps each file a moderate task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.time import utc_date

# The declared schema of landed sale lines.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("item_id", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Read-side stand-in for a quoted empty field, turned back into "" after parsing,
# so that an empty string and a null stay apart.  Text that begins with this very
# character is written with one more in front, so it is never taken for the stand-in.
_EMPTY_MARK = "\u0000"
_LONGEST = (1 << 31) - 1

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nanValue": "NaN",
}


def write_csv_partitioned(
    df: DataFrame,
    path: str,
    ts: str = "ts",
    partition_col: str = "ds",
    max_records_per_file: int = 5_000_000,
) -> None:
    """Land ``df`` as headered CSV under ``path``, one folder per UTC date of ``ts``.

    Rows with a null ``ts`` land in Spark's null partition and read back with
    a null date.  The target folder must not exist yet.
    """
    marked = {
        f.name: F.when(F.col(f.name).startswith(_EMPTY_MARK), F.concat(F.lit(_EMPTY_MARK), F.col(f.name))).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    (
        df.withColumns({**marked, partition_col: utc_date(ts)})
        .write.mode("errorifexists")
        .options(**_COMMON)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .csv(path)
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType = SALES_SCHEMA,
    partition_fields: Sequence[T.StructField] = (T.StructField("ds", T.DateType(), True),),
) -> DataFrame:
    """Read a headered CSV folder with a declared schema; partition folder
    columns (``ds`` by default) are appended with their declared types, and a
    filter on them prunes folders before any file is opened."""
    full = T.StructType(list(schema.fields) + list(partition_fields))
    raw = (
        spark.read.schema(full)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    fixed = [
        F.when(F.col(f.name).startswith(_EMPTY_MARK), F.substring(f.name, 2, _LONGEST)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in full.fields
    ]
    return raw.select(*fixed)


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ";", underscore_names: bool = True
) -> DataFrame:
    """Read delimited text taking names from the header and types from the data.

    Inference costs an extra pass over the input; jobs that know their schema
    use ``read_csv_typed``.  With ``underscore_names`` header names have spaces
    replaced by underscores and are lower-cased, so ``citric acid`` becomes
    ``citric_acid``.
    """
    df = spark.read.option("sep", sep).option("header", "true").option("inferSchema", "true").csv(path)
    if underscore_names:
        df = df.toDF(*[normalise_name(c) for c in df.columns])
    return df


def normalise_name(name: str) -> str:
    return name.strip().strip('"').replace(" ", "_").lower()
