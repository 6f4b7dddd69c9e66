"""Tick-stream operators: value buckets and tumbling-window counts on
Structured Streaming, published in complete mode with checkpointed progress.

The aggregation has no watermark, as the counts must take late rows at any
lateness: its state keeps every (window, bucket) seen and grows with the
number of windows.  For very long streams use a state store that spills to
disk (``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB
provider) and enough shuffle partitions, fixed at the first run.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kestrel.sources import files

TICK_COLUMNS = ("timestamp", "value", "received_at")
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def rate_stream(spark: SparkSession, rows_per_second: int = 5) -> DataFrame:
    """Spark's built-in rate source: ``(timestamp, value)`` with ``value`` counting up."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def bucket(value: Column | str, modulus: int = 10) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return (v % F.lit(modulus)).cast("int")


def bucket_stream(df: DataFrame, col: str = "value", modulus: int = 10) -> DataFrame:
    """Stateless: replace ``col`` by ``col`` mod ``modulus`` as an int.  Works on
    a stream or a table alike."""
    return df.select("timestamp", bucket(col, modulus).alias(col))


def tumbling_counts(df: DataFrame, ts: str = "timestamp", key: str = "value", width: str = "10 seconds") -> DataFrame:
    """Count rows per epoch-aligned window ``[start, end)`` and key; a row on a
    boundary belongs to the later window.  Works on a stream or a table."""
    return df.groupBy(F.window(ts, width).alias("window"), F.col(key)).agg(F.count(F.lit(1)).alias("cnt"))


def _publisher(out_path: str) -> Callable[[DataFrame, int], None]:
    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole aggregate.  Each trigger owns the
        # folder named by its batch id, so a replayed trigger rewrites its own
        # output and nothing else.
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={int(batch_id)}")

    return publish


def write_stream_complete(
    agg: DataFrame,
    out_path: str,
    checkpoint: str,
    every: str | None = "10 seconds",
    available_now: bool = False,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish the whole aggregate on every trigger (complete mode), with
    offsets and state checkpointed at ``checkpoint``.

    ``every`` sets a processing-time trigger for a live stream;
    ``available_now`` instead processes what is available in as many triggers
    as the source's per-trigger limit asks, then stops.  The checkpoint is
    never deleted here: restarting with the same folders resumes after the
    last committed trigger.

    ``state_partitions`` sizes the state store (and each published copy) for
    a new checkpoint; Spark fixes it at the first start and a restart keeps
    the checkpoint's value.  The session setting is changed only while the
    query starts, when the stream takes its own copy of the configuration.
    """
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_publisher(out_path))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return _start(agg.sparkSession, writer, state_partitions)


def _start(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None) -> StreamingQuery:
    """Start a stream whose state lies on disk (RocksDB) and not in executor memory."""
    wanted = {_STATE_STORE: _ROCKSDB}
    if state_partitions is not None:
        wanted[_SHUFFLE_PARTITIONS] = str(int(state_partitions))
    previous = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def slot_sums(ticks: DataFrame, slot: str = "10 seconds") -> DataFrame:
    """Number of ticks and sum of their buckets per epoch-aligned slot."""
    return ticks.groupBy(F.window("timestamp", slot).getField("start").alias("slot")).agg(
        F.count(F.lit(1)).alias("ticks"), F.sum(bucket("value")).alias("value_sum")
    )


def write_slot_sums(stream: DataFrame, out_path: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Publish what each trigger adds to the slot sums, every tick counted once.

    Repeats of a (timestamp, value) are dropped however late they come, so the
    state holds every tick seen.  A trigger writes only its own additions, to the
    folder of its batch id; ``moving_sums`` adds them up.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        slot_sums(batch).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={int(batch_id)}")

    once = stream.select("timestamp", "value").dropDuplicates(["timestamp", "value"])
    writer = once.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(stream.sparkSession, writer.trigger(availableNow=True), state_partitions)


def moving_sums(slots: DataFrame, width: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Ticks and bucket sums per sliding window, from sums of slots ``slide`` wide."""
    return slots.groupBy(F.window("slot", width, slide).alias("window")).agg(
        F.sum("ticks").alias("ticks"), F.sum("value_sum").alias("value_sum")
    )


def read_stream_result(
    spark: SparkSession, out_path: str, query: StreamingQuery | None = None, schema=None
) -> DataFrame:
    """Stop ``query`` if active, then read the newest published aggregate as a
    table, in window order.  A stream that never triggered (no input yet)
    published nothing: with ``schema`` given that reads as an empty table,
    otherwise it is an error."""
    if query is not None and query.isActive:
        query.stop()
    batches = []
    for e in files.list_entries(spark, out_path):
        if e.is_dir and e.name.startswith("batch=") and files.exists(spark, f"{out_path.rstrip('/')}/{e.name}/_SUCCESS"):
            batches.append(int(e.name.split("=", 1)[1]))
    if not batches:
        if schema is not None:
            return spark.createDataFrame([], schema)
        raise ValueError(f"no published result under {out_path}")
    latest = max(batches)
    return spark.read.parquet(f"{out_path.rstrip('/')}/batch={latest}").orderBy("window", "value")


def land_for_replay(
    df: DataFrame, path: str, order_col: str = "received_at", rows_per_file: int = 2_000_000, min_files: int = 4
) -> tuple[int, int]:
    """Write rows as Parquet files for a file-stream source, each file holding
    a contiguous range of ``order_col`` (arrival time), so a source reading a
    few files per trigger sees rows roughly in arrival order.  The file count
    grows with the rows (about ``rows_per_file`` each).  A folder landed in full by
    an earlier run is left as it is.  Returns (rows, files)."""
    rows = df.count()
    n_files = max(min_files, math.ceil(rows / rows_per_file))
    if files.exists(df.sparkSession, f"{path}/_SUCCESS"):
        return rows, n_files
    # The row id breaks ties, so many rows sharing one arrival time can still
    # spread over several files; it is stable for a re-run of the same scan.
    ordered = df.withColumn("_row", F.monotonically_increasing_id())
    (
        ordered.repartitionByRange(n_files, F.col(order_col), F.col("_row"))
        .sortWithinPartitions(order_col, "_row")
        .drop("_row")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return rows, n_files


def replay_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A stream over Parquet files landed under ``landing`` (sub-folders
    included), ``files_per_trigger`` new files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
