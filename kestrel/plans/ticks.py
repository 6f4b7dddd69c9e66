"""Tick-stream jobs over ``rate_ticks``: value buckets, ten-second and hourly
window counts, as batch backfills and as checkpointed streams.

A stream job lands the ticks as Parquet files ordered by arrival time under a
fresh folder and reads them with Spark's file-stream source, one file per
trigger, so the whole table flows through the streaming engine in arrival
order; new files landed later are picked up by the next run.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.runtime import read_table, shared_work_dir
from kestrel.sources import files
from kestrel.streaming import ticks as st


ROWS_PER_STATE_PARTITION = 1_000_000
#: A value mod 10 that keeps the value's sign lies between -9 and 9.
BUCKETS = 19


def _state_rows(ticks: DataFrame, rows: int, width: str) -> int:
    """At most how many (window, bucket) counts ``rows`` ticks can need."""
    first, last = ticks.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    if first is None:
        return 0
    windows = (last - first) // (pd.Timedelta(width) // pd.Timedelta("1us")) + 2
    return min(rows, windows * BUCKETS)


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rate_ticks").select(*st.TICK_COLUMNS)


def tick_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tick with its value bucket (value mod 10); no state."""
    return st.bucket_stream(_ticks(spark, base_dir))


def tick_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch count per ten-second window and value bucket over the whole table."""
    return st.tumbling_counts(st.bucket_stream(_ticks(spark, base_dir)), width="10 seconds")


def run_tick_stream(
    spark: SparkSession,
    ticks: DataFrame,
    work: str,
    width: str = "10 seconds",
    landing_name: str = "all",
    triggers_per_landing: int = 2,
    rows_per_state_partition: int = ROWS_PER_STATE_PARTITION,
) -> str:
    """Land ``ticks`` under ``<work>/landing/<landing_name>`` and run the
    window-count stream over everything landed so far until it has caught up.

    Complete mode republishes the whole aggregate on every trigger, so the
    number of triggers per landing is kept at about ``triggers_per_landing``
    however many files the landing holds.  A new checkpoint gets one state
    partition per ``rows_per_state_partition`` counts that the time span of
    ``ticks`` can need, however many ticks there are.  Returns the output folder; checkpoint and output live
    under ``work``.
    """
    rows, n_files = st.land_for_replay(ticks, f"{work}/landing/{landing_name}")
    files_per_trigger = max(1, math.ceil(n_files / triggers_per_landing))
    stream = st.replay_stream(spark, f"{work}/landing", ticks.schema, files_per_trigger)
    agg = st.tumbling_counts(st.bucket_stream(stream), width=width)
    state_partitions = max(1, math.ceil(_state_rows(ticks, rows, width) / rows_per_state_partition))
    query = st.write_stream_complete(
        agg, f"{work}/out", f"{work}/checkpoint", available_now=True, state_partitions=state_partitions
    )
    query.awaitTermination()
    return f"{work}/out"


def _counts_schema(ticks: DataFrame, width: str):
    return st.tumbling_counts(st.bucket_stream(ticks), width=width).schema


def tick_window_stream_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Ten-second window counts computed as a stream, read back after it stops.

    Landing, checkpoint and result lie under ``path`` (by default a new folder); a
    rerun there goes on from the checkpoint.
    """
    work = path or shared_work_dir(spark, "tick_stream")
    ticks = _ticks(spark, base_dir)
    out = run_tick_stream(spark, ticks, work, "10 seconds")
    return st.read_stream_result(spark, out, schema=_counts_schema(ticks, "10 seconds"))


def tick_hourly_counts(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """One-hour window counts computed as a stream; outage hours are absent.
    ``path`` is used as in ``tick_window_stream_job``."""
    work = path or shared_work_dir(spark, "tick_hourly")
    ticks = _ticks(spark, base_dir)
    out = run_tick_stream(spark, ticks, work, "1 hour")
    return st.read_stream_result(spark, out, schema=_counts_schema(ticks, "1 hour"))


def tick_stream_restart(spark: SparkSession, base_dir: str, cut: str = "2025-06-15T00:00:00+00:00") -> DataFrame:
    """Run the stream on ticks arriving before ``cut``, stop, land the rest
    and restart from the same checkpoint; the final result counts every row once."""
    work = shared_work_dir(spark, "tick_restart")
    ticks = _ticks(spark, base_dir)
    cut_ts = F.lit(dt.datetime.fromisoformat(cut)).cast("timestamp")
    run_tick_stream(spark, ticks.where(F.col("received_at") < cut_ts), work, "10 seconds", "before_cut")
    out = run_tick_stream(spark, ticks.where(F.col("received_at") >= cut_ts), work, "10 seconds", "after_cut")
    return st.read_stream_result(spark, out, schema=_counts_schema(ticks, "10 seconds"))


def run_moving_sums(spark: SparkSession, ticks: DataFrame, work: str, landing_name: str = "all") -> DataFrame:
    """Land ``ticks`` under ``work``, run the stream until it has caught up with all
    that is landed there, and return the moving sums it has published."""
    rows, n_files = st.land_for_replay(ticks, f"{work}/landing/{landing_name}")
    stream = st.replay_stream(spark, f"{work}/landing", ticks.schema, max(1, math.ceil(n_files / 2)))
    partitions = max(1, math.ceil(rows / ROWS_PER_STATE_PARTITION))
    st.write_slot_sums(stream, f"{work}/out", f"{work}/checkpoint", partitions).awaitTermination()
    slots = spark.read.schema(st.slot_sums(ticks).schema)
    published = files.exists(spark, f"{work}/out")
    return st.moving_sums(slots.parquet(f"{work}/out") if published else st.slot_sums(ticks.limit(0)))


def tick_moving_sum_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """One-minute totals every ten seconds, computed as a stream that counts a tick
    delivered more than once only once.  ``path`` is used as in
    ``tick_window_stream_job``."""
    return run_moving_sums(spark, _ticks(spark, base_dir), path or shared_work_dir(spark, "tick_sums"))
