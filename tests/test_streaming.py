"""Tick streams: stream and table forms agree, restarts neither lose nor
double-count, and hourly counts add up from ten-second counts."""

import datetime as dt
import time

from pyspark.sql import functions as F

from kestrel.plans import ticks
from kestrel.streaming import ticks as st
from tests.compare import norm
from tests.conftest import data_dir

TICKS = "timestamp timestamp, value long, received_at timestamp"


def at(sec: float) -> dt.datetime:
    return dt.datetime(2025, 6, 1) + dt.timedelta(seconds=sec)


def bag(df):
    return sorted(norm(tuple(r)) for r in df.collect())


def test_window_boundaries_and_late_rows_across_triggers(spark, scratch):
    first = spark.createDataFrame([(at(0), 3, at(0)), (at(9.999), 13, at(10)), (at(10), 23, at(11))], TICKS)
    late = spark.createDataFrame([(at(5), 33, at(3600))], TICKS)
    out = ticks.run_tick_stream(spark, first, scratch, "10 seconds", "one")
    got = {(r.window.start, r.cnt) for r in st.read_stream_result(spark, out).collect()}
    assert got == {(at(0), 2), (at(10), 1)}
    out = ticks.run_tick_stream(spark, late, scratch, "10 seconds", "two")
    got = {(r.window.start, r.cnt) for r in st.read_stream_result(spark, out).collect()}
    assert got == {(at(0), 3), (at(10), 1)}


def test_bucket_stream_equals_table(spark, scratch):
    base = data_dir("sf0.001")
    table = ticks.tick_buckets(spark, base)
    raw = spark.read.parquet(f"{base}/rate_ticks.parquet")
    st.land_for_replay(raw, f"{scratch}/landing")
    stream = st.bucket_stream(st.replay_stream(spark, f"{scratch}/landing", raw.schema, 2))
    q = (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/chk").trigger(availableNow=True).start())
    q.awaitTermination()
    assert bag(spark.read.parquet(f"{scratch}/out")) == bag(table)


def test_restart_equals_single_run_and_keeps_checkpoint(spark):
    base = data_dir("sf0.001")
    single = ticks.tick_window_stream_job(spark, base)
    restarted = ticks.tick_stream_restart(spark, base)
    batch = ticks.tick_window_counts(spark, base)
    assert bag(single) == bag(restarted) == bag(batch)


def test_hourly_counts_are_sums_of_ten_second_counts(spark):
    base = data_dir("sf0.001")
    hourly = {(r.window.start, r.value): r.cnt for r in ticks.tick_hourly_counts(spark, base).collect()}
    ten = ticks.tick_window_counts(spark, base).select(
        F.date_trunc("hour", "window.start").alias("h"), "value", "cnt"
    ).groupBy("h", "value").agg(F.sum("cnt").alias("cnt"))
    assert hourly == {(r.h, r.value): r.cnt for r in ten.collect()}


def test_rate_source_counts_every_row(spark):
    stream = st.tumbling_counts(st.bucket_stream(st.rate_stream(spark, rows_per_second=50)), width="10 seconds")
    q = stream.writeStream.outputMode("complete").format("memory").queryName("rate_counts").start()
    try:
        q.processAllAvailable()
        time.sleep(2)
        q.processAllAvailable()
    finally:
        q.stop()
    rows = spark.sql("SELECT * FROM rate_counts").collect()
    assert rows and all(0 <= r.value <= 9 and r.cnt >= 1 for r in rows)


def test_empty_input_gives_an_empty_result(spark, scratch):
    empty = spark.createDataFrame([], TICKS)
    out = ticks.run_tick_stream(spark, empty, scratch, "10 seconds", "none")
    schema = st.tumbling_counts(st.bucket_stream(empty)).schema
    result = st.read_stream_result(spark, out, schema=schema)
    assert result.count() == 0 and result.columns == ["window", "value", "cnt"]


def test_live_processing_time_trigger_publishes_the_whole_aggregate(spark, scratch):
    agg = st.tumbling_counts(st.bucket_stream(st.rate_stream(spark, rows_per_second=20)), width="10 seconds")
    q = st.write_stream_complete(agg, f"{scratch}/out", f"{scratch}/chk", every="1 second", state_partitions=2)
    try:
        # The rate source never runs dry, so wait for a trigger that read rows.
        deadline = time.time() + 60
        while time.time() < deadline and not any(p["numInputRows"] > 0 for p in q.recentProgress):
            time.sleep(0.5)
    finally:
        result = st.read_stream_result(spark, f"{scratch}/out", q)
    assert not q.isActive
    rows = result.collect()
    assert rows and all(0 <= r.value <= 9 and r.cnt >= 1 for r in rows)


def test_moving_sums_count_a_late_copy_once_across_restarts(spark, scratch):
    first = spark.createDataFrame([(at(0), 3, at(0)), (at(12), -14, at(12)), (at(0), 3, at(15))], TICKS)
    late = spark.createDataFrame([(at(0), 3, at(90000)), (at(12), 5, at(90000))], TICKS)
    ticks.run_moving_sums(spark, first, scratch, "one")
    sums = ticks.run_moving_sums(spark, late, scratch, "two")
    got = {r.window.start: (r.ticks, r.value_sum) for r in sums.collect()}
    early, both, last = (1, 3), (3, 4), (2, 1)
    assert got == {at(-50): early, **{at(s): both for s in (-40, -30, -20, -10, 0)}, at(10): last}


def test_rerun_at_the_same_path_counts_nothing_twice(spark, scratch):
    base = data_dir("sf0.001")
    once = bag(ticks.tick_hourly_counts(spark, base, scratch))
    assert once and bag(ticks.tick_hourly_counts(spark, base, scratch)) == once


def test_state_follows_the_time_span_and_not_the_ticks(spark):
    df = spark.createDataFrame([(at(0), 1, at(0)), (at(59), 2, at(59))], TICKS)
    assert ticks._state_rows(df, 10**12, "10 seconds") == 7 * ticks.BUCKETS
    assert ticks._state_rows(df, 2, "10 seconds") == 2
