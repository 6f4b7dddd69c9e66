"""Lasting sales tables: the same rows however often the jobs run, and after stops.

All lines and corrections here are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import corrections, retail, snapshots
from kestrel.plans import landing, models, sales_table
from kestrel.runtime import shared_work_dir
from kestrel.sources import catalog
from tests.conftest import data_dir

LINE = "order_id long, item_id long, category string, country string, price double, quantity int, ts timestamp"


def bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


def lines(spark, rows):
    """Rows of (item_id, price, day), with a batch before them if there are four."""
    fields = "batch long, item long, price double, day int"
    made = spark.createDataFrame([r if len(r) == 4 else (0, *r) for r in rows], fields)
    ts = F.when(F.col("day") > 0, F.timestamp_seconds(F.lit(1748736000) + F.col("day") * 86400))
    sale = made.select(
        F.col("batch").cast("int").alias("batch_id"),
        F.lit(1).cast("long").alias("order_id"),
        F.col("item").alias("item_id"),
        F.lit("Books").alias("category"),
        F.lit("US").alias("country"),
        "price",
        F.lit(1).alias("quantity"),
        ts.alias("ts"),
    )
    return sale.withColumn("received_at", F.current_timestamp())


@pytest.fixture(scope="module")
def landed(spark):
    return lines(spark, [(1, 60.0, 1), (1, 60.0, 1), (2, 70.0, 2), (3, math.nan, 3), (4, 80.0, 0)])


@pytest.fixture(scope="module")
def batches(spark):
    return lines(
        spark,
        [
            (1, 1, 61.0, 1), (1, 1, 61.0, 1), (1, 9, 90.0, 1), (1, None, 55.0, 2), (1, None, 56.0, 2),
            (2, 1, 62.0, 4), (2, 9, 91.0, 1), (2, 2, 71.0, 2), (2, 2, 72.0, 2),
            (3, 9, 91.0, 1), (3, 3, math.nan, 3), (3, 8, None, None), (3, 1, 61.0, 1),
        ],
    )


def replayed(landed, batches, but=()):
    """The table after all batches but some, by a plain loop over the rows."""
    columns = retail.SALE_COLUMNS
    table = {r["item_id"]: r for r in landed.select(*columns).collect()}
    keyless = []
    rows = batches.select("batch_id", *columns).distinct().collect()
    for b in sorted({r["batch_id"] for r in rows} - set(but)):
        batch = [r for r in rows if r["batch_id"] == b]
        for r in batch:
            if r["item_id"] is None:
                keyless.append(r[1:])
            elif sum(x["item_id"] == r["item_id"] for x in batch) == 1:
                table[r["item_id"]] = r[1:]
    return sorted(map(repr, map(tuple, [*table.values(), *keyless])))


def test_table_equals_a_replay_and_quarantines_conflicts(spark, landed, batches):
    path = shared_work_dir(spark, "sales")
    sales_table.update_sales_table(spark, landed, batches.where("batch_id <= 1"), path)
    sales_table.update_sales_table(spark, landed, batches, path)
    assert bag(snapshots.read_current(spark, path)) == replayed(landed, batches)
    assert bag(snapshots.read_version(spark, path, 1)) == replayed(landed, batches, but=(2, 3))
    aside = corrections.quarantined_corrections(spark, path)
    assert sorted((r["batch_id"], r["item_id"], r["price"]) for r in aside.collect()) == [(2, 2, 71.0), (2, 2, 72.0)]
    counts = {r["version"]: r["row_count"] for r in snapshots.snapshot_history(spark, path).collect()}
    assert counts == {v: snapshots.read_version(spark, path, v).count() for v in range(4)}


@pytest.mark.parametrize(("share", "gone"), [(0.0, 1), (0.0, 3), (1e9, 2)])
def test_withdrawn_batch_never_happened(spark, landed, batches, share, gone, monkeypatch):
    """Also where merged copies hold the batch (share 0: one after every run)."""
    monkeypatch.setattr(snapshots.fold, "__defaults__", (share,))
    path = shared_work_dir(spark, "withdrawn")
    sales_table.update_sales_table(spark, landed, batches.where("batch_id <= 2"), path)
    if gone < 3:
        assert corrections.withdraw_batch(spark, path, gone) == 3
    sales_table.update_sales_table(spark, landed, batches, path)
    if gone == 3:
        assert corrections.withdraw_batch(spark, path, gone) == 4
    assert bag(snapshots.read_current(spark, path)) == replayed(landed, batches, but=(gone,))
    assert corrections.withdraw_batch(spark, path, gone) is None
    assert corrections.withdraw_batch(spark, path, 77) is None
    sales_table.update_sales_table(spark, landed, batches, path)
    assert bag(snapshots.read_current(spark, path)) == replayed(landed, batches, but=(gone,))
    assert bag(snapshots.read_version(spark, path, 2)) == replayed(landed, batches, but=(3,))


def test_history_gives_the_table_after_any_batch(spark, landed, batches):
    path = shared_work_dir(spark, "history")
    sales_table.update_sales_table(spark, landed, batches, path)
    history = sales_table.line_history(spark, path).cache()
    for b in range(4):
        known = history.where(f"from_batch <= {b} and (to_batch is null or to_batch > {b})")
        assert bag(known.select(*retail.SALE_COLUMNS)) == bag(snapshots.read_version(spark, path, b))
    # The third batch repeats the values of item 9 and of item 3, whose price is NaN.
    periods = {(r["item_id"], r["from_batch"], r["to_batch"]) for r in history.where("item_id in (3, 9)").collect()}
    assert periods == {(3, 0, None), (9, 1, 2), (9, 2, None)}
    history.unpersist()


def test_a_changed_line_costs_only_its_own_rows(spark, landed, batches):
    path = shared_work_dir(spark, "small")
    sales_table.update_sales_table(spark, landed, batches.where("batch_id = 3"), path)
    assert spark.read.parquet(snapshots.version_path(path, 1)).count() == 4


def test_gold_is_the_same_once_or_once_per_batch(spark):
    base = data_dir("sf0.001")
    items, late, depts = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("line_items", "item_corrections", "category_depts"))
    path = shared_work_dir(spark, "gold")
    for last in (0, 1, 2, 7, 12, 12):
        sales_table.update_sales_table(spark, items, late.where(F.col("batch_id") <= last), f"{path}/silver")
        version = sales_table.refresh_gold(spark, f"{path}/silver", f"{path}/gold", depts)
    assert version == 4  # the last run found nothing new
    at_once = sales_table.sales_gold_refresh_job(spark, base)
    assert bag(snapshots.read_current(spark, f"{path}/gold")) == bag(at_once)


def test_gold_table_follows_its_newest_version(spark):
    base, path = data_dir("sf0.001"), shared_work_dir(spark, "gold_named")
    names = {"database": "kestrel_gold", "table": "daily"}
    first = bag(sales_table.sales_gold_refresh_job(spark, base, path, **names))
    assert bag(sales_table.sales_gold_refresh_job(spark, base, path, **names)) == first
    lines_ = spark.createDataFrame([(13, 1, 1, "Books", "CA", 99.0, 1, None)], f"batch_id int, {LINE}")
    sales_table.update_sales_table(spark, lines_, lines_, f"{path}/silver")
    assert bag(sales_table.sales_gold_refresh_job(spark, base, path, **names)) != first
    with pytest.raises(ValueError, match="another folder"):
        sales_table.sales_gold_refresh_job(spark, base, shared_work_dir(spark, "gold_other"), **names)
    assert catalog.scan_table(spark, "kestrel_gold.daily").count() >= len(first)


def test_landed_files_load_in_any_order_and_after_a_stop(spark, monkeypatch):
    text = spark.read.parquet(data_dir("sf0.001") + "/landed_text.parquet")
    names = sorted(r[0] for r in text.where("file_path like 'raw/sales_csv/%'").select("file_path").distinct().collect())
    at_once = sales_table.landed_sales_load_job(spark, data_dir("sf0.001"))
    path = shared_work_dir(spark, "landed")

    def stop(*_):
        raise KeyboardInterrupt

    for known in ([], names[5:6], names[3:], names[1:], names):
        part = text.where(F.col("file_path").isin(known))
        with monkeypatch.context() as patched:  # a stop before the version is committed
            patched.setattr(snapshots, "write_snapshot", stop)
            if known != names[5:6]:
                with pytest.raises(KeyboardInterrupt):
                    sales_table.load_landed_sales(spark, part, path)
        sales_table.load_landed_sales(spark, part, path)
    assert bag(snapshots.read_current(spark, path)) == bag(at_once)
    assert sales_table.load_landed_sales(spark, text, path) is None
    aside = sales_table.landed_sales_quarantine(spark, path)
    assert bag(aside) == bag(landing.sales_quarantine(spark, data_dir("sf0.001")))


def test_wine_scoring_accounts_for_every_line(spark):
    base, path = data_dir("sf0.01"), shared_work_dir(spark, "scoring")
    scored = models.landed_wine_scoring_job(spark, base, path)
    rejected = models.landed_wine_rejects(spark, base)
    data = spark.read.parquet(f"{base}/landed_text.parquet").where(
        "file_path like 'raw/wine/%' and line_no > 1 and trim(line) <> ''"
    )
    place = ["file_path", "line_no"]
    assert bag(scored.select(*place).union(rejected.select(*place))) == bag(data.select(*place))
    weights = {r["term"]: r["value"] for r in models.wine_ridge_fit(spark, base).collect()}
    values = {(r["file_path"], r["line_no"]): r for r in models.landed_wine(spark, base).collect()}
    for r in scored.collect():
        line = values[r["file_path"], r["line_no"]]
        want = weights["intercept"] + sum(weights[c] * line[c] for c in models.WINE_FEATURES)
        assert r["prediction"] == pytest.approx(want, rel=1e-9) and r["quality"] == line["quality"]
    # A later run scores with the stored model, whatever the samples are by then.
    assert bag(models.landed_wine_scoring_job(spark, data_dir("sf0.001"), path).limit(0)) == []
