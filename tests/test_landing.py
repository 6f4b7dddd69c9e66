"""CSV landing round trips and parsing of raw landed lines."""

import csv
import datetime as dt
import io
import math
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.plans import landing
from kestrel.sources import csv_files
from kestrel.sources import landed_text as lt
from tests.compare import norm
from tests.conftest import data_dir

NAN = float("nan")
SALES = "order_id long, item_id long, category string, country string, price double, quantity int, ts timestamp"


def _bag(rows):
    return Counter(tuple(norm(v, 17) for v in r) for r in rows)


def test_csv_round_trip_keeps_every_value(spark, scratch):
    rows = [
        (1, 10, None, "US", 0.1 + 0.2, 1, dt.datetime(2025, 6, 1, 0, 0, 0, 1)),
        (1, 11, "", "", NAN, None, dt.datetime(2025, 6, 1, 23, 59, 59, 999999)),
        (2, 12, '  padded, "quoted" ', "us", -1.5, -1, None),
        (2, 12, '  padded, "quoted" ', "us", -1.5, -1, None),
        (3, 13, "multi\nline é漢", "CA", 1e-300, 2147483647, dt.datetime(2025, 6, 2, 1, 2, 3)),
        (4, 14, "x" * 4000, None, 123456789.123456, 0, dt.datetime(2025, 6, 3, 4, 5, 6, 7)),
    ]
    df = spark.createDataFrame(rows, SALES)
    csv_files.write_csv_partitioned(df, f"{scratch}/csv")
    back = csv_files.read_csv_typed(spark, f"{scratch}/csv")
    got = back.collect()
    assert _bag([r[:7] for r in got]) == _bag(rows)
    for r in got:
        assert r.ds == (None if r.ts is None else r.ts.date())


def test_landed_sales_round_trip_and_partition_pruning(spark):
    base = data_dir("odd")
    back = landing.land_and_reload_sales_csv(spark, base)
    orig = spark.read.parquet(f"{base}/line_items.parquet")
    assert _bag([r[:7] for r in back.collect()]) == _bag(orig.collect())
    day = landing.single_day_country_revenue(spark, base, "2025-06-15")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ds" in plan and "2025-06-15" in plan


def test_single_day_reads_only_its_folder(spark):
    base = data_dir("sf0.001")
    path = landing.land_sales(spark, base)
    one_day = csv_files.read_csv_typed(spark, path).where(F.col("ds") == F.lit(dt.date(2025, 6, 15)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ds" in plan
    with_ds = T.StructType(list(csv_files.SALES_SCHEMA.fields) + [T.StructField("ds", T.DateType())])
    read_from = {r[0] for r in spark.read.schema(with_ds).option("header", "true")
                 .csv(path).where(F.col("ds") == F.lit(dt.date(2025, 6, 15))).select(F.col("_metadata.file_path")).distinct().collect()}
    assert read_from and all("ds=2025-06-15" in f for f in read_from)


# A reference parser in plain Python, written from the validity rules.
_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
_TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)$")
_WELL = re.compile(r'^(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*$')


def brute_force_sales(line: str):
    if not _WELL.match(line):
        return None
    fields = next(csv.reader(io.StringIO(line)))
    if len(fields) != 7:
        return None
    oid, iid, cat, cty, price, qty, t = [f if f != "" else None for f in fields]
    if oid is None or not _INT.match(oid) or not (-(2**63) <= int(oid) < 2**63):
        return None
    if iid is None or not _INT.match(iid) or not (-(2**63) <= int(iid) < 2**63):
        return None
    if price is not None and not _DEC.match(price):
        return None
    if qty is not None and (not _INT.match(qty) or not (-(2**31) <= int(qty) < 2**31)):
        return None
    if t is not None:
        if not _TS.match(t):
            return None
        try:
            parsed = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        except ValueError:
            return None
        t = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (int(oid), int(iid), cat, cty, None if price is None else float(price), None if qty is None else int(qty), t)


def test_sales_parse_matches_brute_force(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(f"{base}/landed_text.parquet").where(F.col("file_path").startswith("raw/sales_csv/")).collect()
    want = {}
    data_lines = 0
    for r in lines:
        if r.line_no == 1 or r.line.strip() == "":
            continue
        data_lines += 1
        parsed = brute_force_sales(r.line)
        if parsed is not None:
            want[(r.file_path, r.line_no)] = parsed
    got_rows = landing.ingest_sales_csv(spark, base).collect()
    got = {(r.file_path, r.line_no): (r.order_id, r.item_id, r.category, r.country, r.price, r.quantity, r.ts) for r in got_rows}
    assert got.keys() == want.keys()
    for k in want:
        assert norm(got[k], 17) == norm(want[k], 17), k
    assert len(got) + landing.sales_quarantine(spark, base).count() == data_lines


def test_sales_parse_odd_lines(spark):
    # Made-up landed lines covering each rule.
    rows = [
        ("raw/sales_csv/ds=2025-06-01/a.csv", 1, "﻿order_id,item_id,category,country,price,quantity,ts"),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 2, '1,2,"Books, used",US,51.00,3,2025-06-01T01:02:03.5+02:00'),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 3, "1,3,  books ,US,,,"),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 4, "1,4,Books,US,N/A,1,2025-06-01T01:02:03Z"),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 5, "1,5,Books,US,5,two,2025-06-01T01:02:03Z"),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 6, "1,6,Books,US,5,1,2025-06-01 01:02"),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 7, ""),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 8, '1,8,"Books,US,5,1,2025-06-01T01:02:03Z'),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 9, "1,9,Books,US,5,1,2025-06-01T01:02:03Z,extra"),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 10, "99999999999999999999,10,Books,US,5,1,2025-06-01T01:02:03Z"),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 11, "1,11,Books,US,5,3000000000,2025-06-01T01:02:03Z"),
        ("raw/sales_csv/ds=2025-06-01/a.csv", 12, "1,12,Books,US,5,1,2025-13-01T01:02:03Z"),
        ("raw/wine/w.csv", 1, '"x"'),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    parsed = {r.line_no: r for r in lt.parse_sales_lines(df).collect()}
    assert sorted(parsed) == [2, 3, 4, 5, 6, 8, 9, 10, 11, 12]
    ok = {k for k, r in parsed.items() if r.reason is None}
    assert ok == {2, 3}
    assert parsed[2].category == "Books, used" and parsed[2].ts == dt.datetime(2025, 5, 31, 23, 2, 3, 500000)
    assert parsed[2].ds == dt.date(2025, 6, 1)
    assert (parsed[3].category, parsed[3].price, parsed[3].quantity, parsed[3].ts) == ("  books ", None, None, None)
    report = lt.sales_landing_report(df).collect()
    assert [(r.data_lines, r.valid_lines, r.quarantined_lines, r.header_ok) for r in report] == [(10, 2, 8, True)]


def test_wine_parse_uses_each_files_header(spark):
    # Made-up wine files: the second one orders its columns differently.
    names = ["fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides", "free sulfur dioxide",
             "total sulfur dioxide", "density", "pH", "sulphates", "alcohol", "quality"]
    header = ";".join(f'"{n}"' for n in names)
    swapped = ";".join(f'"{n}"' for n in [names[-1]] + names[:-1])
    rows = [
        ("raw/wine/a.csv", 1, header),
        ("raw/wine/a.csv", 2, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"),
        ("raw/wine/a.csv", 3, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;NA;5"),
        ("raw/wine/a.csv", 4, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3,51;0.56;9.4;5"),
        ("raw/wine/a.csv", 5, "7.4;1e-1;;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;"),
        ("raw/wine/a.csv", 6, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4"),
        ("raw/wine/a.csv", 7, ""),
        ("raw/wine/b.csv", 1, swapped),
        ("raw/wine/b.csv", 2, "6;8.1;0.5;0.1;2.0;0.08;10;30;0.99;3.3;0.6;10.5"),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    parsed = {(r.file_path, r.line_no): r for r in lt.parse_wine_lines(df).collect()}
    valid = {k for k, r in parsed.items() if r.reason is None}
    assert valid == {("raw/wine/a.csv", 2), ("raw/wine/a.csv", 5), ("raw/wine/b.csv", 2)}
    r5 = parsed[("raw/wine/a.csv", 5)]
    assert (r5.volatile_acidity, r5.citric_acid, r5.quality) == (0.1, None, None)
    b2 = parsed[("raw/wine/b.csv", 2)]
    assert (b2.quality, b2.fixed_acidity, b2.alcohol, b2.ph) == (6, 8.1, 10.5, 3.3)
    assert len(parsed) == 6


def test_wine_ingest_counts_add_up(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(f"{base}/landed_text.parquet").where(F.col("file_path").startswith("raw/wine/"))
    data = lines.where((F.col("line_no") != 1) & (F.trim("line") != "")).count()
    valid = landing.ingest_wine_csv(spark, base)
    assert valid.count() + landing.wine_quarantine(spark, base).count() == data
    assert [f.dataType.typeName() for f in valid.schema.fields[2:]] == ["double"] * 11 + ["integer"]
    assert not any(math.isnan(v) for r in valid.collect() for v in r[2:13] if v is not None)


def test_very_wide_line_is_quarantined_and_counted(spark):
    # A line made up for this test: 25,000 commas.
    path = "raw/sales_csv/ds=2025-06-01/a.csv"
    rows = [(path, 1, lt.SALES_HEADER), (path, 2, "," * 25_000), (path, 3, "1,2,Books,CA,60,1,2025-06-01T00:00:00Z")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    bad = lt.quarantined_rows(lt.parse_sales_lines(lines)).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(2, "expected 7 fields, found 25001")]
    report = lt.sales_landing_report(lines).first()
    assert (report.data_lines, report.valid_lines, report.quarantined_lines) == (2, 1, 1)


def test_sales_lines_are_parsed_once(spark):
    plan = landing.ingest_sales_csv(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_wine_line_of_thirteen_fields_is_quarantined(spark):
    names = ";".join([*lt.WINE_MEASUREMENTS, lt.WINE_LABEL, "extra"])
    rows = [("raw/wine/a.csv", 1, names), ("raw/wine/a.csv", 2, ";".join(["1"] * 13))]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    assert lt.quarantined_rows(lt.parse_wine_lines(lines)).first().reason == "expected 12 fields, found 13"
