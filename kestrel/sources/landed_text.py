"""Parse raw landed CSV lines into typed rows, with a quarantine for bad lines.

Input rows are ``(file_path, line_no, line)``: one text line of a landed file,
line 1 being the header.  Every check is a native expression (regular
expressions, ``from_csv`` and ``try_cast``), so parsing runs inside
whole-stage codegen with no Python in the loop, one pass per line.  Each line
gets either typed values or a ``reason``; valid rows and the quarantine are two
filters over the same parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import is_small

SALES_PREFIX = "raw/sales_csv/"
WINE_PREFIX = "raw/wine/"
# The header of a landed sales file.
SALES_HEADER = "order_id,item_id,category,country,price,quantity,ts"
SALES_FIELDS = ("order_id", "item_id", "category", "country", "price", "quantity", "ts")
# Wine measurement columns in table order, then the label.
WINE_MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
WINE_LABEL = "quality"

# One CSV field: a quoted run with doubled quotes inside, or unquoted text
# without quotes or commas.  Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
_QUOTED = r'"(?:[^"]|"")*+"'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
_DECIMAL_EXP = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)$"
_BOM = "\ufeff"


def strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, f"^{_BOM}", "")


def is_blank(c: Column) -> Column:
    return F.trim(c) == F.lit("")


def ds_of_path(path: Column) -> Column:
    """The date in a ``ds=YYYY-MM-DD`` folder of the path; null when absent."""
    return F.try_to_date(F.nullif(F.regexp_extract(path, r"ds=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), F.lit("")), "yyyy-MM-dd")


def _typed(text: Column, pattern: str, to: str) -> tuple[Column, Column]:
    """(value, ok): empty or null text is a valid null; other text must match
    ``pattern`` and convert."""
    empty = text.isNull()
    converted = F.when(text.rlike(pattern), text.try_cast(to))
    ok = empty | converted.isNotNull()
    return converted, ok


def _parse_sales(data: DataFrame, *keep: str) -> DataFrame:
    """Typed fields and ``reason`` for every row of ``data`` (one line each)."""
    line = F.col("line")
    n_fields = F.size(F.split(F.regexp_replace(line, _QUOTED, ""), ",", -1))
    schema = ", ".join(f"`{f}` string" for f in SALES_FIELDS)
    # Only lines of the right shape are parsed: the CSV parser aborts on very
    # wide ones.  As a generated column the parse is not repeated by filters.
    fitting = F.when(line.rlike(_WELL_FORMED) & (n_fields == len(SALES_FIELDS)), line)
    fields = F.from_csv(fitting, schema, {"escape": '"', "mode": "PERMISSIVE"})
    parsed = data.select(
        "file_path",
        "line_no",
        "line",
        *keep,
        line.rlike(_WELL_FORMED).alias("_well_formed"),
        n_fields.alias("_n_fields"),
        F.explode(F.array(fields)).alias("_f"),
    )
    f = {name: F.col(f"_f.{name}") for name in SALES_FIELDS}
    order_id, order_ok = _typed(f["order_id"], _INTEGER, "bigint")
    item_id, item_ok = _typed(f["item_id"], _INTEGER, "bigint")
    price, price_ok = _typed(f["price"], _DECIMAL, "double")
    quantity, quantity_ok = _typed(f["quantity"], _INTEGER, "int")
    ts, ts_ok = _typed(f["ts"], _ISO_TS, "timestamp")
    reason = (
        F.when(~F.col("_well_formed"), F.lit("unbalanced quotes"))
        .when(F.col("_n_fields") != len(SALES_FIELDS), F.concat(F.lit("expected 7 fields, found "), F.col("_n_fields").cast("string")))
        .when(~(order_ok & f["order_id"].isNotNull()), F.lit("order_id is not a 64-bit integer"))
        .when(~(item_ok & f["item_id"].isNotNull()), F.lit("item_id is not a 64-bit integer"))
        .when(~price_ok, F.lit("price is not a number"))
        .when(~quantity_ok, F.lit("quantity is not a 32-bit integer"))
        .when(~ts_ok, F.lit("ts is not an ISO-8601 time with zone"))
    )
    return parsed.select(
        "file_path",
        "line_no",
        "line",
        *keep,
        order_id.alias("order_id"),
        item_id.alias("item_id"),
        f["category"].alias("category"),
        f["country"].alias("country"),
        price.alias("price"),
        quantity.alias("quantity"),
        ts.alias("ts"),
        ds_of_path(F.col("file_path")).alias("ds"),
        reason.alias("reason"),
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Typed sale lines plus ``reason`` (null when the line is valid).

    Keeps lines of files under ``raw/sales_csv/``, drops each file's header
    (line 1) and blank lines.  A valid line has exactly seven comma-separated
    fields with double-quote quoting, 64-bit integer ids, and a price (with
    '.' as decimal point), 32-bit quantity and ISO-8601 time with 'Z' or an
    offset that are each empty or parse.  Empty fields are null; text keeps
    its case and spaces.  ``ds`` comes from the file's ``ds=`` folder.
    """
    data = lines.where(
        F.col("file_path").startswith(SALES_PREFIX) & (F.col("line_no") != 1) & ~is_blank(F.col("line"))
    )
    return _parse_sales(data)


SALES_OUTPUT = ("file_path", "line_no") + SALES_FIELDS + ("ds",)


def valid_rows(parsed: DataFrame, columns) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their file, line number, text and the first failed check."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", F.col("line").alias("text"), "reason")


def sales_landing_report(lines: DataFrame) -> DataFrame:
    """Per landed sales file: data, valid and quarantined line counts and
    whether line 1 is the expected header (a byte-order mark is ignored).

    One pass and one aggregation by file, partially aggregated on the map
    side, so a very large file does not load one reducer with raw lines.
    """
    sales = lines.where(F.col("file_path").startswith(SALES_PREFIX))
    is_header = F.col("line_no") == 1
    flagged = sales.select(
        "file_path",
        "line_no",
        "line",
        is_header.alias("_header"),
        (~is_header & ~is_blank(F.col("line"))).alias("_data"),
    )
    parsed = _parse_sales(flagged, "_header", "_data")
    per_file = parsed.groupBy("file_path").agg(
        F.count(F.when(F.col("_data"), F.lit(1))).alias("data_lines"),
        F.count(F.when(F.col("_data") & F.col("reason").isNull(), F.lit(1))).alias("valid_lines"),
        F.max(F.when(F.col("_header"), strip_bom(F.col("line")) == F.lit(SALES_HEADER))).alias("_header_ok"),
    )
    return per_file.select(
        "file_path",
        ds_of_path(F.col("file_path")).alias("ds"),
        "data_lines",
        "valid_lines",
        (F.col("data_lines") - F.col("valid_lines")).alias("quarantined_lines"),
        F.coalesce(F.col("_header_ok"), F.lit(False)).alias("header_ok"),
    )


def _wine_header_names(header_line: Column) -> Column:
    """Header fields with quotes removed, spaces turned into '_' and lower case."""
    return F.transform(
        F.split(strip_bom(header_line), ";", -1),
        lambda x: F.lower(F.regexp_replace(F.regexp_replace(F.trim(x), '"', ""), " ", "_")),
    )


def parse_wine_lines(lines: DataFrame, max_broadcast_files: int = 1_000_000) -> DataFrame:
    """Typed wine measurements plus ``reason`` (null when valid).

    Each file's header (line 1) names its columns, so a file may order them
    differently; names are normalised to underscores and lower case.  A valid
    data line and its header have exactly twelve ';'-separated fields, the
    eleven measurements empty or decimal numbers with '.' as point (exponents
    allowed) and quality empty or an integer.  Output types never depend on
    the data: eleven doubles and an int.

    Column positions are resolved once per file on the (small, broadcast)
    header side; the data side then works on plain column references, in
    stages, which keeps every generated method small.
    """
    wanted = WINE_MEASUREMENTS + (WINE_LABEL,)
    wine = lines.where(F.col("file_path").startswith(WINE_PREFIX))
    names = _wine_header_names(F.col("line"))
    headers = wine.where(F.col("line_no") == 1).select(
        "file_path",
        F.size(names).alias("_n_names"),
        *[F.array_position(names, F.lit(n)).cast("int").alias(f"_p_{n}") for n in wanted],
    )
    data = wine.where((F.col("line_no") != 1) & ~is_blank(F.col("line")))
    side = F.broadcast(headers) if is_small(headers, max_broadcast_files) else headers
    fields = F.split(F.col("line"), ";", -1)
    texts = data.join(side, "file_path", "left").select(
        "file_path",
        "line_no",
        "line",
        "_n_names",
        F.size(fields).alias("_n_fields"),
        *[F.col(f"_p_{n}") for n in wanted],
        *[
            F.nullif(F.when(F.col(f"_p_{n}") > 0, F.try_element_at(fields, F.col(f"_p_{n}"))), F.lit("")).alias(f"_t_{n}")
            for n in wanted
        ],
    )
    typed_cols, ok_cols = [], []
    for n in wanted:
        v, ok = _typed(F.col(f"_t_{n}"), _INTEGER if n == WINE_LABEL else _DECIMAL_EXP, "int" if n == WINE_LABEL else "double")
        typed_cols.append(v.alias(n))
        ok_cols.append(ok.alias(f"_ok_{n}"))
    missing_name = F.lit(False)
    for n in wanted:
        missing_name = missing_name | (F.col(f"_p_{n}") == 0)
    typed = texts.select(
        "file_path",
        "line_no",
        "line",
        "_n_names",
        "_n_fields",
        missing_name.alias("_missing_name"),
        *typed_cols,
        *ok_cols,
    )
    reason = (
        F.when(F.col("_n_names").isNull(), F.lit("file has no header"))
        .when(F.col("_missing_name"), F.lit("header lacks a wine column"))
        .when(
            (F.col("_n_fields") != len(wanted)) | (F.col("_n_names") != len(wanted)),
            F.concat(F.lit(f"expected {len(wanted)} fields, found "), F.greatest("_n_fields", "_n_names").cast("string")),
        )
    )
    for n in wanted:
        what = "an integer" if n == WINE_LABEL else "a decimal number"
        reason = reason.when(~F.col(f"_ok_{n}"), F.lit(f"{n} is not {what}"))
    return typed.select("file_path", "line_no", "line", *wanted, reason.alias("reason"))


WINE_OUTPUT = ("file_path", "line_no") + WINE_MEASUREMENTS + (WINE_LABEL,)


def _kind(text: Column) -> Column:
    """The narrowest type of one value: int, bigint, double, timestamp or string."""
    whole = text.rlike(_INTEGER)
    return (
        F.when(whole & text.try_cast("int").isNotNull(), "int")
        .when(whole & text.try_cast("bigint").isNotNull(), "bigint")
        .when(text.rlike(_DECIMAL_EXP), "double")
        .when(text.rlike(_ISO_TS) & text.try_cast("timestamp").isNotNull(), "timestamp")
        .otherwise("string")
    )


def _named_values(lines: DataFrame) -> DataFrame:
    """file_path, line_no, column_name and text of every field that a file should have.

    Fields are named by position.  Enclosing quotes are taken off; a missing or empty
    field has a null text, and surplus fields are left out.
    """
    sales = F.col("file_path").startswith(SALES_PREFIX)
    data = lines.where((sales | F.col("file_path").startswith(WINE_PREFIX)) & (F.col("line_no") != 1) & ~is_blank(F.col("line")))

    def fields(separator: str) -> Column:
        field = rf'{separator}("(?:[^"]|"")*+"(?={separator}|$)|[^{separator}]*+)'
        return F.regexp_extract_all(F.concat(F.lit(separator), "line"), F.lit(field), 1)

    def named(names: tuple[str, ...], values: Column) -> Column:
        one = (F.struct(F.lit(n).alias("column_name"), F.get(values, F.lit(k)).alias("raw")) for k, n in enumerate(names))
        return F.array(*one)

    split = data.select("file_path", "line_no", F.when(sales, fields(",")).otherwise(fields(";")).alias("_fields"))
    both = F.when(sales, named(SALES_FIELDS, F.col("_fields"))).otherwise(named((*WINE_MEASUREMENTS, WINE_LABEL), F.col("_fields")))
    quoted = F.col("raw").rlike('(?s)^".*"$') & (F.length("raw") > 1)
    bare = F.when(quoted, F.replace(F.expr("substring(raw, 2, length(raw) - 2)"), F.lit('""'), F.lit('"'))).otherwise(F.col("raw"))
    return split.select("file_path", "line_no", F.inline(both)).select(
        "file_path", "line_no", "column_name", F.nullif(bare, F.lit("")).alias("text")
    )


_WIDTHS = {"int": 1, "bigint": 2, "double": 3}


def schema_report(lines: DataFrame) -> DataFrame:
    """The type of every column in landed files, as their text shows it.

    ``inferred_type`` is the narrowest type that fits all values of a column, and
    ``likely_type`` the one that fits most: that of its numbers or its timestamps alone
    if they are more than half of the values, else string.  ``conflicts`` are the lines
    whose value doesn't fit the likely type.  A column without values is a string.

    Types are counted first, so that only the lines in conflict are gathered.
    """
    kinds = _named_values(lines).select("file_path", "line_no", "column_name", F.when(F.col("text").isNotNull(), _kind(F.col("text"))).alias("kind"))
    width = F.max(F.create_map(*(F.lit(x) for pair in _WIDTHS.items() for x in pair))[F.col("kind")])
    is_number, is_time = F.col("kind").isin(*_WIDTHS), F.col("kind") == "timestamp"
    column = ["file_path", "column_name"]
    counts = kinds.groupBy(*column).agg(
        F.count("kind").alias("n"), F.count_if(is_number).alias("numbers"), F.count_if(is_time).alias("times"), width.alias("width")
    )
    widest = F.element_at(F.array(*(F.lit(k) for k in _WIDTHS)), F.col("width"))
    n, numbers, times = F.col("n"), F.col("numbers"), F.col("times")
    types = counts.select(
        *column,
        F.when((n > 0) & (numbers == n), widest).when((n > 0) & (times == n), "timestamp").otherwise("string").alias("inferred_type"),
        F.when(2 * numbers > n, widest).when(2 * times > n, "timestamp").otherwise("string").alias("likely_type"),
    )
    side = F.broadcast(types) if is_small(types) else types
    fits = F.when(F.col("likely_type") == "timestamp", is_time).when(F.col("likely_type") == "string", F.lit(True)).otherwise(is_number)
    against = kinds.where("kind is not null").join(side, column).where(~fits)
    conflicts = against.groupBy(*column).agg(F.array_sort(F.collect_list("line_no")).alias("conflicts"))
    return types.join(conflicts, column, "left").select(
        *column, "inferred_type", "likely_type", F.coalesce("conflicts", F.array().cast("array<bigint>")).alias("conflicts")
    )
