"""Descriptive statistics over measurement tables.

Each function but the exact quantiles is one aggregation pass: partial aggregates per
task, then a single tiny final step.  Correlations use Spark's numerically stable
co-moment aggregates and never divide by zero: a constant column or fewer
than two pairs gives null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _present(c: Column, is_floating: bool) -> Column:
    return c.isNotNull() & ~F.isnan(c) if is_floating else c.isNotNull()


def _is_floating(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


def summary_stats(df: DataFrame, col: str = "quality") -> DataFrame:
    """``total_rows`` (nulls included) and mean, min and max of ``col`` (nulls ignored)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.avg(col).alias(f"avg_{col}"),
        F.min(col).alias(f"min_{col}"),
        F.max(col).alias(f"max_{col}"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate over rows where both are non-null;
    null when either side is constant or there are fewer than two pairs, and
    clamped to [-1, 1] against rounding."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _pair_cols(df: DataFrame, x: str, y: str) -> tuple[Column, Column, Column]:
    ok = _present(F.col(x), _is_floating(df, x)) & _present(F.col(y), _is_floating(df, y))
    return ok, F.when(ok, F.col(x).cast("double")), F.when(ok, F.col(y).cast("double"))


def correlation(df: DataFrame, x: str = "alcohol", y: str = "quality", name: str | None = None) -> DataFrame:
    """One row: the correlation of ``x`` and ``y`` over rows where both are
    present (neither null nor NaN)."""
    _, xs, ys = _pair_cols(df, x, y)
    return df.agg(pearson(xs, ys).alias(name or f"{x}_{y}_corr"))


def binned_average(df: DataFrame, x: str = "alcohol", y: str = "quality") -> DataFrame:
    """Unit-wide bins of ``x`` (rounded down) with the mean ``y`` and the row
    count, in bin order with the null bin first.  NaN ``x`` belongs to no bin."""
    keep = df.where(~F.isnan(F.col(x)) | F.col(x).isNull()) if _is_floating(df, x) else df
    return (
        keep.groupBy(F.floor(F.col(x)).alias(f"{x}_bin"))
        .agg(F.avg(y).alias(f"avg_{y}"), F.count(F.lit(1)).alias("count_wines"))
        .orderBy(F.col(f"{x}_bin").asc_nulls_first())
    )


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``present`` (neither null nor NaN), ``missing`` and
    the mean, min and max of present values as doubles.  All columns are
    profiled in a single pass; the wide result is unpivoted with ``stack``."""
    aggs = []
    for c in cols:
        ok = _present(F.col(c), _is_floating(df, c))
        v = F.when(ok, F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__present"),
            F.count(F.lit(1)).alias(f"{c}__rows"),
            F.avg(v).alias(f"{c}__mean"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__present`, `{c}__rows` - `{c}__present`, `{c}__mean`, `{c}__min`, `{c}__max`" for c in cols
    )
    return wide.selectExpr(f"stack({len(cols)}, {parts}) AS (column_name, present, missing, mean, min, max)")


def correlations_with(df: DataFrame, cols: Sequence[str], target: str = "quality") -> DataFrame:
    """One row per column: ``pairs`` with both it and ``target`` present and
    their correlation over those pairs, all in one aggregation pass."""
    aggs = []
    for c in cols:
        ok, xs, ys = _pair_cols(df, c, target)
        aggs += [F.count(F.when(ok, F.lit(1))).alias(f"{c}__pairs"), pearson(xs, ys).alias(f"{c}__corr")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__pairs`, `{c}__corr`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {parts}) AS (column_name, pairs, corr)")


def _values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name and value for every present value of ``cols``."""
    parts = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {parts}) AS (column_name, value)").where("value IS NOT NULL AND NOT isnan(value)")


def ks_distances(left: DataFrame, right: DataFrame, cols: Sequence[str], ranges: int = 200) -> DataFrame:
    """column_name and ks_distance, the largest difference between the shares of
    both tables' present values that are at most x, over all x (the two-sample
    Kolmogorov-Smirnov statistic).  Columns without values on a side are absent.

    Equal values are counted first.  The running counts are then taken in about
    ``ranges`` ranges of values per column, each starting from the totals of the
    ranges below it, so that no task holds a whole column.  The bounds only
    balance the work: the distance is exact for any of them.
    """
    sides = _values(left, cols).withColumn("side", F.lit(0)).union(_values(right, cols).withColumn("side", F.lit(1)))
    counts = sides.groupBy("column_name", "value").agg(
        F.count_if(F.col("side") == 0).alias("l"), F.count_if(F.col("side") == 1).alias("r")
    )
    shares = [k / ranges for k in range(1, ranges)]
    bounds = left.sparkSession.createDataFrame(
        counts.groupBy("column_name").agg(F.percentile_approx("value", shares).alias("bounds")).collect(),
        "column_name string, bounds array<double>",
    )
    placed = counts.join(F.broadcast(bounds), "column_name").select(
        "column_name", "value", "l", "r", F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("range")
    )
    own = Window.partitionBy("column_name")
    below = own.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("column_name", "range").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    starts = totals.select(
        "column_name",
        "range",
        *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in "lr"),
        *(F.sum(c).over(own).alias(f"{c}_all") for c in "lr"),
    ).where("l_all > 0 AND r_all > 0")
    upto = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("column_name", "range", *(F.sum(c).over(upto).alias(c) for c in "lr"))
    gap = F.abs((F.col("l") + F.col("l_below")) / F.col("l_all") - (F.col("r") + F.col("r_below")) / F.col("r_all"))
    return running.join(F.broadcast(starts), ["column_name", "range"]).groupBy("column_name").agg(F.max(gap).alias("ks_distance"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> dict[str, list[float]]:
    """Exact quantiles of several columns, linearly interpolated between neighbours.

    With n values in ascending order, numbered from 0, the quantile for p lies at
    position p * (n - 1).  Nulls and NaNs are no values; a column without values has
    no quantiles and is absent from the result.

    Approximate percentiles first bracket each wanted position closely.  Then only the
    different values inside a bracket are counted and put in order, about a
    ``2 / accuracy`` share of all values, so no task sorts a whole column.
    """
    values = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in cols]
    numbers = df.select(*values)
    counts = numbers.agg(*(F.count(c).alias(c) for c in cols)).first()
    counted = {c: counts[c] for c in cols if counts[c]}
    if not counted:
        return {}

    def edges(n: int) -> list[float]:
        slack = 2 / accuracy + 2 / n  # the estimate's error, and the next value
        return [e for p in probs for e in (max(0.0, p - slack), min(1.0, p + slack))]

    rough = numbers.agg(*(F.percentile_approx(c, edges(n), accuracy).alias(c) for c, n in counted.items())).first()
    # For each bracket: how many values lie below it, and the values inside with their counts.
    brackets = [(c, k, rough[c][2 * k], rough[c][2 * k + 1]) for c in counted for k in range(len(probs))]
    below = numbers.agg(*(F.count(F.when(F.col(c) < low, 1)).alias(f"{k}_{c}") for c, k, low, _ in brackets)).first()
    inside = F.array(
        *(
            F.when((F.col(c) >= low) & (F.col(c) <= high), F.struct(F.lit(n).alias("bracket"), F.col(c).cast("double").alias("value")))
            for n, (c, _, low, high) in enumerate(brackets)
        )
    )
    held = numbers.select(F.explode(F.array_compact(inside)).alias("v")).groupBy("v.bracket", "v.value").agg(F.count("*").alias("n"))
    place = F.sum("n").over(Window.partitionBy("bracket").orderBy("value"))
    wanted = []
    for n, (c, k, _, _) in enumerate(brackets):
        at = probs[k] * (counted[c] - 1)
        for side in {math.floor(at), math.ceil(at)}:
            wanted.append((n, side, side - below[f"{k}_{c}"]))
    ranks = F.broadcast(df.sparkSession.createDataFrame(wanted, "bracket int, side long, rank long"))
    found = (
        held.withColumn("upto", place)
        .join(ranks, "bracket")
        .where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n")))
        .select("bracket", "side", "value")
        .collect()
    )  # two values for each quantile
    ends = {(r["bracket"], r["side"]): r["value"] for r in found}
    out: dict[str, list[float]] = {c: [] for c in counted}
    for n, (c, k, _, _) in enumerate(brackets):
        at = probs[k] * (counted[c] - 1)
        low, high = ends[n, math.floor(at)], ends[n, math.ceil(at)]
        out[c].append(low + (high - low) * (at - math.floor(at)))
    return out


def far_outliers(df: DataFrame, cols: Sequence[str], key: str, reach: float = 3.0, tolerance: float = 1e-9) -> DataFrame:
    """One row for each value more than ``reach`` times the interquartile range beyond
    the quartiles of its column: key, column_name, value and both bounds.

    Rows equal in ``key`` are copies and count once.
    """
    once = df.select(key, *cols).dropDuplicates([key]).persist(StorageLevel.DISK_ONLY)
    try:
        quartiles = exact_quantiles(once, cols, (0.25, 0.75))
    finally:
        once.unpersist()
    judged = []
    for c, (q1, q3) in quartiles.items():
        low, high = q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)
        v = F.col(c).cast("double")
        outside = ~F.isnan(v) & ((v < low - tolerance) | (v > high + tolerance))
        row = F.struct(F.lit(c).alias("column_name"), v.alias("value"), F.lit(low).alias("lower_bound"), F.lit(high).alias("upper_bound"))
        judged.append(F.when(outside, row))
    if not judged:
        number = F.lit(None).cast("double")
        names = ("value", "lower_bound", "upper_bound")
        return df.limit(0).select(key, F.lit("").alias("column_name"), *(number.alias(n) for n in names))
    # Copies of a row give equal rows here, which are few.
    return df.select(key, F.inline(F.array_compact(F.array(*judged)))).distinct()
