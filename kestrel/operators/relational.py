"""General relational operators: projection, cleaning filters, lookups, counts and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows and about as
# many bytes; larger ones take a shuffle join, where adaptive execution can
# still split skewed keys.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project to ``cols`` and drop rows holding a null, or a NaN in a floating column."""
    return df.select(*cols).na.drop(how="any")


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep whole rows whose ``cols`` are all present: not null and, for
    floating columns, not NaN."""
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if df.schema[c].dataType.typeName() in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.where(cond)


def clean_measurements(
    df: DataFrame, label: str = "quality", positive: Sequence[str] = ("alcohol", "ph")
) -> DataFrame:
    """Keep rows with a label and strictly positive measurements (NaN passes,
    as it orders above every number)."""
    cond = F.col(label).isNotNull()
    for c in positive:
        cond = cond & (F.col(c) > F.lit(0))
    return df.where(cond)


def screen(
    df: DataFrame,
    above: Mapping[str, float] | None = None,
    below: Mapping[str, float] | None = None,
    by: str = "quality",
    then: str = "sample_id",
) -> DataFrame:
    """Whole rows inside strict bounds, ordered by ``by`` descending, nulls last.

    ``then``, if there is such a column, orders rows equal in ``by``, so that the
    rows of one frequent value are sorted in several tasks.
    """
    above = {"citric_acid": 0.5} if above is None else above
    below = {"volatile_acidity": 0.4} if below is None else below
    cond = F.lit(True)
    for c, v in above.items():
        cond = cond & (F.col(c) > F.lit(float(v)))
    for c, v in below.items():
        cond = cond & (F.col(c) < F.lit(float(v)))
    ties = [F.col(then)] if then in df.columns else []
    return df.where(cond).orderBy(F.col(by).desc_nulls_last(), *ties)


def is_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Both are summed where the rows are; strings count in full, other values as
    eight bytes.
    """
    text = [F.octet_length(c) for c, kind in df.dtypes if kind in ("string", "binary")]
    size = sum((F.coalesce(n, F.lit(0)) for n in text), F.lit(8 * len(df.columns)))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size.cast("long"))).first()
    return rows <= max_rows and (total or 0) <= max_bytes


def lookup_left(
    fact: DataFrame, dim: DataFrame, on: str = "category", max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Left outer equi-join of a fact table to a dimension; the key comes once,
    first, and unmatched facts get nulls.

    The dimension is broadcast, so the fact side never shuffles, but only after
    its size is checked; a dimension over the bound takes a shuffle join.
    """
    side = F.broadcast(dim) if is_small(dim, max_broadcast_rows) else dim
    return fact.join(side, on=on, how="left")


def count_by(df: DataFrame, key: str, name: str = "cnt") -> DataFrame:
    """Row count per value of ``key``, in key order with null first."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(key).asc_nulls_first())


def sort_rows(df: DataFrame, by: str, descending: bool = False) -> DataFrame:
    c = F.col(by)
    return df.orderBy(c.desc_nulls_last() if descending else c.asc_nulls_first())


def top_k(df: DataFrame, by: str = "ts", k: int = 5, tiebreak: Sequence[str] = ("item_id",)) -> DataFrame:
    """The ``k`` rows latest in ``by`` (nulls after all others), ties broken by
    ``tiebreak`` ascending.  Sort and limit stay adjacent so Spark plans a
    per-task top-k (TakeOrderedAndProject) rather than a global sort."""
    order = [F.col(by).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tiebreak]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    return df.limit(n)


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Cache a table that several later jobs reuse and fill the cache by counting.
    The caller releases it with ``unpersist`` when done."""
    cached = df.cache()
    return cached, cached.count()


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a session view and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
