"""Unit-price bands.

A null price is ``unknown``; 75 and up is ``high``; 40 and up is ``mid``;
anything else, zero, negative prices and NaN included, is ``low``.

``price_band`` is the native form and the one jobs use: it compiles into the
surrounding whole-stage codegen.  ``price_band_udf`` (row-at-a-time Python)
and ``price_band_pandas`` (Arrow batches) exist for callers that extend the
rule in Python; all three give the same label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges, inclusive lower bounds: high from 75, mid from 40.
HIGH_FROM = 75.0
MID_FROM = 40.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_band(price: Column | str) -> Column:
    p = _col(price)
    return (
        F.when(p.isNull(), F.lit("unknown"))
        .when(F.isnan(p), F.lit("low"))
        .when(p >= F.lit(HIGH_FROM), F.lit("high"))
        .when(p >= F.lit(MID_FROM), F.lit("mid"))
        .otherwise(F.lit("low"))
    )


def _make_row_udf(high_from: float, mid_from: float):
    # Built inside a factory so the function pickles by value and the Python
    # workers need no copy of this package.
    def band(p):
        if p is None:
            return "unknown"
        if p != p:  # NaN
            return "low"
        if p >= high_from:
            return "high"
        if p >= mid_from:
            return "mid"
        return "low"

    return F.udf(band, "string")


def _make_pandas_udf(high_from: float, mid_from: float):
    def band(p):
        import numpy as np
        import pandas as pd

        values = p.to_numpy(dtype="float64", na_value=np.nan)
        # NaN fails both comparisons and lands in "low", as in the native rule.
        out = np.where(values >= high_from, "high", np.where(values >= mid_from, "mid", "low"))
        return pd.Series(out, index=p.index)

    import pandas as pd

    band.__annotations__ = {"p": pd.Series, "return": pd.Series}
    return F.pandas_udf(band, "string")


def price_band_udf(price: Column | str) -> Column:
    return _make_row_udf(HIGH_FROM, MID_FROM)(_col(price))


def price_band_pandas(price: Column | str) -> Column:
    """Arrow-batched form.  Null and NaN both arrive as NaN in pandas, so the
    null case is decided outside the batch function."""
    p = _col(price)
    banded = _make_pandas_udf(HIGH_FROM, MID_FROM)(p)
    return F.when(p.isNull(), F.lit("unknown")).otherwise(banded)
