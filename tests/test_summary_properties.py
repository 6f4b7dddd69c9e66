"""The two-stage revenue summary against a plain-Python computation on random rows."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import retail

SALES = "order_id long, item_id long, category string, country string, price double, quantity int, ts timestamp"
TS = dt.datetime(2025, 6, 1)

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.sampled_from(["Books", "books", "Games"])),
        st.sampled_from(["CA", "US"]),
        st.one_of(st.none(), st.sampled_from([51.25, 60.0, 99.99, float("nan")])),
        st.one_of(st.none(), st.integers(-1, 5)),
    ),
    max_size=12,
)


def model(rows):
    groups = defaultdict(lambda: {"orders": set(), "units": None, "rev": None})
    for oid, cat, cty, price, qty in rows:
        g = groups[(cty, cat)]
        if oid is not None:
            g["orders"].add(oid)
        if qty is not None:
            g["units"] = (g["units"] or 0) + qty
        if price is not None and qty is not None:
            g["rev"] = (g["rev"] or 0.0) + price * qty
    return {k: (len(g["orders"]), g["units"], g["rev"]) for k, g in groups.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_revenue_summary_matches_model(spark, rows):
    df = spark.createDataFrame([(o, i, c, k, p, q, TS) for i, (o, c, k, p, q) in enumerate(rows)], SALES)
    got = {(r.country, r.category): (r.orders, r.units, r.revenue) for r in retail.revenue_summary(df).collect()}
    want = model(rows)
    assert got.keys() == want.keys()
    for k, (orders, units, rev) in want.items():
        g_orders, g_units, g_rev = got[k]
        assert (g_orders, g_units) == (orders, units)
        if rev is None:
            assert g_rev is None
        elif math.isnan(rev):
            assert math.isnan(g_rev)
        else:
            assert abs(g_rev - round(rev, 2)) < 0.006
