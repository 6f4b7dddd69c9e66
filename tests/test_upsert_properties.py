"""Upserts against a plain-Python model of the merge, on random small tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators.upsert import upsert

KV = "k long, v string"
keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


def model_merge(target, source):
    src = list(dict.fromkeys(source))  # exact repeats count once
    by_key = {k: (k, v) for k, v in src if k is not None}
    target_keys = {k for k, _ in target if k is not None}
    out = [by_key.get(k, (k, v)) if k is not None else (k, v) for k, v in target]
    out += [(k, v) for k, v in src if k is None or k not in target_keys]
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(st.tuples(keys, values), max_size=8),
    source=st.lists(st.tuples(keys, values), max_size=6),
)
def test_upsert_matches_model(spark, target, source):
    src_distinct = set(source)
    per_key = Counter(k for k, _ in src_distinct if k is not None)
    if any(n > 1 for n in per_key.values()):
        return  # conflicting batches are rejected; covered elsewhere
    t = spark.createDataFrame(target, KV)
    s = spark.createDataFrame(source, KV)
    want = model_merge(target, source)
    for bound in (1_000_000, 0):
        got = Counter(tuple(r) for r in upsert(t, s, key="k", broadcast_max_rows=bound).collect())
        assert got == want
