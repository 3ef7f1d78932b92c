"""Properties of the three-way merge on generated target and source sets."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.operators.dimension import MATCHED, MISSING, PRODUCT_SCHEMA, merge_branches

T0 = dt.datetime(2025, 1, 1)
keys = st.one_of(st.none(), st.integers(min_value=1, max_value=8))


def _rows(ids, tag):
    return [(i, k, dt.date(2020, 1, 1), T0, 1, f"{tag}{i}", "SE", i * 10, "active")
            for i, k in enumerate(ids)]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(keys, max_size=6).map(lambda ks: [k for k in dict.fromkeys(ks)] + [None] * ks.count(None)),
       source=st.lists(keys, max_size=6))
def test_merge_keeps_everything_and_flags_what_is_gone(spark, target, source):
    source = [k for k in dict.fromkeys(source) if k is not None] + [None] * source.count(None)
    t = spark.createDataFrame(_rows(target, "t"), PRODUCT_SCHEMA)
    s = spark.createDataFrame(_rows(source, "s"), PRODUCT_SCHEMA)
    out = merge_branches(t, s).collect()
    source_keys = {k for k in source if k is not None}
    assert len(out) == len(source) + sum(1 for k in target if k is None or k not in source_keys)
    from_source = [r for r in out if r.branch != MISSING]
    assert sorted(r.productname for r in from_source) == sorted(f"s{i}" for i in range(len(source)))
    for r in out:
        if r.branch == MISSING:
            assert r.status == "not in bronze source anymore" and r.productname.startswith("t")
        if r.branch == MATCHED:
            assert r.productid in set(target) and r.status == "active"
    merged_keys = {r.productid for r in out if r.productid is not None}
    assert merged_keys == {k for k in target + source if k is not None}
