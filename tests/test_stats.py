"""Exact percentiles without gathering a group into one task, against a brute force."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from picsift.operators.stats import exact_percentiles

QS = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}


def _nearest_rank(values, q):
    ordered = sorted(values)
    n = len(ordered)
    rank = max(1, math.ceil(q * n - 1e-12))
    return ordered[rank - 1]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-5, 10**9)), min_size=1, max_size=200))
def test_matches_nearest_rank(spark, pairs):
    df = spark.createDataFrame(pairs, "g string, v bigint")
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in exact_percentiles(df, ["g"], "v", QS).collect()}
    for group in {g for g, _ in pairs}:
        values = [v for g, v in pairs if g == group]
        expected = (len(values), *[_nearest_rank(values, float(q)) for q in QS.values()])
        assert got[group] == expected


def test_many_equal_values(spark):
    df = spark.createDataFrame([("a", 7)] * 1000 + [("a", 8)], "g string, v bigint")
    row = exact_percentiles(df, ["g"], "v", QS).first()
    assert (row.n, row.p50, row.p90, row.p99) == (1001, 7, 7, 7)
