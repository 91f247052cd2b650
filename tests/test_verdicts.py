"""Validation limits: each limit itself passes, one step beyond fails."""

from __future__ import annotations

import pytest

from picsift.functions.verdicts import BASIC, STRICT, verdict_reason

# n_bytes, width, height (None: undecodable), strict reason, basic reason.
CASES = [
    (1023, 400, 300, "too_few_bytes", "too_few_bytes"),
    (1024, 300, 300, "too_few_bytes", "ok"),
    (4999, None, None, "too_few_bytes", "undecodable"),
    (5000, None, None, "undecodable", "undecodable"),
    (5000, 399, 300, "too_small", "ok"),
    (5000, 400, 299, "too_small", "too_small"),
    (5000, 400, 300, "ok", "ok"),
    (5000, 1200, 400, "ok", "ok"),
    (5000, 1201, 400, "bad_aspect", "ok"),
    (5000, 600, 2000, "ok", "ok"),
    (5000, 600, 2001, "bad_aspect", "ok"),
    (None, 1000, 1000, "too_few_bytes", "too_few_bytes"),
]


@pytest.mark.parametrize("n_bytes,width,height,strict,basic", CASES)
def test_limits(spark, n_bytes, width, height, strict, basic):
    df = spark.createDataFrame([(n_bytes, width, height)], "n_bytes bigint, width int, height int")
    row = df.select(verdict_reason(STRICT).alias("s"), verdict_reason(BASIC).alias("b")).first()
    assert (row.s, row.b) == (strict, basic)
