"""Sketch-based reports stay within their stated errors of the exact values."""

from __future__ import annotations

from urllib.parse import urlsplit

import pandas as pd
import pytest

from picsift.plans import fetch_jobs


@pytest.fixture(scope="module")
def log(data_dir) -> pd.DataFrame:
    columns = ["attempt_id", "source", "source_url", "status", "error", "n_bytes"]
    return pd.read_parquet(f"{data_dir}/sf0.01/fetch_log.parquet", columns=columns)


def test_distinct_urls_within_two_percent(spark, data_dir, log):
    exact = log.groupby("source").source_url.nunique()
    got = {r.source: r.approx_urls for r in fetch_jobs.approx_distinct_urls_by_source(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[source] - n) <= 0.02 * n for source, n in exact.items())


def test_quantiles_within_one_percent_of_ranks(spark, data_dir, log):
    fetched = log.drop_duplicates("attempt_id")
    fetched = fetched[fetched.error.isna() & (fetched.status < 400) & fetched.n_bytes.notna()]
    rows = fetch_jobs.approx_image_size_quantiles(spark, f"{data_dir}/sf0.01").collect()
    assert {r.source for r in rows} == set(fetched.source)
    for r in rows:
        sizes = fetched[fetched.source == r.source].n_bytes
        assert r.n == len(sizes)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = (sizes < value).sum() + 1, (sizes <= value).sum()
            assert low <= high and low <= (q + 0.01) * r.n and high >= (q - 0.01) * r.n


def test_top_hosts_by_share(spark, data_dir, log):
    urls = log.drop_duplicates("attempt_id").source_url
    shares = urls.map(lambda url: (urlsplit(url).hostname or "").lower()).value_counts(normalize=True)
    got = {r.host: r.approx_share for r in fetch_jobs.approx_top_hosts(spark, f"{data_dir}/sf0.01").collect()}
    assert set(shares[shares >= 0.01].index) <= set(got) <= set(shares[shares >= 0.005].index)
    assert all(abs(share - shares[host]) <= max(0.001, 0.1 * shares[host]) for host, share in got.items())
