"""The fetcher: one row per distinct URL, per-row failures, per-host pacing."""

from __future__ import annotations

import io
import time

import pyarrow as pa

from picsift.sources.fetch import Response, UrllibTransport, _fetch_batches, fetch_urls, replay_fetches


class FakeTransport:
    """Made-up responses: 'bad' URLs raise, 'missing' ones answer 404."""

    def __call__(self, url: str, timeout_s: float) -> Response:
        if "bad" in url:
            raise OSError("connection reset")
        if "missing" in url:
            return Response(404, None, b"nope")
        return Response(200, None, url.encode("utf-8"))


def test_each_url_once_and_failures_stay_in_their_row(spark):
    urls = ["https://a.example/1.jpg", "https://a.example/1.jpg", "https://b.example/bad.jpg",
            "https://c.example/missing.jpg", None]
    df = spark.createDataFrame([(u,) for u in urls], "source_url string")
    got = {r.source_url: r for r in fetch_urls(df, FakeTransport(), connections_per_host=2).collect()}
    assert set(got) == {"https://a.example/1.jpg", "https://b.example/bad.jpg", "https://c.example/missing.jpg"}
    assert got["https://a.example/1.jpg"].status == 200 and got["https://a.example/1.jpg"].n_bytes == 23
    assert got["https://b.example/bad.jpg"].status is None and "connection reset" in got["https://b.example/bad.jpg"].error
    assert got["https://c.example/missing.jpg"].status == 404
    assert got["https://a.example/1.jpg"].host == "a.example"


def test_pacing_spaces_requests_to_one_host(spark):
    df = spark.createDataFrame([(f"https://slow.example/{i}.jpg",) for i in range(4)], "source_url string")
    start = time.monotonic()
    rows = fetch_urls(df, FakeTransport(), delay_s=0.3, num_partitions=2).collect()
    assert len(rows) == 4
    assert time.monotonic() - start >= 0.9


def test_replay_from_recorded_table(spark):
    recorded = spark.createDataFrame(
        [("https://a.example/1.jpg", 200, None, b"x", 1, None, 5)],
        "source_url string, status int, error string, content binary, n_bytes bigint, fetched_at timestamp, "
        "elapsed_ms int",
    )
    df = spark.createDataFrame([("https://a.example/1.jpg",), ("https://a.example/2.jpg",)], "source_url string")
    got = {r.source_url: (r.status, r.error) for r in replay_fetches(df, recorded).collect()}
    assert got == {"https://a.example/1.jpg": (200, None), "https://a.example/2.jpg": (None, "not_recorded")}


def test_only_web_urls_are_opened(tmp_path):
    secret = tmp_path / "local.txt"
    secret.write_text("made up for the test")
    for url in (f"file://{secret}", "ftp://127.0.0.1/x", "data:,x"):
        reply = UrllibTransport()(url, 1.0)
        assert reply.status is None and reply.content is None and reply.error


def test_oversized_bodies_are_failures():
    transport = UrllibTransport(max_bytes=10)
    assert transport._answer(200, io.BytesIO(b"x" * 10)).content == b"x" * 10
    reply = transport._answer(200, io.BytesIO(b"x" * 11))
    assert reply.content is None and reply.status is None and "larger" in reply.error


def test_large_bodies_are_passed_on_in_parts():
    urls = [f"https://a.example/{i}" for i in range(7)]
    batch = pa.RecordBatch.from_pydict({"source_url": urls, "host": ["a.example"] * 7})
    parts = list(_fetch_batches(FakeTransport(), 1.0, 0.0, emit_bytes=38)(iter([batch])))
    assert [part.num_rows for part in parts] == [2, 2, 2, 1]
    assert [u for part in parts for u in part["source_url"].to_pylist()] == urls
