"""Download URLs on the executors with a timeout and per-host pacing.

Each distinct URL is fetched once.  Rows are hash-partitioned by
``(host, pmod(xxhash64(url), connections_per_host))``: all URLs of one host
land in at most ``connections_per_host`` partitions, and each partition is
fetched sequentially by one task that waits ``delay_s`` between requests to
the same host.  A host's request rate is therefore bounded across the whole
cluster, while different hosts are fetched in parallel.

Fetching is a side effect inside a lazy, retrying engine: write the result
once (:func:`fetch_to_table`) and derive everything else from the written
table; keep speculative execution off for these jobs.  A failure affects
only its own row (``error`` is set, ``status`` may be null).

The transport is any picklable callable ``(url, timeout_s) -> Response``.
:class:`UrllibTransport` uses the standard library; tests pass a fake.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picsift.functions.urls import url_host

#: All that a GET over http(s) needs: no handler for local files or ftp.
WEB_HANDLERS = (
    urllib.request.ProxyHandler,
    urllib.request.HTTPHandler,
    urllib.request.HTTPSHandler,
    urllib.request.HTTPRedirectHandler,
    urllib.request.HTTPDefaultErrorHandler,
    urllib.request.HTTPErrorProcessor,
    urllib.request.UnknownHandler,
)
#: Responses are passed on once their bodies add up to this many bytes.
EMIT_BYTES = 64 << 20

FETCH_SCHEMA = (
    "source_url string, host string, status int, error string, content binary, "
    "n_bytes bigint, fetched_at timestamp, elapsed_ms int"
)


@dataclass(frozen=True)
class Response:
    status: int | None
    error: str | None
    content: bytes | None


class UrllibTransport:
    """HTTP GET with the standard library; one opener per task.

    Only http and https URLs are opened, redirects included.  A body of more
    than ``max_bytes`` is a failure, never a cut body.
    """

    def __init__(self, user_agent: str = "picsift-fetcher/0.1", max_bytes: int | None = None):
        self.user_agent = user_agent
        self.max_bytes = max_bytes
        self._opener = None

    def __getstate__(self):
        return {"user_agent": self.user_agent, "max_bytes": self.max_bytes}

    def __setstate__(self, state):
        self.__init__(**state)

    def __call__(self, url: str, timeout_s: float) -> Response:
        if self._opener is None:
            self._opener = urllib.request.OpenerDirector()
            for handler in WEB_HANDLERS:
                self._opener.add_handler(handler())
            self._opener.addheaders = [("User-Agent", self.user_agent)]
        try:
            with self._opener.open(url, timeout=timeout_s) as reply:
                return self._answer(reply.status, reply)
        except urllib.error.HTTPError as exc:
            return self._answer(exc.code, exc) if exc.fp else Response(exc.code, None, None)
        except Exception as exc:  # transport failures become the row's error
            return Response(None, f"{type(exc).__name__}: {exc}", None)

    def _answer(self, status: int, reply) -> Response:
        if self.max_bytes is None:
            return Response(status, None, reply.read())
        body = reply.read(self.max_bytes + 1)
        if len(body) > self.max_bytes:
            return Response(None, f"body larger than {self.max_bytes} bytes", None)
        return Response(status, None, body)


def _fetch_batches(transport: Callable[[str, float], Response], timeout_s: float, delay_s: float, emit_bytes: int = EMIT_BYTES):
    """Answers for batches of ``source_url`` and ``host``; any further columns are passed on with their rows."""
    out_schema = pa.schema(
        [
            ("source_url", pa.string()), ("host", pa.string()), ("status", pa.int32()), ("error", pa.string()),
            ("content", pa.binary()), ("n_bytes", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
            ("elapsed_ms", pa.int32()),
        ]
    )

    def emit(cols: dict[str, list], rows: pa.RecordBatch) -> pa.RecordBatch:
        carried = [name for name in rows.schema.names if name not in cols]
        arrays = [pa.array(cols[n], out_schema.field(n).type) for n in out_schema.names]
        return pa.RecordBatch.from_arrays(arrays + [rows[name] for name in carried], out_schema.names + carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_request: dict[str, float] = {}
        for batch in batches:
            cols: dict[str, list] = {name: [] for name in out_schema.names}
            held = sent = 0
            for url, host in zip(batch.column("source_url").to_pylist(), batch.column("host").to_pylist()):
                wait = last_request.get(host, 0.0) + delay_s - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                started = time.time()
                tick = time.monotonic()
                try:
                    reply = transport(url, timeout_s)
                except Exception as exc:  # a broken transport fails only this row
                    reply = Response(None, f"{type(exc).__name__}: {exc}", None)
                last_request[host] = time.monotonic()
                cols["source_url"].append(url)
                cols["host"].append(host)
                cols["status"].append(reply.status)
                cols["error"].append(reply.error)
                cols["content"].append(reply.content)
                cols["n_bytes"].append(None if reply.content is None else len(reply.content))
                cols["fetched_at"].append(int(started * 1_000_000))
                cols["elapsed_ms"].append(int((time.monotonic() - tick) * 1000))
                held += len(reply.content or b"")
                if held >= emit_bytes:
                    n = len(cols["source_url"])
                    yield emit(cols, batch.slice(sent, n))
                    cols, held, sent = {name: [] for name in out_schema.names}, 0, sent + n
            yield emit(cols, batch.slice(sent))

    return run


def fetch_urls(
    candidates: DataFrame,
    transport: Callable[[str, float], Response] | None = None,
    timeout_s: float = 15.0,
    delay_s: float = 0.0,
    connections_per_host: int = 1,
    num_partitions: int | None = None,
    url_col: str = "source_url",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One response row per distinct URL: status, error, content, n_bytes, fetched_at, elapsed_ms.

    With ``carry``, ``wanted_by`` lists the distinct values that the URL's
    rows have in these columns, so that no join has to move the bodies later.
    """
    transport = transport or UrllibTransport()
    urls = candidates.withColumn("source_url", F.col(url_col)).where(F.col("source_url").isNotNull())
    schema = T.StructType.fromDDL(FETCH_SCHEMA)
    if carry:
        urls = urls.groupBy("source_url").agg(F.collect_set(F.struct(*carry)).alias("wanted_by"))
        schema = schema.add(urls.schema["wanted_by"])
    else:
        urls = urls.select("source_url").distinct()
    urls = urls.withColumn("host", F.coalesce(url_host("source_url"), F.lit("")))
    salt = F.pmod(F.xxhash64("source_url"), F.lit(connections_per_host))
    keys = [F.col("host"), salt]
    spread = urls.repartition(num_partitions, *keys) if num_partitions else urls.repartition(*keys)
    return spread.mapInArrow(_fetch_batches(transport, timeout_s, delay_s), schema)


def fetch_to_table(candidates: DataFrame, path: str, **options) -> DataFrame:
    """Fetch once, write the responses to ``path`` and return the written table."""
    fetch_urls(candidates, **options).write.mode("overwrite").parquet(path)
    return candidates.sparkSession.read.parquet(path)


def replay_fetches(candidates: DataFrame, recorded: DataFrame, url_col: str = "source_url") -> DataFrame:
    """Responses taken from a recorded table instead of the network (a left join on the URL).

    ``recorded`` has the columns of :data:`FETCH_SCHEMA` without ``host``;
    URLs never recorded come back with the error 'not_recorded'.
    """
    urls = candidates.select(F.col(url_col).alias("source_url")).where(F.col("source_url").isNotNull()).distinct()
    out = urls.join(recorded, "source_url", "left")
    return out.select(
        "source_url", F.coalesce(url_host("source_url"), F.lit("")).alias("host"), "status",
        F.when(F.col("status").isNull() & F.col("error").isNull(), F.lit("not_recorded"))
        .otherwise(F.col("error")).alias("error"),
        "content", "n_bytes", "fetched_at", "elapsed_ms",
    )
