"""Operational reports over the download log.

Every report counts an attempt once (see ``distinct_attempts``) and groups
with ordinary aggregates, which Spark combines on the map side before the
shuffle, so hot keys such as a placeholder URL stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from picsift.functions.urls import url_host
from picsift.functions.verdicts import fetched_ok
from picsift.operators.stats import exact_percentiles, with_grand_total

MICROS = 1_000_000


def utc_date(ts: str):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / (86_400 * MICROS)).cast("int"))


def rejection_reasons_by_source(judged: DataFrame) -> DataFrame:
    """Attempts per source and reason ('transport_error', 'http_error', a verdict, 'ok')."""
    return judged.groupBy("source", "reason").agg(F.count("*").alias("n_attempts"))


def host_fetch_health(attempts: DataFrame) -> DataFrame:
    """Per image host: attempts, transport errors, HTTP errors, successes, mean latency."""
    transport = F.col("error").isNotNull() | F.col("status").isNull()
    http = ~transport & (F.col("status") >= 400)
    a = attempts.select(url_host("source_url").alias("host"), transport.alias("t"), http.alias("h"), "elapsed_ms")
    return a.groupBy("host").agg(
        F.count("*").alias("n_attempts"),
        F.count_if("t").alias("n_transport_errors"),
        F.count_if("h").alias("n_http_errors"),
        F.count_if(~F.col("t") & ~F.col("h")).alias("n_ok"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def run_summary(judged: DataFrame, first_success: DataFrame) -> DataFrame:
    """Per run: attempts, fetched, accepted, new images (first successes) and time span."""
    runs = judged.groupBy("run_id").agg(
        F.count("*").alias("n_attempts"),
        F.count_if("fetched_ok").alias("n_fetched_ok"),
        F.count_if("accepted").alias("n_accepted"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    new = first_success.groupBy("run_id").agg(F.count("*").alias("n_new"))
    out = runs.join(new, "run_id", "left")
    return out.select(
        "run_id", "n_attempts", "n_fetched_ok", "n_accepted",
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"), "first_fetched_at", "last_fetched_at",
    )


def daily_acceptance_trend(judged: DataFrame) -> DataFrame:
    """Attempts and accepted images per UTC fetch day and source (late rows count on their fetch day)."""
    return judged.groupBy(utc_date("fetched_at").alias("fetch_day"), "source").agg(
        F.count("*").alias("n_attempts"), F.count_if("accepted").alias("n_accepted")
    )


def late_log_rows(attempts: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Attempts logged more than ``lateness_seconds`` after they happened."""
    lag = F.unix_micros("logged_at") - F.unix_micros("fetched_at")
    return attempts.where(lag > lateness_seconds * MICROS).select(
        "attempt_id", "run_id", "fetched_at", "logged_at",
        F.floor(lag / MICROS).cast("bigint").alias("lag_seconds"),
    )


def top_retried_urls(attempts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most attempted URLs (ties by URL, binary order) with their successes."""
    per_url = attempts.groupBy("source_url").agg(
        F.count("*").alias("n_attempts"), F.count_if(fetched_ok()).alias("n_fetched_ok")
    )
    top = per_url.orderBy(F.col("n_attempts").desc(), F.col("source_url").asc()).limit(k)
    w = Window.orderBy(F.col("n_attempts").desc(), F.col("source_url").asc())
    return top.select(F.row_number().over(w).alias("rank"), "source_url", "n_attempts", "n_fetched_ok")


def size_sample(attempts: DataFrame) -> DataFrame:
    """Fetched attempts with a known body size."""
    return attempts.where(fetched_ok() & F.col("n_bytes").isNotNull()).select("source", "n_bytes")


# Upper percentiles reported for body sizes, by output column.
SIZE_QUANTILES = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}


def image_size_percentiles(attempts: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of body size per source."""
    out = exact_percentiles(size_sample(attempts), ["source"], "n_bytes", SIZE_QUANTILES)
    return out.select("source", F.col("n").cast("bigint").alias("n"),
                      *[F.col(c).cast("bigint").alias(c) for c in SIZE_QUANTILES])


def approx_image_size_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of body size per source from a mergeable quantile sketch.

    The rank error is at most n / accuracy.
    """
    qs = [float(q) for q in SIZE_QUANTILES.values()]
    agg = size_sample(attempts).groupBy("source").agg(
        F.count("*").alias("n"), F.percentile_approx("n_bytes", qs, accuracy).alias("qs")
    )
    return agg.select("source", "n", *[F.col("qs")[i].cast("bigint").alias(c) for i, c in enumerate(SIZE_QUANTILES)])


def approx_distinct_urls_by_source(fetch_log: DataFrame, rsd: float = 0.007) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs per source (repeated rows do not matter).

    The default precision (2^15 registers, standard error 0.57%) keeps the
    estimate within 2% of the exact count with a wide margin; each task
    ships one small sketch per source instead of its URLs.
    """
    return fetch_log.groupBy("source").agg(
        F.approx_count_distinct("source_url", rsd).cast("double").alias("approx_urls")
    )


def approx_top_hosts(attempts: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Hosts whose share of attempts is at least ``min_share``.

    Host counts are a combined aggregate (one row per host), so the shares
    are exact; the default threshold keeps every host at 1% or more and
    none under 0.5%.
    """
    per_host = attempts.groupBy(url_host("source_url").alias("host")).agg(F.count("*").alias("n"))
    shared = with_grand_total(per_host, "n", "total")
    return shared.select("host", (F.col("n") / F.col("total")).alias("approx_share")).where(
        F.col("approx_share") >= min_share
    )


# Declared content types and the format their bytes should have.
DECLARED_FORMATS = {
    "image/jpeg": "jpeg",
    "image/jpg": "jpeg",
    "image/png": "png",
    "image/webp": "webp",
    "image/gif": "gif",
}


def declared_type(content_type: str = "content_type"):
    """Media type of a Content-Type header: before any ';', trimmed, lower-cased."""
    return F.lower(F.trim(F.substring_index(F.col(content_type), ";", 1)))


def content_type_mismatches(profiled: DataFrame) -> DataFrame:
    """Fetched bodies whose declared type disagrees with the format read from their bytes.

    ``profiled`` holds distinct attempts with a ``format`` column.  A declared
    image type expects its format; any other type expects no image format.
    One row per source, declared type and sniffed format that disagree.
    """
    declared = declared_type()
    expected = F.lit(None).cast("string")
    for media, fmt in DECLARED_FORMATS.items():
        expected = F.when(declared == media, F.lit(fmt)).otherwise(expected)
    fetched = profiled.where(fetched_ok() & F.col("body_head").isNotNull())
    rows = fetched.select("source", declared.alias("declared_type"), F.col("format").alias("sniffed_format"),
                          expected.alias("expected"))
    bad = rows.where(~F.col("expected").eqNullSafe(F.col("sniffed_format")))
    return bad.groupBy("source", "declared_type", "sniffed_format").agg(F.count("*").alias("n_attempts"))


def refetch_queue(judged: DataFrame, manifest: DataFrame) -> DataFrame:
    """URLs that were attempted, never accepted and are not in the manifest, with their latest attempt.

    ``judged`` holds each attempt once, with its verdict.
    """
    keys = ["source", "source_url"]
    latest = F.max(F.struct("fetched_at", "attempt_id", "reason"))
    per_url = judged.groupBy(*keys).agg(
        F.count("*").alias("n_attempts"), latest.alias("last"), F.bool_or("accepted").alias("collected")
    )
    waiting = per_url.where("not collected").join(manifest.select(*keys).distinct(), keys, "left_anti")
    return waiting.select(
        *keys, "n_attempts", F.col("last.fetched_at").alias("last_fetched_at"), F.col("last.reason").alias("last_reason")
    )
