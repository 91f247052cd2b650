"""Fetch outcome split and image validation over download attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picsift.functions.verdicts import BASIC, STRICT, Limits, fetched_ok, verdict_reason
from picsift.operators.attempts import distinct_attempts, distinct_on, with_profile


def fetch_ok_filter(fetch_log: DataFrame) -> DataFrame:
    """One row per attempt: ``ok`` when a body came back, else a reason.

    ``reason`` is 'transport_error' (error set or no status) or
    'http_<status>' such as 'http_404'; null when ok (so 204 passes).
    """
    a = distinct_on(fetch_log, ["attempt_id", "status", "error"])
    ok = fetched_ok("status", "error")
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("error").isNotNull() | F.col("status").isNull(), F.lit("transport_error"))
        .otherwise(F.concat(F.lit("http_"), F.col("status").cast("string")))
    )
    return a.select("attempt_id", ok.alias("ok"), reason.alias("reason"))


def image_profile(fetch_log: DataFrame) -> DataFrame:
    """Format and pixel size of every attempt whose body head was recorded."""
    a = distinct_attempts(fetch_log).where(F.col("body_head").isNotNull())
    return with_profile(a).select("attempt_id", "format", "width", "height", "n_bytes")


def validate(fetch_log: DataFrame, limits: Limits) -> DataFrame:
    """Verdict of ``limits`` for every fetched attempt."""
    a = distinct_attempts(with_profile(fetch_log)).where(fetched_ok("status", "error"))
    reason = verdict_reason(limits, "n_bytes", "width", "height")
    return a.withColumn("reason", reason).select(
        "attempt_id",
        "source",
        "n_bytes",
        "width",
        "height",
        "reason",
        (F.col("reason") == "ok").alias("ok"),
    )


def validate_strict(fetch_log: DataFrame) -> DataFrame:
    """Strict verdict: 5000 bytes, decodable, 400 x 300, aspect within 0.3 .. 3."""
    return validate(fetch_log, STRICT)


def validate_basic(fetch_log: DataFrame) -> DataFrame:
    """Basic verdict: 1024 bytes, decodable, both sides at least 300."""
    return validate(fetch_log, BASIC)
