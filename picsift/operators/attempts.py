"""Download attempts: deduplication, header profile and verdicts.

The fetch log can deliver an attempt more than once; copies are identical
and share ``attempt_id``.  Every report counts an attempt once, so the
first step is always :func:`distinct_attempts`.

Attempt order is ``(run_id, seq.source_idx, seq.query_idx, seq.page,
seq.pos, attempt_id)`` ascending with nulls first.  "First" is always the
minimum of that key, computed as a ``min`` over a struct so that Spark can
pre-aggregate on the map side: a URL that holds a large share of all rows
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picsift.functions.image_header import (
    checked_side,
    image_format_from_hex,
    jpeg_hop,
    jpeg_walk_from,
    raw_height,
    raw_width,
)

# JPEG marker hops taken with generated code before falling back to the
# interpreted walk; two cover an APP0 segment followed by the frame header.
JPEG_HOPS = 3
from picsift.functions.verdicts import fetch_failure, fetched_ok, source_verdict_reason

ATTEMPT_ORDER = ["run_id", "seq.source_idx", "seq.query_idx", "seq.page", "seq.pos", "attempt_id"]


def distinct_attempts(fetch_log: DataFrame) -> DataFrame:
    """One row per attempt_id (repeated deliveries are identical copies)."""
    return fetch_log.dropDuplicates(["attempt_id"])


def distinct_on(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """One row per attempt over a narrow projection that includes ``attempt_id``.

    Repeated deliveries are identical, so a plain ``distinct`` of the
    columns a report needs removes them: a hash aggregate with no buffers,
    shuffling only those columns.  Do not filter its result on a verdict
    computed from the header profile (the filter would be pushed below the
    distinct into the profile); use :func:`distinct_attempts` there.
    """
    return df.select(*cols).distinct()


def attempt_order(prefix: str = "") -> list[Column]:
    """Columns of the attempt order, named o0..o5 for use inside a struct."""
    return [F.col(prefix + c).alias(f"o{i}") for i, c in enumerate(ATTEMPT_ORDER)]


def with_profile(df: DataFrame, body: str = "body_head") -> DataFrame:
    """Add ``format``, ``width`` and ``height`` read from the body's header bytes.

    Each stage is its own projection: the hex text, the format, then one
    column per JPEG marker hop.  Every stage is referenced several times by
    the next, so Spark keeps them apart and computes each once per row, all
    in generated code.  Only a JPEG header not resolved within
    ``JPEG_HOPS`` hops continues in the interpreted ``aggregate`` walk.
    Place filters on the results above an aggregate (as the jobs here do):
    a filter pushed through these projections would copy them.
    """
    hx, fmt = F.col("_hx"), F.col("_fmt")
    staged = df.withColumn("_hx", F.hex(F.col(body))).withColumn("_fmt", image_format_from_hex(hx))
    staged = staged.withColumn("_p0", F.when(fmt == "jpeg", F.lit(2)))
    for k in range(JPEG_HOPS):
        staged = staged.withColumn(f"_p{k + 1}", jpeg_hop(hx, F.col(f"_p{k}")))
    last = F.col(f"_p{JPEG_HOPS}")
    done = (last < 0) | ((F.substring(hx, last * 2 + 1, 2) == "FF") & F.substring(hx, last * 2 + 3, 2).isin(
        "C0", "C1", "C2", "C3"))
    staged = staged.withColumn("_sof", F.when(done, last).otherwise(jpeg_walk_from(hx, last)))
    sof = F.col("_sof")
    staged = staged.withColumn("_w", raw_width(hx, fmt, sof)).withColumn("_h", raw_height(hx, fmt, sof))
    w, h = F.col("_w"), F.col("_h")
    return staged.select(
        *[F.col(c) for c in df.columns],
        fmt.alias("format"),
        checked_side(w, h).alias("width"),
        checked_side(h, w).alias("height"),
    )


def with_outcome(df: DataFrame) -> DataFrame:
    """Add the fetch outcome and the source's verdict.

    ``fetched_ok``: no transport error and status below 400.  ``reason``:
    'transport_error', 'http_error', or the validation reason of the
    source's profile ('ok' when accepted).  ``accepted``: reason is 'ok'.
    Expects the profile columns of :func:`with_profile`.
    """
    failure = fetch_failure("status", "error")
    reason = F.coalesce(failure, source_verdict_reason("source", "n_bytes", "width", "height"))
    return (
        df.withColumn("fetched_ok", fetched_ok("status", "error"))
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason") == "ok")
    )


def judged_attempts(fetch_log: DataFrame) -> DataFrame:
    """Distinct attempts with profile and outcome columns.

    The header is profiled before the deduplicating aggregate: the profile
    runs next to the scan, the shuffle carries width and height instead of
    header bytes, and filters on the verdict stop at the aggregate instead
    of copying the profile expression into the scan's filter.
    """
    return with_outcome(distinct_attempts(with_profile(fetch_log)))


def judged_rows(fetch_log: DataFrame) -> DataFrame:
    """Every log row, repeated deliveries included, with profile and outcome columns.

    For selections by minimum (first attempt, first accepted attempt), where
    an identical copy of a row cannot change the result: they skip the
    shuffle that deduplicating attempts costs.  Select from these rows with
    :func:`first_accepted_per_key`, not with a filter on the verdict.
    """
    return with_outcome(with_profile(fetch_log))


def first_accepted_per_key(
    judged: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]
) -> DataFrame:
    """Per key, ``cols`` of the accepted row first in ``order``; keys without one are dropped.

    Rejected rows sort after accepted ones inside the minimum, and the
    acceptance test runs on the aggregated rows.
    """
    ranked = [(~F.col("accepted")).alias("_rejected"), *order]
    best = first_per_key(judged, keys, ranked, [*cols, "accepted"])
    return best.where(F.col("accepted")).drop("accepted")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]
) -> DataFrame:
    """For each key, the values of ``cols`` from the row with the least ``order``.

    ``order`` columns must be aliased; the minimum of a struct compares its
    fields left to right with nulls first.  This is an aggregate, so partial
    aggregation runs before the shuffle.
    """
    packed = F.struct(*order, *[F.col(c).alias(f"v_{i}") for i, c in enumerate(cols)])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.v_{i}").alias(c) for i, c in enumerate(cols)])


def first_attempt_per_url(attempts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per (source, source_url), the listed columns of its first attempt in attempt order."""
    return first_per_key(attempts, ["source", "source_url"], attempt_order(), cols)
