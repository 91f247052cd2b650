"""Fetch outcomes and image validation verdicts as Column expressions.

Two validation profiles exist.  The strict one (seed lists, gallery pages and
the COCO sample) asks for 5000 bytes, 400 x 300 pixels and an aspect ratio
between 0.3 and 3.  The basic one (the search APIs and listings) asks for
1024 bytes and 300 pixels on each side.  The limits themselves pass.  The
first failing rule gives the reason: ``too_few_bytes``, ``undecodable``,
``too_small``, ``bad_aspect``; a passing image gets ``ok``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Limits:
    """Validation limits; the aspect ratio is checked only when given."""

    min_bytes: int
    min_width: int
    min_height: int
    max_aspect: tuple[int, int] | None = None  # width / height above num/den fails
    min_aspect: tuple[int, int] | None = None  # width / height below num/den fails


# Strict profile: 5000 bytes, 400 x 300 pixels, aspect ratio within 0.3 .. 3.
STRICT = Limits(min_bytes=5000, min_width=400, min_height=300, max_aspect=(3, 1), min_aspect=(3, 10))
# Basic profile: 1024 bytes and 300 pixels on each side, no aspect rule.
BASIC = Limits(min_bytes=1024, min_width=300, min_height=300)

# Sources validated with the strict profile; all others use the basic one.
STRICT_SOURCES = ["sample_dataset", "gallery", "coco_dataset"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fetched_ok(status: Column | str = "status", error: Column | str = "error") -> Column:
    """The download returned a body: no transport error and an HTTP status below 400."""
    s, e = _col(status), _col(error)
    return e.isNull() & s.isNotNull() & (s < 400)


def fetch_failure(status: Column | str = "status", error: Column | str = "error") -> Column:
    """'transport_error', 'http_error' or null for a fetched body."""
    s, e = _col(status), _col(error)
    return F.when(e.isNotNull() | s.isNull(), F.lit("transport_error")).when(
        s >= 400, F.lit("http_error")
    )


def verdict_reason(
    limits: Limits,
    n_bytes: Column | str = "n_bytes",
    width: Column | str = "width",
    height: Column | str = "height",
) -> Column:
    """First failing rule of ``limits``, or 'ok'.  A null size counts as 0 bytes.

    Aspect ratios are compared in integers (w * den > num * h), so the limits
    are exact.
    """
    nb = F.coalesce(_col(n_bytes), F.lit(0))
    w, h = _col(width).cast("long"), _col(height).cast("long")
    chain = F.when(nb < limits.min_bytes, F.lit("too_few_bytes")).when(
        w.isNull() | h.isNull(), F.lit("undecodable")
    )
    chain = chain.when((w < limits.min_width) | (h < limits.min_height), F.lit("too_small"))
    if limits.max_aspect or limits.min_aspect:
        bad = F.lit(False)
        if limits.max_aspect:
            num, den = limits.max_aspect
            bad = bad | (w * den > h * num)
        if limits.min_aspect:
            num, den = limits.min_aspect
            bad = bad | (w * den < h * num)
        chain = chain.when(bad, F.lit("bad_aspect"))
    return chain.otherwise(F.lit("ok"))


def source_verdict_reason(
    source: Column | str = "source",
    n_bytes: Column | str = "n_bytes",
    width: Column | str = "width",
    height: Column | str = "height",
) -> Column:
    """Verdict under the profile that each source prescribes."""
    return F.when(
        _col(source).isin(*STRICT_SOURCES), verdict_reason(STRICT, n_bytes, width, height)
    ).otherwise(verdict_reason(BASIC, n_bytes, width, height))
