"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from picsift.plans import coco_jobs, collections, crawl_jobs, download_jobs, fetch_jobs, full_collection, ingest, live_jobs, manifest_jobs, search_jobs
from picsift.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [collections, ingest, fetch_jobs, manifest_jobs, coco_jobs, search_jobs, live_jobs, crawl_jobs, download_jobs, full_collection, streaming_jobs]


def jobs() -> dict[str, Job]:
    """Public job functions of the plans modules, by name (each takes ``(spark, root)``)."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "root"]:
                found[name] = fn
    return found
