"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from picsift.cli import main
from picsift.plans.catalog import jobs


def test_catalog_holds_the_jobs():
    names = set(jobs())
    assert {"api_collection", "dedup_first_success", "stream_first_success", "fetch_log_ingest"} <= names


def test_runner_writes_result(spark, data_dir, out_dir):
    target = os.path.join(out_dir, "counts")
    assert main(["count_by_source", f"{data_dir}/sf0.001", "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
