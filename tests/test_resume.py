"""Restartable jobs: stopping and resuming gives the same rows as one uninterrupted pass."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from picsift.plans import ingest
from picsift.plans.ingest import collect_runs
from picsift.sources.tables import read_table, table_path
from picsift.streaming.manifest_stream import (
    first_success_stream,
    host_error_windows_stream,
    manifest_append_stream,
)
from tests.builders import log_frame, log_row, manifest_frame
from tests.helpers import duck, duck_rows, rows_of
from picsift.streaming.jobs import (
    STREAM_FIRST_SUCCESS_SQL,
    STREAM_HOST_ERROR_WINDOWS_SQL,
    STREAM_MANIFEST_APPEND_SQL,
)
from picsift.plans.ingest import COLLECTION_RESTART_SQL


def _split_log(src: str, folder: str, parts: int) -> list[str]:
    """Write the log as ``parts`` files in logging order, as it would arrive."""
    table = pq.read_table(src)
    order = pc.sort_indices(table, sort_keys=[("logged_at", "ascending"), ("attempt_id", "ascending")])
    table = table.take(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stream_in_two_steps(spark, data_dir, out_dir, job, **kw):
    root = f"{data_dir}/sf0.001"
    staged = os.path.join(out_dir, "all")
    os.makedirs(staged)
    _split_log(table_path(root, "fetch_log"), staged, 6)
    arriving = os.path.join(out_dir, "arriving")
    os.makedirs(arriving)
    names = sorted(os.listdir(staged))
    for name in names[:3]:
        os.link(os.path.join(staged, name), os.path.join(arriving, name))
    base = os.path.join(out_dir, "state")
    job(spark, arriving, base, max_files_per_trigger=1, **kw)
    for name in names[3:]:
        os.link(os.path.join(staged, name), os.path.join(arriving, name))
    resumed = job(spark, arriving, base, max_files_per_trigger=1, **kw)
    return root, rows_of(resumed.collect())


def test_first_success_stream_resumes(spark, data_dir, out_dir):
    root, got = _stream_in_two_steps(spark, data_dir, out_dir, first_success_stream)
    assert got == duck_rows(duck(root), STREAM_FIRST_SUCCESS_SQL)[1]


def test_manifest_append_stream_resumes(spark, data_dir, out_dir):
    root, got = _stream_in_two_steps(spark, data_dir, out_dir, manifest_append_stream)
    assert got == duck_rows(duck(root), STREAM_MANIFEST_APPEND_SQL)[1]


def test_host_windows_stream_resumes(spark, data_dir, out_dir):
    root, got = _stream_in_two_steps(spark, data_dir, out_dir, host_error_windows_stream)
    assert got == duck_rows(duck(root), STREAM_HOST_ERROR_WINDOWS_SQL)[1]


def test_collection_restart_resumes_after_last_commit(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    log, prior = read_table(spark, root, "fetch_log"), read_table(spark, root, "prior_manifest")
    base = os.path.join(out_dir, "restart")
    first = collect_runs(spark, log, prior, base, max_runs=1)
    assert first.select("run_id").distinct().count() == 1
    final = collect_runs(spark, log, prior, base)
    again = collect_runs(spark, log, prior, base)
    expected = duck_rows(duck(root), COLLECTION_RESTART_SQL)[1]
    assert rows_of(final.collect()) == expected
    assert rows_of(again.collect()) == expected


def _log_of_runs(spark, n):
    """Made-up attempts: each run fetches an image of its own and one that all runs fetch."""
    rows = [log_row(2 * run, run_id=run, source_url=f"u{run}") for run in range(1, n + 1)]
    return log_frame(spark, rows + [log_row(2 * run + 1, run_id=run, source_url="shared") for run in range(1, n + 1)])


def test_collection_restart_resumes_between_two_commits(spark, out_dir, monkeypatch):
    log, prior = _log_of_runs(spark, 5), manifest_frame(spark, [{"filename": "x", "source": "photo_api", "source_url": "u4"}])
    base, commit = os.path.join(out_dir, "restart"), ingest._commit_run

    def stopped(spark, base, batch, run_id):
        if run_id == 3:
            raise KeyboardInterrupt
        commit(spark, base, batch, run_id)

    monkeypatch.setattr(ingest, "_commit_run", stopped)
    with pytest.raises(KeyboardInterrupt):
        collect_runs(spark, log, prior, base)
    found = {(r.source_url, r.run_id) for r in ingest.read_restart_manifest(spark, base).collect()}
    assert found == {("u1", 1), ("u2", 2), ("shared", 1)}
    monkeypatch.setattr(ingest, "_commit_run", commit)
    rows = sorted((r.source_url, r.run_id, r.attempt_id) for r in collect_runs(spark, log, prior, base).collect())
    assert rows == [("shared", 1, 3), ("u1", 1, 2), ("u2", 2, 4), ("u3", 3, 6), ("u5", 5, 10)]


def test_collection_restart_needs_no_more_jobs_for_more_runs(spark, out_dir):
    def jobs(n):
        log, prior = _log_of_runs(spark, n), manifest_frame(spark, [])
        spark.sparkContext.setJobGroup(f"runs-{n}", "collection of several runs")
        try:
            collect_runs(spark, log, prior, os.path.join(out_dir, str(n)))
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"runs-{n}"))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert jobs(12) <= jobs(2) + 2
