"""Physical plan shape: native code for log jobs, pruned scans, narrow shuffles."""

from __future__ import annotations

import pytest

from picsift.plans import collections, fetch_jobs, manifest_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [fetch_jobs.dedup_first_success, fetch_jobs.validate_strict, fetch_jobs.run_summary,
     fetch_jobs.image_size_percentiles, fetch_jobs.host_fetch_health, fetch_jobs.manifest_upsert],
)
def test_log_jobs_run_without_python(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_header_bytes_never_cross_a_shuffle(spark, data_dir):
    df = fetch_jobs.dedup_first_success(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Exchange" in text
    # the body header is read by the scan but is gone before the first exchange
    for exchange in text.split("Exchange")[1:]:
        first_line = exchange.splitlines()[0]
        assert "body_head" not in first_line


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = fetch_jobs.late_log_rows(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    schema = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert "body_head" not in schema and "caption" not in schema


def test_filters_reach_the_scan(spark, data_dir):
    df = fetch_jobs.url_keyword_filter(spark, f"{data_dir}/sf0.001")
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,listing)]" in _plan(df)


def test_top_k_is_distributed(spark, data_dir):
    assert "TakeOrderedAndProject" in _plan(fetch_jobs.top_retried_urls(spark, f"{data_dir}/sf0.001"))


def test_page_cap_limits_groups_before_the_shuffle(spark, data_dir):
    assert "WindowGroupLimit" in _plan(fetch_jobs.first_n_per_page(spark, f"{data_dir}/sf0.001"))


def test_stats_never_collect_a_group(spark, data_dir):
    plan = _plan(fetch_jobs.image_size_percentiles(spark, f"{data_dir}/sf0.001"))
    assert "percentile(" not in plan and "collect_list" not in plan
    plan = _plan(manifest_jobs.dataset_stats_report(spark, f"{data_dir}/sf0.001"))
    assert "collect_list" in plan  # one small row per name prefix, combined after grouping


def test_collections_judge_only_candidate_urls(spark, data_dir):
    plan = _plan(collections.recorded_outcomes(
        fetch_jobs._log(spark, f"{data_dir}/sf0.001"),
        collections.keyless_candidates(spark, f"{data_dir}/sf0.001"),
    ))
    assert "LeftSemi" in plan


def test_first_success_shuffles_once(spark, data_dir):
    plan = _plan(fetch_jobs.dedup_first_success(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan
