"""Reports do not depend on partitioning; fetched plus failed attempts are all attempts."""

from __future__ import annotations
from picsift.operators.quality import fetch_ok_filter, validate_strict
from picsift.sources.tables import read_table


def test_fetched_plus_failed_is_every_attempt(spark, data_dir):
    log = read_table(spark, f"{data_dir}/odd", "fetch_log")
    split = fetch_ok_filter(log)
    n_attempts = log.select("attempt_id").distinct().count()
    assert split.count() == n_attempts
    assert split.where("ok").count() + split.where("NOT ok").count() == n_attempts
    assert validate_strict(log).count() == split.where("ok").count()
