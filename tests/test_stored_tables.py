"""Tables that jobs store keep every column, and hold nothing of earlier inputs. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from picsift.plans import coco_jobs, fetch_jobs, ingest, search_jobs
from picsift.schemas import MANIFEST_COLUMNS
from picsift.session import OUTPUT_CONF
from picsift.sources.tables import read_table


@pytest.fixture()
def stored(spark, tmp_path):
    before = spark.conf.get(OUTPUT_CONF, None)
    spark.conf.set(OUTPUT_CONF, str(tmp_path))
    yield lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    spark.conf.set(OUTPUT_CONF, before)


def test_a_smaller_log_replaces_the_whole_table(spark, data_dir, tmp_path):
    log = read_table(spark, f"{data_dir}/sf0.001", "fetch_log")
    ingest.ingest_attempts(log, str(tmp_path))
    few = log.where("source = 'gallery'").limit(20)
    ingest.ingest_attempts(few, str(tmp_path))
    kept = ingest.read_attempts(spark, str(tmp_path)).count() + spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert kept == few.select("attempt_id").distinct().count()


def test_empty_and_missing_sources_stay_apart(spark, data_dir, tmp_path):
    log = read_table(spark, f"{data_dir}/sf0.001", "fetch_log").where("source = 'gallery' and source_url like 'http%'").limit(3)
    ids = [r.attempt_id for r in log.select("attempt_id").distinct().collect()]
    ingest.ingest_attempts(log.withColumn("source", F.when(F.col("attempt_id") == ids[0], "").otherwise(F.col("source"))), str(tmp_path))
    assert {r.source for r in ingest.read_attempts(spark, str(tmp_path)).where(F.col("attempt_id") == ids[0]).collect()} == {""}


def test_merged_manifest_is_a_whole_manifest(spark, data_dir, stored):
    root = f"{data_dir}/sf0.001"
    returned = fetch_jobs.manifest_upsert(spark, root)
    merged = stored("manifest_upsert/manifest")
    assert set(merged.columns) == {*MANIFEST_COLUMNS, "origin", "attempt_id"}
    assert merged.count() == returned.count()
    new = merged.where("origin = 'new' and source = 'photo_api'").first()
    log = read_table(spark, root, "fetch_log").where(f"attempt_id = {new.attempt_id}").first()
    assert (new.photo_id, new.n_bytes, new.downloaded_at) == (log.item_id, log.n_bytes, log.fetched_at)


def test_stored_annotations_keep_their_boxes(spark, data_dir, stored):
    coco_jobs.coco_index_ingest(spark, f"{data_dir}/sf0.001")
    assert stored("coco_index/annotations").where("size(bbox) = 4").count() > 0


def test_failed_pages_are_quarantined_whole(spark, data_dir, stored):
    root = f"{data_dir}/sf0.01"
    search_jobs.html_page_ingest(spark, root)
    failed = read_table(spark, root, "html_pages").where("status >= 400 and html is not null")
    assert stored("html_pages/quarantine").where("html is not null").count() == failed.count() > 0
