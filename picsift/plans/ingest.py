"""Ingest of the raw download log and restartable, run-by-run collection."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picsift.operators.attempts import distinct_attempts, first_accepted_per_key, judged_rows
from picsift.operators.reports import utc_date
from picsift.operators.selection import collected_keys
from picsift.schemas import FETCH_LOG
from picsift.plans.sql_fragments import JUDGED_ATTEMPTS
from picsift.session import output_dir, state_dir
from picsift.sources.files import path_exists, write_small_file
from picsift.sources.tables import read_table

ATTEMPTS_SCHEMA = T.StructType(FETCH_LOG.fields + [T.StructField("fetch_date", T.DateType())])


def quarantine_reason():
    """First rule an attempt breaks: blank_url, bad_status, bad_outcome, bad_size, bad_times."""
    status, error = F.col("status"), F.col("error")
    blank = F.regexp_replace(F.col("source_url"), r"^\s+|\s+$", "") == ""
    return (
        F.when(F.coalesce(blank, F.lit(False)), F.lit("blank_url"))
        .when(status.isNotNull() & ((status < 100) | (status > 599)), F.lit("bad_status"))
        .when((status.isNull() & error.isNull()) | (status.isNotNull() & error.isNotNull()), F.lit("bad_outcome"))
        .when(F.col("n_bytes") < 0, F.lit("bad_size"))
        .when(F.col("logged_at") < F.col("fetched_at"), F.lit("bad_times"))
    )


def ingest_attempts(fetch_log: DataFrame, base: str) -> None:
    """Write valid attempts under ``base/attempts`` (partitioned by source and fetch_date)
    and the others under ``base/quarantine`` with their reason.

    Repeated deliveries are dropped first.  The writes replace both
    tables whole, so nothing of an earlier input stays behind.
    Rows are rebalanced on the partition columns before writing, which lets
    adaptive execution split a hot (source, day) across tasks instead of
    leaving every task with a file per partition.
    """
    checked = distinct_attempts(fetch_log).withColumn("_reason", quarantine_reason())
    checked = checked.withColumn("fetch_date", utc_date("fetched_at"))
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    (
        # A partition folder can't tell an empty source from none, so the column itself stays in the files.
        valid.withColumn("of_source", F.col("source")).hint("rebalance", "of_source", "fetch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("of_source", "fetch_date")
        .parquet(base + "/attempts")
    )
    bad = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    bad.write.mode("overwrite").parquet(base + "/quarantine")


def read_attempts(spark: SparkSession, base: str) -> DataFrame:
    """The clean attempts table written by :func:`ingest_attempts`, in log column order."""
    df = spark.read.schema(ATTEMPTS_SCHEMA).parquet(base + "/attempts")
    return df.select(*[f.name for f in ATTEMPTS_SCHEMA.fields])


def fetch_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw log, drop repeated deliveries, quarantine invalid rows, write the clean table."""
    base = output_dir(spark, "fetch_log_ingest")
    ingest_attempts(read_table(spark, root, "fetch_log"), base)
    return read_attempts(spark, base)


FETCH_LOG_INGEST_SQL = r"""
SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS fetch_date
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
WHERE NOT coalesce(regexp_replace(source_url, '^\s+|\s+$', '', 'g') = '', false)
  AND NOT (status IS NOT NULL AND (status < 100 OR status > 599))
  AND NOT ((status IS NULL AND error IS NULL) OR (status IS NOT NULL AND error IS NOT NULL))
  AND NOT coalesce(n_bytes < 0, false)
  AND NOT coalesce(logged_at < fetched_at, false)
"""


# --- run-by-run collection with commits ---------------------------------------------------

RESTART_ORDER = ["seq.source_idx", "seq.query_idx", "seq.page", "seq.pos", "attempt_id"]


ADDED_SCHEMA = "source string, source_url string, run_id bigint, attempt_id bigint, batch string"


def _committed_runs(spark: SparkSession, base: str) -> DataFrame | None:
    if not path_exists(spark, base + "/committed"):
        return None
    return spark.read.schema("batch string, run_id bigint").csv(base + "/committed")


def _commit_run(spark: SparkSession, base: str, batch: str, run_id: int) -> None:
    """Make the run's rows of ``batch`` part of the manifest, and the run the last one that is done."""
    write_small_file(spark, f"{base}/committed/run-{run_id}.csv", f"{batch},{run_id}\n")


def collect_runs(
    spark: SparkSession, fetch_log: DataFrame, prior: DataFrame, base: str, max_runs: int | None = None
) -> DataFrame:
    """Add each run's new images to the manifest under ``base``, one run after the other.

    A run adds every (source, source_url) not yet in the manifest (the prior
    manifest plus earlier runs) that has an accepted attempt in the run,
    using its first accepted attempt.  So a key belongs to the first run that
    accepted it, and one pass over the log finds the rows of all runs not yet
    committed, however many there are.  They are written as a new batch below
    ``base/added``, where nobody sees them yet.

    Then the runs are committed in order, each by one small file in
    ``base/committed`` that names its batch.  A restarted job goes on after
    the last committed run; what a stopped job wrote for later runs stays
    unseen, so no key is ever added twice.  ``max_runs`` bounds the runs
    processed by this call (to stop early).
    """
    committed = _committed_runs(spark, base)
    last = committed.agg(F.max("run_id")).first()[0] if committed is not None else None
    if last is not None:
        fetch_log = fetch_log.where(F.col("run_id") > last)
    pending = sorted(r.run_id for r in fetch_log.select("run_id").distinct().collect())[:max_runs]
    if not pending:
        return read_restart_manifest(spark, base)
    keys = ["source", "source_url"]
    order = [F.col(c).alias(f"o{i}") for i, c in enumerate(["run_id", *RESTART_ORDER])]
    judged = judged_rows(fetch_log.where(F.col("run_id") <= pending[-1]))
    known = collected_keys(prior).unionByName(read_restart_manifest(spark, base).select(*keys))
    added = first_accepted_per_key(judged, keys, order, ["run_id", "attempt_id"]).join(known, keys, "left_anti")
    batch = uuid.uuid4().hex
    added.write.parquet(f"{base}/added/batch={batch}")
    for run_id in pending:
        _commit_run(spark, base, batch, run_id)
    return read_restart_manifest(spark, base)


def read_restart_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Rows added by committed runs: source, source_url, run_id, attempt_id."""
    columns = ["source", "source_url", "run_id", "attempt_id"]
    committed = _committed_runs(spark, base)
    if committed is None:
        return spark.createDataFrame([], ADDED_SCHEMA).select(*columns)
    rows = spark.read.schema(ADDED_SCHEMA).parquet(base + "/added")
    return rows.join(committed, ["batch", "run_id"], "left_semi").select(*columns)


def collection_restart(spark: SparkSession, root: str, max_runs: int | None = None) -> DataFrame:
    """Run-by-run collection that resumes after the last committed run."""
    base = state_dir(spark, "collection_restart", root)
    return collect_runs(
        spark, read_table(spark, root, "fetch_log"), read_table(spark, root, "prior_manifest"), base, max_runs
    )


COLLECTION_RESTART_SQL = JUDGED_ATTEMPTS + """
SELECT source, source_url, run_id, attempt_id FROM first_success f
WHERE NOT EXISTS (SELECT 1 FROM prior_manifest m WHERE m.source = f.source AND m.source_url = f.source_url)
"""
