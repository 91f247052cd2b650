"""Continuous manifest maintenance over a streamed download log.

``first_success_stream`` keeps, per (source, source_url), the accepted
attempt first in attempt order: a stateful ``min`` aggregate whose changed
keys are upserted into a result table after every micro-batch, so a late
row that comes earlier in the order replaces the previous choice.

``manifest_append_stream`` appends each key once, the first time an
accepted attempt for it arrives, and never changes it afterwards.

``host_error_windows_stream`` counts attempts and errors per host and
hourly window of fetch time.  A row counts only when it was logged at most
``allowance`` after its window closed; the watermark lets Spark emit each
window once, after the allowance has passed, and drop its state.

All three keep their progress in a checkpoint folder and resume from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.functions.urls import url_host
from picsift.operators.attempts import attempt_order, first_per_key, with_outcome, with_profile
from picsift.sources.files import path_exists
from picsift.streaming.tables import read_latest, read_log_stream, write_changes

KEYS = ["source", "source_url"]


def _judged(stream: DataFrame) -> DataFrame:
    """Rows with their verdict and a ``rejected`` flag that sorts accepted rows first.

    Selection happens after an aggregate over (rejected, order...), never by
    filtering on the verdict first: a filter placed directly over the
    header-profile projection would be pushed below it and copy the profile
    expression into the filter once per reference.
    """
    return with_outcome(with_profile(stream)).withColumn("rejected", ~F.col("accepted"))


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def first_success_stream(
    spark: SparkSession, log_path: str, base: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the log available now and return the per-key first accepted attempt.

    Repeated deliveries do not matter to a minimum.  State lives in
    ``base/checkpoint``; the result table in ``base/result``.
    """
    judged = _judged(read_log_stream(spark, log_path, max_files_per_trigger))
    packed = F.struct(
        F.col("rejected").alias("r"), *attempt_order(), F.col("attempt_id").alias("v0"), F.col("run_id").alias("v1")
    )
    best = judged.groupBy(*KEYS).agg(F.min(packed).alias("b")).select(
        *KEYS, F.col("b.r").alias("rejected"), F.col("b.v0").alias("attempt_id"), F.col("b.v1").alias("run_id")
    )
    result = base + "/result"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.where(~F.col("rejected")).drop("rejected"), result, batch_id, KEYS)

    _run(
        best.writeStream.outputMode("update")
        .option("checkpointLocation", base + "/checkpoint")
        .foreachBatch(upsert)
    )
    return read_latest(spark, result, KEYS, "source string, source_url string, attempt_id bigint, run_id bigint")


def manifest_append_stream(
    spark: SparkSession, log_path: str, base: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each key's first accepted attempt once; return the appended manifest.

    Within a micro-batch the attempt with the least (logged_at, attempt_id)
    wins; keys already appended are skipped, which also makes a replayed
    batch a no-op.
    """
    manifest = base + "/manifest"
    schema = "source string, source_url string, attempt_id bigint, logged_at timestamp"

    def append(batch: DataFrame, batch_id: int) -> None:
        order = [F.col("rejected").alias("o0"), F.col("logged_at").alias("o1"), F.col("attempt_id").alias("o2")]
        first = first_per_key(batch, KEYS, order, ["attempt_id", "logged_at", "rejected"])
        first = first.where(~F.col("rejected")).drop("rejected")
        if path_exists(spark, manifest):
            done = spark.read.schema(schema).parquet(manifest).select(*KEYS)
            first = first.join(done, KEYS, "left_anti")
        first.write.mode("append").parquet(manifest)

    judged = _judged(read_log_stream(spark, log_path, max_files_per_trigger))
    _run(judged.writeStream.option("checkpointLocation", base + "/checkpoint").foreachBatch(append))
    if not path_exists(spark, manifest):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(manifest)


WINDOW_KEYS = ["host", "window_start"]


def host_error_windows_stream(
    spark: SparkSession,
    log_path: str,
    base: str,
    allowance_hours: int = 2,
    disorder_hours: int = 1,
    max_files_per_trigger: int | None = None,
    include_open_windows: bool = True,
) -> DataFrame:
    """Hourly attempts and errors per host; rows logged too late after their window are dropped.

    A row counts when ``logged_at <= window end + allowance``.  The
    watermark trails the latest fetch time by the window's length, the
    allowance and ``disorder_hours``, so a row that passes that test is never
    dropped as late while files arrive at most so long after later ones.  Closed windows are emitted once and stored in
    the result table.  With ``include_open_windows``, the windows still
    open when the available input ends are read from the aggregation's
    state and returned beside the closed ones (they are not stored); the
    stream stores them once it closes them, so nothing is counted twice.
    """
    delay = f"{1 + allowance_hours + disorder_hours} hours"
    stream = read_log_stream(spark, log_path, max_files_per_trigger)
    rows = stream.withWatermark("fetched_at", delay).dropDuplicates(["attempt_id", "fetched_at"])
    rows = rows.withColumn("w", F.window("fetched_at", "1 hour"))
    on_time = F.col("logged_at") <= F.col("w.end") + F.make_dt_interval(hours=F.lit(allowance_hours))
    error = F.col("error").isNotNull() | F.col("status").isNull() | (F.col("status") >= 400)
    counted = rows.where(on_time).select(url_host("source_url").alias("host"), "w", error.alias("is_error"))
    windows = counted.groupBy("host", "w").agg(
        F.count("*").alias("n_attempts"), F.count_if("is_error").alias("n_errors")
    )
    closed = windows.select(
        "host", F.col("w.start").alias("window_start"), "n_attempts", "n_errors", F.lit(True).alias("final")
    )
    result = base + "/result"
    checkpoint = base + "/checkpoint"
    _run(
        closed.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_changes(batch, result, batch_id, WINDOW_KEYS))
    )
    schema = "host string, window_start timestamp, n_attempts bigint, n_errors bigint, final boolean"
    out = read_latest(spark, result, WINDOW_KEYS, schema)
    if include_open_windows and path_exists(spark, checkpoint + "/state"):
        open_rows = _open_windows(spark, checkpoint)
        if open_rows is not None:
            out = out.unionByName(open_rows.join(out.select(*WINDOW_KEYS), WINDOW_KEYS, "left_anti"))
    return out.select("host", "window_start", "n_attempts", "n_errors")


def _open_windows(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Windows held in the aggregation's state (not yet closed), as provisional rows."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r.operatorId for r in meta.where(F.col("operatorName") == "stateStoreSave").collect()]
    if not ops:
        return None
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    # Both count buffers are named "count"; a struct cast renames them by position.
    counts = F.col("value").cast("struct<n_attempts: bigint, n_errors: bigint>")
    return state.select(
        F.col("key.host").alias("host"), F.col("key.w.start").alias("window_start"),
        counts["n_attempts"].alias("n_attempts"), counts["n_errors"].alias("n_errors"),
        F.lit(False).alias("final"),
    )
