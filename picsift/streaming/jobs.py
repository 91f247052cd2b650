"""Streaming jobs over the tables folder: the download log is the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from picsift.plans.sql_fragments import HOST_EXPR, JUDGED_ATTEMPTS
from picsift.session import state_dir
from picsift.sources.tables import table_path
from picsift.streaming import manifest_stream as ms


def stream_first_success(spark: SparkSession, root: str) -> DataFrame:
    """Each URL's first accepted download, maintained as log rows stream in."""
    base = state_dir(spark, "stream_first_success", root)
    return ms.first_success_stream(spark, table_path(root, "fetch_log"), base)


STREAM_FIRST_SUCCESS_SQL = JUDGED_ATTEMPTS + """
SELECT source, source_url, attempt_id, run_id FROM first_success
"""


def stream_manifest_append(spark: SparkSession, root: str) -> DataFrame:
    """Each newly accepted image appended once, as its first accepted attempt arrives."""
    base = state_dir(spark, "stream_manifest_append", root)
    return ms.manifest_append_stream(spark, table_path(root, "fetch_log"), base)


STREAM_MANIFEST_APPEND_SQL = JUDGED_ATTEMPTS + """
SELECT source, source_url, attempt_id, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source, source_url ORDER BY logged_at, attempt_id) AS rk
  FROM judged WHERE reason = 'ok') WHERE rk = 1
"""


def stream_host_error_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly attempts and errors per host over the streamed log, too-late rows dropped."""
    base = state_dir(spark, "stream_host_error_windows", root)
    return ms.host_error_windows_stream(spark, table_path(root, "fetch_log"), base)


STREAM_HOST_ERROR_WINDOWS_SQL = f"""
SELECT {HOST_EXPR} AS host, to_timestamp(floor(epoch_us(fetched_at) / 3600000000) * 3600) AS window_start,
  count(*)::BIGINT AS n_attempts,
  count(*) FILTER (WHERE error IS NOT NULL OR status IS NULL OR status >= 400)::BIGINT AS n_errors
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
WHERE epoch_us(logged_at) <= (floor(epoch_us(fetched_at) / 3600000000) + 3) * 3600000000
GROUP BY 1, 2
"""
