"""Jobs over the download log: verdicts, selections, names and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.functions.naming import filename_from_raw_url as raw_name
from picsift.functions.naming import filename_from_url_path as path_name
from picsift.functions.naming import source_prefix
from picsift.functions.urls import contains_any
from picsift.functions.urls import upgrade_thumbnail_url as upgrade_url
from picsift.operators import manifest as mf
from picsift.operators import quality, reports, selection
from picsift.operators.attempts import (
    attempt_order,
    distinct_attempts,
    distinct_on,
    with_profile,
    first_accepted_per_key,
    judged_attempts,
    judged_rows,
)
from picsift.plans.sql_fragments import (
    BASIC_REASON,
    HOST_EXPR,
    JUDGED_ATTEMPTS,
    PATH_EXT,
    RAW_EXT,
    STRICT_REASON,
)
from picsift.session import output_dir
from picsift.sources.tables import read_table

# Room words that mark a listing photo URL as an interior shot.
ROOM_KEYWORDS = ("living", "room", "interior", "kitchen")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_log")


def fetch_ok_filter(spark: SparkSession, root: str) -> DataFrame:
    """Attempts split into fetched (ok) and failed, with a transport or HTTP reason."""
    return quality.fetch_ok_filter(_log(spark, root))


FETCH_OK_FILTER_SQL = """
SELECT attempt_id,
  (error IS NULL AND status IS NOT NULL AND status < 400) AS ok,
  CASE WHEN error IS NULL AND status IS NOT NULL AND status < 400 THEN NULL
       WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
       ELSE 'http_' || status::VARCHAR END AS reason
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
"""


def image_profile(spark: SparkSession, root: str) -> DataFrame:
    """Format and pixel size of each recorded body, read from its header bytes."""
    return quality.image_profile(_log(spark, root))


IMAGE_PROFILE_SQL = JUDGED_ATTEMPTS + """
SELECT attempt_id, format, width, height, n_bytes FROM profiled WHERE body_head IS NOT NULL
"""


def validate_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict verdict of every fetched image."""
    return quality.validate_strict(_log(spark, root))


def validate_basic(spark: SparkSession, root: str) -> DataFrame:
    """Basic verdict of every fetched image."""
    return quality.validate_basic(_log(spark, root))


_VALIDATE = JUDGED_ATTEMPTS + """
SELECT attempt_id, source, n_bytes, width, height, {reason} AS reason, ({reason}) = 'ok' AS ok
FROM profiled WHERE error IS NULL AND status IS NOT NULL AND status < 400
"""
VALIDATE_STRICT_SQL = _VALIDATE.format(reason=STRICT_REASON)
VALIDATE_BASIC_SQL = _VALIDATE.format(reason=BASIC_REASON)


def manifest_records(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted attempt projected to its source's manifest record."""
    return mf.manifest_records(judged_attempts(_log(spark, root)).where("accepted"))


MANIFEST_RECORDS_SQL = JUDGED_ATTEMPTS + """
SELECT attempt_id, source, source_url,
  CASE source WHEN 'sample_dataset' THEN 'living_room' WHEN 'coco_dataset' THEN 'tv_detection' END AS category,
  CASE WHEN source = 'gallery' THEN search_term END AS search_term,
  CASE WHEN source = 'photo_api' THEN item_id END AS photo_id,
  CASE WHEN source = 'photo_api' THEN coalesce(caption, '') END AS description,
  CASE WHEN source = 'tag_api' THEN item_id END AS tag_photo_id,
  CASE WHEN source = 'tag_api' THEN coalesce(caption, '') END AS title,
  CASE WHEN source = 'listing' THEN property_url END AS property_url,
  CASE WHEN source = 'coco_dataset' THEN TRY_CAST(item_id AS BIGINT) END AS coco_id,
  CASE WHEN source IN ('photo_api', 'tag_api', 'listing') THEN fetched_at END AS downloaded_at,
  width, height, n_bytes
FROM judged WHERE reason = 'ok'
"""


def first_n_per_page(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n attempts of every result page of every run, failures included."""
    return selection.first_n_per_page(_log(spark, root), n)


FIRST_N_PER_PAGE_SQL = """
SELECT attempt_id, run_id, source, rank FROM (
  SELECT attempt_id, run_id, source, row_number() OVER (
    PARTITION BY run_id, source, seq.query_idx, seq.page
    ORDER BY seq.pos NULLS FIRST, attempt_id) AS rank
  FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
) WHERE rank <= 10
"""


def skip_collected(spark: SparkSession, root: str) -> DataFrame:
    """Attempts whose image is not yet in the stored manifest for the same source."""
    attempts = distinct_on(_log(spark, root), ["attempt_id", "source", "source_url"])
    return selection.skip_collected(attempts, read_table(spark, root, "prior_manifest"))


SKIP_COLLECTED_SQL = """
SELECT attempt_id, source, source_url FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log) a
WHERE NOT EXISTS (SELECT 1 FROM prior_manifest m WHERE m.source = a.source AND m.source_url = a.source_url)
"""


def dedup_first_success(spark: SparkSession, root: str) -> DataFrame:
    """Per image URL and source, its first accepted attempt (one aggregate, no dedup shuffle)."""
    return selection.dedup_first_success(judged_rows(_log(spark, root)))


DEDUP_FIRST_SUCCESS_SQL = JUDGED_ATTEMPTS + """
SELECT source, source_url, attempt_id, run_id FROM first_success
"""


def filename_from_url_path(spark: SparkSession, root: str, prefix: str = "img") -> DataFrame:
    """A name for every distinct URL, with the extension of the URL's path."""
    urls = _log(spark, root).select("source_url").distinct()
    return urls.select("source_url", path_name("source_url", prefix).alias("filename"))


FILENAME_FROM_URL_PATH_SQL = f"""
SELECT source_url, 'img_' || substr(md5(source_url), 1, 8) || '.' || {PATH_EXT} AS filename
FROM (SELECT DISTINCT source_url FROM fetch_log)
"""


def filename_from_raw_url(spark: SparkSession, root: str) -> DataFrame:
    """A name for every distinct (source, URL), with the extension after the URL's last dot."""
    pairs = _log(spark, root).select("source", "source_url").distinct()
    return pairs.select("source", "source_url", raw_name("source_url", F.col("source")).alias("filename"))


FILENAME_FROM_RAW_URL_SQL = f"""
SELECT source, source_url, source || '_' || substr(md5(source_url), 1, 8) || '.' || {RAW_EXT} AS filename
FROM (SELECT DISTINCT source, source_url FROM fetch_log)
"""


def filename_prefix(spark: SparkSession, root: str) -> DataFrame:
    """The filename prefix of every attempt under its source's naming rule."""
    a = distinct_on(_log(spark, root), ["attempt_id", "source", "seq", "search_term"])
    return a.select("attempt_id", "source", source_prefix("source", "seq.pos", "search_term").alias("prefix"))


FILENAME_PREFIX_SQL = """
SELECT attempt_id, source,
  CASE source WHEN 'sample_dataset' THEN 'sample_' || printf('%03d', seq.pos)
              WHEN 'gallery' THEN 'gallery_' || replace(coalesce(search_term, ''), ' ', '_')
              WHEN 'coco_dataset' THEN 'coco_sample'
              ELSE source END AS prefix
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
"""


def upgrade_thumbnail_url(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct URL with its gallery thumbnail size upgraded to the large one."""
    urls = _log(spark, root).select("source_url").distinct()
    return urls.select("source_url", upgrade_url("source_url").alias("upgraded_url"))


UPGRADE_THUMBNAIL_URL_SQL = """
SELECT source_url,
  CASE WHEN contains(source_url, 'stockvista.example') AND contains(source_url, '?w=')
       THEN replace(source_url, '?w=280&h=390', '?w=800&h=600') ELSE source_url END AS upgraded_url
FROM (SELECT DISTINCT source_url FROM fetch_log)
"""


def url_keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listing photo URLs that mention a room keyword."""
    urls = _log(spark, root).where(F.col("source") == "listing").select("source_url").distinct()
    return urls.where(contains_any(F.lower("source_url"), ROOM_KEYWORDS))


URL_KEYWORD_FILTER_SQL = """
SELECT DISTINCT source_url FROM fetch_log
WHERE source = 'listing' AND (contains(lower(source_url), 'living') OR contains(lower(source_url), 'room')
  OR contains(lower(source_url), 'interior') OR contains(lower(source_url), 'kitchen'))
"""


def rejection_reasons_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Attempts per source by failure, rejection or acceptance reason."""
    judged = distinct_on(judged_rows(_log(spark, root)), ["attempt_id", "source", "reason"])
    return reports.rejection_reasons_by_source(judged)


REJECTION_REASONS_BY_SOURCE_SQL = JUDGED_ATTEMPTS + """
SELECT source, reason, count(*)::BIGINT AS n_attempts FROM judged GROUP BY source, reason
"""


def image_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 of body size per source."""
    cols = ["attempt_id", "source", "status", "error", "n_bytes"]
    return reports.image_size_percentiles(distinct_on(_log(spark, root), cols))


IMAGE_SIZE_PERCENTILES_SQL = """
WITH v AS (
  SELECT source, n_bytes, row_number() OVER (PARTITION BY source ORDER BY n_bytes) AS r,
         count(*) OVER (PARTITION BY source) AS n
  FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
  WHERE error IS NULL AND status IS NOT NULL AND status < 400 AND n_bytes IS NOT NULL
)
SELECT source, any_value(n)::BIGINT AS n,
  min(CASE WHEN r >= ceil(n * 0.5) THEN n_bytes END)::BIGINT AS p50,
  min(CASE WHEN r * 10 >= n * 9 THEN n_bytes END)::BIGINT AS p90,
  min(CASE WHEN r * 100 >= n * 99 THEN n_bytes END)::BIGINT AS p99
FROM v GROUP BY source
"""


def approx_image_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, p90 and p99 of body size per source from a quantile sketch."""
    cols = ["attempt_id", "source", "status", "error", "n_bytes"]
    return reports.approx_image_size_quantiles(distinct_on(_log(spark, root), cols))


def approx_distinct_urls_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct URLs attempted per source."""
    return reports.approx_distinct_urls_by_source(_log(spark, root))


def approx_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts holding the largest shares of attempts."""
    return reports.approx_top_hosts(distinct_on(_log(spark, root), ["attempt_id", "source_url"]))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: attempts, fetches, acceptances, new images and time span."""
    judged = judged_attempts(_log(spark, root))
    return reports.run_summary(judged, selection.dedup_first_success(judged))


RUN_SUMMARY_SQL = JUDGED_ATTEMPTS + """
SELECT j.run_id, count(*)::BIGINT AS n_attempts, count(*) FILTER (WHERE fetched_ok)::BIGINT AS n_fetched_ok,
  count(*) FILTER (WHERE reason = 'ok')::BIGINT AS n_accepted,
  coalesce(any_value(f.n_new), 0)::BIGINT AS n_new,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM judged j LEFT JOIN (SELECT run_id, count(*) AS n_new FROM first_success GROUP BY run_id) f USING (run_id)
GROUP BY j.run_id
"""


def daily_acceptance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and accepted images per UTC fetch day and source."""
    judged = distinct_on(judged_rows(_log(spark, root)), ["attempt_id", "source", "fetched_at", "accepted"])
    return reports.daily_acceptance_trend(judged)


DAILY_ACCEPTANCE_TREND_SQL = JUDGED_ATTEMPTS + """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS fetch_day, source,
  count(*)::BIGINT AS n_attempts, count(*) FILTER (WHERE reason = 'ok')::BIGINT AS n_accepted
FROM judged GROUP BY ALL
"""


def late_log_rows(spark: SparkSession, root: str, lateness_seconds: int = 3600) -> DataFrame:
    """Attempts that reached the log more than an hour after they happened."""
    cols = ["attempt_id", "run_id", "fetched_at", "logged_at"]
    return reports.late_log_rows(distinct_on(_log(spark, root), cols), lateness_seconds)


LATE_LOG_ROWS_SQL = """
SELECT attempt_id, run_id, fetched_at, logged_at,
  floor((epoch_us(logged_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS lag_seconds
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
WHERE epoch_us(logged_at) - epoch_us(fetched_at) > 3600000000
"""


def top_retried_urls(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most attempted URLs with their successful fetches."""
    cols = ["attempt_id", "source_url", "status", "error"]
    return reports.top_retried_urls(distinct_on(_log(spark, root), cols), k)


TOP_RETRIED_URLS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_attempts DESC, source_url::BLOB ASC)::INTEGER AS rank,
         source_url, n_attempts, n_fetched_ok
  FROM (SELECT source_url, count(*)::BIGINT AS n_attempts,
          count(*) FILTER (WHERE error IS NULL AND status IS NOT NULL AND status < 400)::BIGINT AS n_fetched_ok
        FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log) GROUP BY source_url)
) WHERE rank <= 100
"""


def host_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Download outcomes and mean latency per image host."""
    cols = ["attempt_id", "source_url", "status", "error", "elapsed_ms"]
    return reports.host_fetch_health(distinct_on(_log(spark, root), cols))


HOST_FETCH_HEALTH_SQL = f"""
SELECT {HOST_EXPR} AS host, count(*)::BIGINT AS n_attempts,
  count(*) FILTER (WHERE error IS NOT NULL OR status IS NULL)::BIGINT AS n_transport_errors,
  count(*) FILTER (WHERE NOT (error IS NOT NULL OR status IS NULL) AND status >= 400)::BIGINT AS n_http_errors,
  count(*) FILTER (WHERE error IS NULL AND status IS NOT NULL AND status < 400)::BIGINT AS n_ok,
  avg(elapsed_ms)::DOUBLE AS mean_elapsed_ms
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log) GROUP BY 1
"""


def union_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The stored manifest followed by the newly accepted first successes."""
    new = selection.dedup_first_success(judged_rows(_log(spark, root)))
    return selection.union_manifests(read_table(spark, root, "prior_manifest"), new)


UNION_MANIFESTS_SQL = JUDGED_ATTEMPTS + """
SELECT 'prior' AS origin, source, source_url, NULL::BIGINT AS attempt_id FROM prior_manifest
UNION ALL
SELECT 'new', source, source_url, attempt_id FROM first_success
"""


def yield_by_query(spark: SparkSession, root: str) -> DataFrame:
    """New images per search spec, zeros included."""
    judged = judged_rows(_log(spark, root)).withColumn("query_idx", F.col("seq.query_idx"))
    first = selection.dedup_first_success(judged, ("attempt_id", "run_id", "query_idx"))
    return selection.yield_by_query(read_table(spark, root, "search_specs"), first)


YIELD_BY_QUERY_SQL = JUDGED_ATTEMPTS + """
SELECT s.search_id, s.source, s.query, count(f.attempt_id)::BIGINT AS n_new
FROM search_specs s LEFT JOIN first_success f ON f.source = s.source AND f.seq.query_idx = s.query_idx
GROUP BY s.search_id, s.source, s.query
"""


def manifest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored manifest merged with new first successes, one row per (source, URL).

    The merged table, with every column of the manifest, is written to the
    job's output folder (replacing the previous merge of the same inputs, so
    a rerun changes nothing); its keys, origin, attempt and filename are
    returned as stored.
    """
    cols = [
        "attempt_id", "seq", "search_term", "item_id", "caption", "property_url", "fetched_at", "width", "height", "n_bytes",
    ]
    first = first_accepted_per_key(judged_rows(_log(spark, root)), ["source", "source_url"], attempt_order(), cols)
    named = first.withColumn("filename", selection.manifest_filename())
    merged = selection.manifest_upsert(read_table(spark, root, "prior_manifest"), mf.manifest_records(named, "filename"))
    path = output_dir(spark, "manifest_upsert") + "/manifest"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("source", "source_url", "origin", "attempt_id", "filename")


MANIFEST_UPSERT_SQL = JUDGED_ATTEMPTS + f"""
SELECT source, source_url, 'prior' AS origin, NULL::BIGINT AS attempt_id, min(filename) AS filename
FROM prior_manifest GROUP BY source, source_url
UNION ALL
SELECT source, source_url, 'new', attempt_id,
  CASE source WHEN 'sample_dataset' THEN 'sample_' || printf('%03d', seq.pos)
              WHEN 'gallery' THEN 'gallery_' || replace(coalesce(search_term, ''), ' ', '_')
              WHEN 'coco_dataset' THEN 'coco_sample' ELSE source END
  || '_' || substr(md5(source_url), 1, 8) || '.' ||
  CASE WHEN source IN ('photo_api', 'tag_api', 'listing') THEN {RAW_EXT} ELSE {PATH_EXT} END
FROM first_success f
WHERE NOT EXISTS (SELECT 1 FROM prior_manifest m WHERE m.source = f.source AND m.source_url = f.source_url)
"""



def content_type_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Fetched bodies whose declared content type disagrees with their bytes, per source."""
    return reports.content_type_mismatches(distinct_attempts(with_profile(_log(spark, root))))


CONTENT_TYPE_MISMATCHES_SQL = JUDGED_ATTEMPTS + """
SELECT source, declared_type, format AS sniffed_format, count(*)::BIGINT AS n_attempts FROM (
  SELECT source, format, lower(trim(split_part(content_type, ';', 1))) AS declared_type FROM profiled
  WHERE error IS NULL AND status IS NOT NULL AND status < 400 AND body_head IS NOT NULL)
WHERE (CASE declared_type WHEN 'image/jpeg' THEN 'jpeg' WHEN 'image/jpg' THEN 'jpeg' WHEN 'image/png' THEN 'png'
            WHEN 'image/webp' THEN 'webp' WHEN 'image/gif' THEN 'gif' END) IS DISTINCT FROM format
GROUP BY ALL
"""


def refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """The image URLs that the next run should try again, written as a table."""
    queue = reports.refetch_queue(judged_attempts(_log(spark, root)), read_table(spark, root, "prior_manifest"))
    path = output_dir(spark, "refetch_queue")
    queue.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REFETCH_QUEUE_SQL = JUDGED_ATTEMPTS + """
SELECT source, source_url, count(*)::BIGINT AS n_attempts, max(fetched_at) AS last_fetched_at,
  arg_max(reason, (fetched_at, attempt_id)) AS last_reason
FROM judged j
WHERE NOT EXISTS (SELECT 1 FROM prior_manifest m WHERE m.source = j.source AND m.source_url = j.source_url)
GROUP BY source, source_url HAVING count(*) FILTER (WHERE reason = 'ok') = 0
"""
