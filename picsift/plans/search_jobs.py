"""Jobs from search specs, recorded API responses, stored pages and seed lists to candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.functions.naming import padded_prefix
from picsift.functions.urls import gallery_search_url, listing_search_url
from picsift.session import output_dir
from picsift.sources import api, html
from picsift.sources.tables import read_table

# Site roots of the gallery and the property search.
GALLERY_BASE = "https://www.stockvista.example"
LISTING_BASE = "https://www.homeroster.example"
# Page sizes used when a spec leaves per_page empty.
DEFAULT_PER_PAGE = {"photo_api": 30, "tag_api": 100}
# Fixed request parameters of the tag-search API, in request order.
TAG_API_FIXED = {
    "method": "photos.search",
    "tag_mode": "any",
    "media": "photos",
    "format": "json",
    "nojsoncallback": "1",
    "extras": "url_b,url_c",
}
SEED_SOURCE, SEED_CATEGORY = "sample_dataset", "living_room"


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_specs")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "html_pages")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def page_requests(specs: DataFrame) -> DataFrame:
    """One request per API spec and page 1..pages, with its query parameters.

    Specs with fewer than one page give no rows (``sequence(1, 0)`` would
    count down).  No credential is ever a column; the fetcher adds it.
    """
    s = specs.where(F.col("source").isin("photo_api", "tag_api") & (F.col("pages") >= 1))
    s = s.withColumn("page", F.explode(F.sequence(F.lit(1), F.col("pages"))))
    per_page = F.coalesce(
        F.col("per_page"),
        F.when(F.col("source") == "photo_api", F.lit(DEFAULT_PER_PAGE["photo_api"])).otherwise(
            F.lit(DEFAULT_PER_PAGE["tag_api"])
        ),
    ).cast("string")
    page = F.col("page").cast("string")
    photo = F.create_map(F.lit("query"), F.col("query"), F.lit("per_page"), per_page, F.lit("page"), page)
    tag = F.create_map(
        F.lit("method"), F.lit(TAG_API_FIXED["method"]),
        F.lit("tags"), F.col("query"),
        F.lit("tag_mode"), F.lit(TAG_API_FIXED["tag_mode"]),
        F.lit("media"), F.lit(TAG_API_FIXED["media"]),
        F.lit("per_page"), per_page,
        F.lit("page"), page,
        F.lit("format"), F.lit(TAG_API_FIXED["format"]),
        F.lit("nojsoncallback"), F.lit(TAG_API_FIXED["nojsoncallback"]),
        F.lit("extras"), F.lit(TAG_API_FIXED["extras"]),
    )
    params = F.when(F.col("source") == "photo_api", photo).otherwise(tag)
    return s.select("search_id", "source", "query_idx", "page", params.alias("params"))


def api_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each API search spec expanded to one request per page with its parameters."""
    return page_requests(_specs(spark, root))


API_PAGE_REQUESTS_SQL = """
SELECT search_id, source, query_idx, page::INTEGER AS page,
  CASE WHEN source = 'photo_api'
    THEN map(['query', 'per_page', 'page'],
             [query, coalesce(per_page, 30)::VARCHAR, page::VARCHAR])
    ELSE map(['method', 'tags', 'tag_mode', 'media', 'per_page', 'page', 'format', 'nojsoncallback', 'extras'],
             ['photos.search', query, 'any', 'photos', coalesce(per_page, 100)::VARCHAR, page::VARCHAR,
              'json', '1', 'url_b,url_c'])
  END AS params
FROM (SELECT *, unnest(generate_series(1, pages)) AS page FROM search_specs
      WHERE source IN ('photo_api', 'tag_api') AND pages >= 1)
"""


def gallery_search_urls(spark: SparkSession, root: str, base: str = GALLERY_BASE) -> DataFrame:
    """The gallery's search page URL of each gallery search term."""
    s = _specs(spark, root).where(F.col("source") == "gallery")
    return s.select("search_id", "query", gallery_search_url(base, "query").alias("url"))


GALLERY_SEARCH_URLS_SQL = """
SELECT search_id, query, 'https://www.stockvista.example/search/' || replace(query, ' ', '%20') || '/' AS url
FROM search_specs WHERE source = 'gallery'
"""


def listing_search_urls(
    spark: SparkSession, root: str, base: str = LISTING_BASE, keep_commas: bool = False
) -> DataFrame:
    """Property search page URLs of each location, one per result page."""
    s = _specs(spark, root).where((F.col("source") == "listing") & (F.col("pages") >= 1))
    s = s.withColumn("page", F.explode(F.sequence(F.lit(1), F.col("pages"))))
    return s.select("search_id", "page", listing_search_url(base, "query", "page", keep_commas).alias("url"))


LISTING_SEARCH_URLS_SQL = """
SELECT search_id, page::INTEGER AS page,
  'https://www.homeroster.example/homes/' || replace(replace(query, ',', ''), ' ', '-') || '_rb/'
  || page::VARCHAR || '_p/' AS url
FROM (SELECT *, unnest(generate_series(1, pages)) AS page FROM search_specs WHERE source = 'listing' AND pages >= 1)
"""


def api_response_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Classify responses; write parsed entries and quarantine failed responses."""
    responses = _responses(spark, root)
    base = output_dir(spark, "api_responses")
    outcomes = api.response_outcomes(responses)
    outcomes.write.mode("overwrite").parquet(base + "/outcomes")
    stored = spark.read.parquet(base + "/outcomes")
    api.response_entries(responses).withColumn("entry", F.to_json("entry")).write.mode("overwrite").partitionBy("source").parquet(base + "/entries")
    failed = api.parsed_responses(responses).where("outcome <> 'ok'").select(*responses.columns, "outcome")
    failed.write.mode("overwrite").parquet(base + "/quarantine")
    return stored


_VALID_BODY = "(CASE WHEN json_valid(body) THEN body END)"
_WELL_FORMED = f"coalesce(json_type({_VALID_BODY}) = 'OBJECT', false)"
_OUTCOME = f"""CASE WHEN status IS NULL OR error IS NOT NULL THEN 'transport_error'
     WHEN status >= 400 THEN 'http_error'
     WHEN NOT {_WELL_FORMED} THEN 'malformed'
     WHEN source = 'tag_api' AND coalesce(json_type({_VALID_BODY}, '$.photos.photo'), '') <> 'ARRAY'
       THEN 'api_error'
     WHEN source = 'photo_api' AND coalesce(json_type({_VALID_BODY}, '$.results'), '') <> 'ARRAY'
       THEN 'no_results'
     ELSE 'ok' END"""

API_RESPONSE_INGEST_SQL = f"""
SELECT response_id, run_id, search_id, source, page, outcome,
  CASE WHEN outcome = 'ok' THEN
    (CASE WHEN source = 'photo_api' THEN json_array_length({_VALID_BODY}, '$.results')
          ELSE json_array_length({_VALID_BODY}, '$.photos.photo') END)::INTEGER END AS n_entries
FROM (SELECT *, {_OUTCOME} AS outcome FROM api_responses)
"""

_OK_RESPONSES = f"(SELECT * FROM (SELECT *, {_OUTCOME} AS outcome FROM api_responses) WHERE outcome = 'ok')"

_PHOTO_ENTRIES = f"""
(SELECT response_id, run_id, search_id, page, pos, json_extract_string(e, '$.id') AS photo_id,
   CASE WHEN json_type(e, '$.urls.regular') = 'VARCHAR' THEN json_extract_string(e, '$.urls.regular') END
     AS source_url,
   CASE WHEN json_exists(e, '$.description') THEN json_extract_string(e, '$.description') ELSE '' END
     AS description
 FROM (SELECT response_id, run_id, search_id, page,
         unnest(json_extract(body, '$.results[*]')) AS e,
         unnest(generate_series(0, json_array_length(body, '$.results')::BIGINT - 1))::INTEGER AS pos
       FROM {_OK_RESPONSES} WHERE source = 'photo_api'))
"""

_TAG_ENTRIES = f"""
(SELECT response_id, run_id, search_id, page, pos, json_extract_string(e, '$.id') AS photo_id,
   coalesce(nullif(CASE WHEN json_type(e, '$.url_b') = 'VARCHAR' THEN json_extract_string(e, '$.url_b') END, ''),
            nullif(CASE WHEN json_type(e, '$.url_c') = 'VARCHAR' THEN json_extract_string(e, '$.url_c') END, ''))
     AS source_url,
   CASE WHEN json_exists(e, '$.title') THEN json_extract_string(e, '$.title') ELSE '' END AS title
 FROM (SELECT response_id, run_id, search_id, page,
         unnest(json_extract(body, '$.photos.photo[*]')) AS e,
         unnest(generate_series(0, json_array_length(body, '$.photos.photo')::BIGINT - 1))::INTEGER AS pos
       FROM {_OK_RESPONSES} WHERE source = 'tag_api'))
"""


def photo_api_candidates(spark: SparkSession, root: str) -> DataFrame:
    """One candidate per photo-search result entry with a URL."""
    return api.photo_api_candidates(_responses(spark, root))


PHOTO_API_CANDIDATES_SQL = f"""
SELECT response_id, run_id, search_id, page, pos, photo_id, source_url, description
FROM {_PHOTO_ENTRIES} WHERE source_url IS NOT NULL
"""


def tag_api_candidates(spark: SparkSession, root: str) -> DataFrame:
    """One candidate per tag-search photo entry with a large or medium URL."""
    return api.tag_api_candidates(_responses(spark, root))


TAG_API_CANDIDATES_SQL = f"""
SELECT response_id, run_id, search_id, page, pos, photo_id, source_url, title
FROM {_TAG_ENTRIES} WHERE source_url IS NOT NULL
"""


def pick_image_url(spark: SparkSession, root: str) -> DataFrame:
    """The chosen URL of every tag-search photo entry."""
    return api.pick_image_url(_responses(spark, root))


PICK_IMAGE_URL_SQL = f"SELECT response_id, pos, source_url AS url FROM {_TAG_ENTRIES}"


def api_response_rejects(spark: SparkSession, root: str) -> DataFrame:
    """A reject row with a reason for every failed page and every entry without a URL."""
    return api.response_rejects(_responses(spark, root))


API_RESPONSE_REJECTS_SQL = f"""
SELECT response_id, source, NULL::INTEGER AS pos,
  CASE outcome WHEN 'malformed' THEN 'malformed_body' WHEN 'api_error' THEN 'missing_photo_list' ELSE outcome END
    AS reason
FROM (SELECT *, {_OUTCOME} AS outcome FROM api_responses)
WHERE outcome IN ('transport_error', 'http_error', 'malformed', 'api_error')
UNION ALL
SELECT response_id, 'photo_api', pos, 'missing_url' FROM {_PHOTO_ENTRIES} WHERE source_url IS NULL
UNION ALL
SELECT response_id, 'tag_api', pos, 'missing_url' FROM {_TAG_ENTRIES} WHERE source_url IS NULL
"""


def pages_until_error(spark: SparkSession, root: str) -> DataFrame:
    """Successful responses marked with whether they survive abandoning a query at its first failed page."""
    return api.pages_until_error(_responses(spark, root))


PAGES_UNTIL_ERROR_SQL = f"""
WITH r AS (SELECT *, {_OUTCOME} NOT IN ('transport_error', 'http_error', 'malformed', 'api_error') AS ok
           FROM api_responses),
pages AS (SELECT run_id, search_id, page, bool_or(ok) AS page_ok FROM r GROUP BY ALL),
ff AS (SELECT run_id, search_id, min(page) AS first_failed FROM pages WHERE NOT page_ok GROUP BY ALL)
SELECT response_id, r.run_id, r.search_id, page, (first_failed IS NULL OR page < first_failed) AS kept_stop
FROM r LEFT JOIN ff ON r.run_id = ff.run_id AND r.search_id = ff.search_id WHERE ok
"""


def html_elements(spark: SparkSession, root: str, tags: Sequence[str] = ("img", "a")) -> DataFrame:
    """Elements of the requested tags of every stored page, with all attributes, in document order."""
    return html.html_elements(_pages(spark, root), tags)


def html_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Classify pages; write usable ones partitioned by kind and quarantine failed ones, whole."""
    pages = _pages(spark, root)
    base = output_dir(spark, "html_pages")
    checked = html.page_ingest(pages)
    checked.write.mode("overwrite").parquet(base + "/checked")
    stored = spark.read.parquet(base + "/checked")
    usable = pages.where(html.page_outcome() == "ok")
    usable.write.mode("overwrite").partitionBy("kind").parquet(base + "/pages")
    failed = pages.withColumn("outcome", html.page_outcome()).where("outcome <> 'ok'")
    failed.write.mode("overwrite").parquet(base + "/quarantine")
    return stored


def gallery_candidates(spark: SparkSession, root: str) -> DataFrame:
    """First ten photo-grid images of each gallery search page with URL and search term."""
    return html.gallery_candidates(_pages(spark, root), _specs(spark, root))


def listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Links to property pages found on listing search pages."""
    return html.listing_links(_pages(spark, root))


def listing_photo_candidates(spark: SparkSession, root: str) -> DataFrame:
    """First ten photo images of each property page with absolute URL and property URL."""
    return html.listing_photo_candidates(_pages(spark, root))


def listing_photo_join(spark: SparkSession, root: str) -> DataFrame:
    """Photos of the property pages that search pages link to."""
    pages = _pages(spark, root)
    return html.listing_photo_join(html.listing_links(pages), html.listing_photo_candidates(pages))


def seed_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Seed-list rows as candidates with constant labels and positional prefixes."""
    seeds = read_table(spark, root, "start_urls")
    return seeds.select(
        "entry_id", "list_id", "idx", F.col("url").alias("source_url"),
        F.lit(SEED_SOURCE).alias("source"), F.lit(SEED_CATEGORY).alias("category"),
        padded_prefix("sample", "idx").alias("prefix"),
    )


SEED_CANDIDATES_SQL = """
SELECT entry_id, list_id, idx, url AS source_url, 'sample_dataset' AS source, 'living_room' AS category,
  'sample_' || printf('%03d', idx) AS prefix
FROM start_urls
"""


def url_present_filter(spark: SparkSession, root: str) -> DataFrame:
    """Seed rows that have a URL (spaces count as content)."""
    seeds = read_table(spark, root, "start_urls")
    return seeds.where(F.col("url").isNotNull() & (F.length("url") > 0)).select("entry_id", "url")


URL_PRESENT_FILTER_SQL = "SELECT entry_id, url FROM start_urls WHERE url IS NOT NULL AND url <> ''"
