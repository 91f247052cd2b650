"""End-to-end collection jobs: candidates -> first recorded outcome -> manifest.

Every collection follows the same plan:

1. build candidates with an explicit order key (Spark rows have no order);
2. look up each candidate URL's first recorded download attempt of its
   source, with the verdict of the source's validation profile;
3. keep, per (source, URL), the first accepted candidate;
4. name the images and write the manifest plus side outputs.

Step 2 is an aggregate over the download log, restricted to the candidate
URLs afterwards, and step 3 a ``min`` over a struct, so both combine
on the map side and a URL holding a large share of the log stays cheap.
The manifest is checkpointed once (in the shared checkpoint folder) and
every output is written from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.functions.naming import extension_from_path, extension_from_raw_url, term_prefix, url_hash
from picsift.functions.urls import contains_any, upgrade_thumbnail_url
from picsift.operators import manifest as mf
from picsift.operators import storage as st
from picsift.operators.attempts import first_attempt_per_url, first_per_key, judged_rows
from picsift.plans.coco_jobs import _SAMPLED_OUTCOMES, sampled_outcomes
from picsift.plans.fetch_jobs import ROOM_KEYWORDS
from picsift.plans.search_jobs import _PHOTO_ENTRIES, _TAG_ENTRIES
from picsift.plans.sql_fragments import ATTEMPT_ORDER, JUDGED_ATTEMPTS, RAW_EXT
from picsift.plans.search_jobs import seed_candidates
from picsift.session import output_dir, stage_dir
from picsift.sinks.sheets import write_annotation_sheet
from picsift.sources import api, html
from picsift.sources.files import CSV_OPTIONS
from picsift.sources.tables import read_table

OUTCOME_COLUMNS = ["attempt_id", "reason", "fetched_at", "width", "height", "n_bytes"]


def recorded_outcomes(fetch_log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate (source, source_url), its first recorded attempt and verdict.

    The log is reduced to one row per key in each task before anything is
    shuffled, so neither header bytes nor a much-tried URL's rows are; a
    minimum needs no deduplication of repeated deliveries.
    """
    keys = candidates.select("source", "source_url").distinct()
    first = first_attempt_per_url(judged_rows(fetch_log), OUTCOME_COLUMNS)
    return first.join(keys, ["source", "source_url"], "left_semi")


def with_outcomes(candidates: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Candidates with their outcome columns; ``reason`` is 'not_attempted' without a record."""
    out = candidates.join(recorded_outcomes(fetch_log, candidates), ["source", "source_url"], "left")
    return out.withColumn("reason", F.coalesce("reason", F.lit("not_attempted")))


def first_accepted(judged_candidates: DataFrame, order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """Per (source, source_url), the accepted candidate first in ``order``."""
    return first_per_key(judged_candidates.where(F.col("reason") == "ok"), ["source", "source_url"], order, cols)


def _stage(df: DataFrame, name: str, root: str) -> DataFrame:
    """Compute ``df`` once: write it to the shared stage folder and read it back (lineage cut)."""
    path = stage_dir(df.sparkSession, name, root)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_counts(manifest: DataFrame, path: str) -> None:
    mf.count_by_source(manifest).write.mode("overwrite").parquet(path)


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# --- seed lists and gallery pages -------------------------------------------------------------

def keyless_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Seed-list candidates, then gallery candidates with upgraded URLs, with one order key."""
    seeds = seed_candidates(spark, root).select(
        "source", "source_url", F.col("prefix"), F.col("category"),
        F.lit(None).cast("string").alias("search_term"),
        F.struct(
            F.lit(0).cast("long").alias("k0"), F.col("list_id").cast("long").alias("k1"),
            F.col("idx").cast("long").alias("k2"), F.lit(0).cast("long").alias("k3"),
            F.lit(0).cast("long").alias("k4"),
        ).alias("order"),
    )
    pages = read_table(spark, root, "html_pages")
    specs = read_table(spark, root, "search_specs")
    gallery = html.gallery_candidates(pages, specs)
    gallery = gallery.join(pages.select("page_id", "fetched_at"), "page_id").join(
        specs.select("search_id", "query_idx"), "search_id", "left"
    )
    gallery = gallery.select(
        F.lit("gallery").alias("source"),
        upgrade_thumbnail_url("source_url").alias("source_url"),
        term_prefix("gallery", "search_term").alias("prefix"),
        F.lit(None).cast("string").alias("category"),
        "search_term",
        F.struct(
            F.lit(1).cast("long").alias("k0"), F.col("query_idx").cast("long").alias("k1"),
            F.unix_micros("fetched_at").alias("k2"), F.col("page_id").cast("long").alias("k3"),
            F.col("pos").cast("long").alias("k4"),
        ).alias("order"),
    )
    both = seeds.unionByName(gallery)
    return both.where(F.col("source_url").isNotNull() & (F.col("source_url") != ""))


def keyless_collection(spark: SparkSession, root: str) -> DataFrame:
    """Seed lists and gallery pages merged into one strictly validated manifest.

    Writes the manifest (overwriting), counts per source and in total, and
    every candidate's verdict with its reason.
    """
    judged = with_outcomes(keyless_candidates(spark, root), read_table(spark, root, "fetch_log"))
    judged = _stage(judged, "keyless_collection", root)
    base = output_dir(spark, "keyless_collection")
    judged.drop("order").write.mode("overwrite").parquet(base + "/verdicts")
    cols = ["prefix", "category", "search_term", "width", "height", "n_bytes"]
    first = first_accepted(judged, [F.col("order").alias("o")], cols)
    name = F.concat(F.col("prefix"), F.lit("_"), url_hash("source_url"), F.lit("."), extension_from_path("source_url"))
    manifest = first.select(
        "source", "source_url", name.alias("filename"), "category", "search_term", "width", "height", "n_bytes"
    )
    manifest.write.mode("overwrite").parquet(base + "/manifest")
    stored = spark.read.parquet(base + "/manifest")
    _write_counts(stored, base + "/counts")
    return stored


# --- search APIs ------------------------------------------------------------------------------

def api_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Photo- and tag-search candidates with their search spec and one order key."""
    responses = read_table(spark, root, "api_responses")
    photo = api.photo_api_candidates(responses).select(
        F.lit(api.PHOTO_API).alias("source"), "source_url", "search_id", "run_id", "page", "response_id", "pos",
        F.col("photo_id"), F.col("description"),
        F.lit(None).cast("string").alias("tag_photo_id"), F.lit(None).cast("string").alias("title"),
    )
    tag = api.tag_api_candidates(responses).select(
        F.lit(api.TAG_API).alias("source"), "source_url", "search_id", "run_id", "page", "response_id", "pos",
        F.lit(None).cast("string").alias("photo_id"), F.lit(None).cast("string").alias("description"),
        F.col("photo_id").alias("tag_photo_id"), F.col("title"),
    )
    specs = read_table(spark, root, "search_specs").select("search_id", "query_idx")
    both = photo.unionByName(tag).where(F.col("source_url") != "").join(specs, "search_id", "left")
    order = F.struct(
        F.col("query_idx").alias("k0"), F.col("run_id").alias("k1"), F.col("page").alias("k2"),
        F.col("response_id").alias("k3"), F.col("pos").alias("k4"),
    )
    return both.withColumn("order", order)


def api_collection(spark: SparkSession, root: str) -> DataFrame:
    """Recorded API searches to a basically validated CSV manifest with sheet and statistics.

    Side outputs: annotation sheet, statistics (image count, GiB, files by
    name prefix), new images per search spec (zeros included) and the
    rejected pages and entries with a reason.  Nothing is written when no
    image is accepted.
    """
    judged = with_outcomes(api_candidates(spark, root), read_table(spark, root, "fetch_log"))
    cols = ["search_id", "photo_id", "description", "tag_photo_id", "title", "fetched_at", "width", "height", "n_bytes"]
    first = first_accepted(judged, [F.col("order").alias("o")], cols)
    name = F.concat(F.col("source"), F.lit("_"), url_hash("source_url"), F.lit("."), extension_from_raw_url("source_url"))
    manifest = _stage(
        first.select(
            "source", "source_url", name.alias("filename"), "photo_id", "description", "tag_photo_id", "title",
            F.col("fetched_at").alias("downloaded_at"), "width", "height", "n_bytes", "search_id",
        ),
        "api_collection",
        root,
    )
    if manifest.isEmpty():
        return spark.createDataFrame([], manifest.drop("search_id").schema)
    base = output_dir(spark, "api_collection")
    result = manifest.drop("search_id")
    _write_csv(result, base + "/manifest_csv")
    result.write.mode("overwrite").parquet(base + "/manifest")
    write_annotation_sheet(mf.annotation_sheet(result), base + "/annotation_sheet")
    as_files = result.select(F.col("filename").alias("name"), F.col("n_bytes").alias("length"))
    st.dataset_stats_report(as_files).write.mode("overwrite").parquet(base + "/stats")
    specs = read_table(spark, root, "search_specs").where(F.col("source").isin(api.PHOTO_API, api.TAG_API))
    per_spec = manifest.groupBy("search_id").agg(F.count("*").alias("n_new"))
    specs.join(per_spec, "search_id", "left").select(
        "search_id", "source", "query", F.coalesce("n_new", F.lit(0)).alias("n_new")
    ).write.mode("overwrite").parquet(base + "/new_per_query")
    api.response_rejects(read_table(spark, root, "api_responses")).write.mode("overwrite").parquet(base + "/rejects")
    return spark.read.parquet(base + "/manifest")


# --- property listings ------------------------------------------------------------------------

def listing_candidates(spark: SparkSession, root: str, keywords: Sequence[str] = ROOM_KEYWORDS) -> DataFrame:
    """Photos of linked property pages (first ten per page, src only) that mention a room keyword."""
    pages = read_table(spark, root, "html_pages")
    links = html.listing_links(pages)
    photos = html.listing_photo_join(links, html.listing_photo_candidates(pages))
    photos = photos.where(F.col("source_url").isNotNull())
    photos = photos.where(contains_any(F.lower("source_url"), list(keywords)))
    photos = photos.join(pages.select("page_id", "fetched_at"), "page_id")
    order = F.struct(F.unix_micros("fetched_at").alias("k0"), F.col("page_id").alias("k1"), F.col("pos").alias("k2"))
    return photos.select(F.lit("listing").alias("source"), "source_url", "property_url", "page_id", "pos",
                         order.alias("order"))


def listing_collection(spark: SparkSession, root: str) -> DataFrame:
    """Property photos that passed basic validation, as a CSV manifest.

    Side outputs: listings found per search, photos kept per listing, and the
    rejected photos with their reason.
    """
    judged = with_outcomes(listing_candidates(spark, root), read_table(spark, root, "fetch_log"))
    judged = _stage(judged, "listing_collection", root)
    cols = ["property_url", "fetched_at", "width", "height", "n_bytes"]
    first = first_accepted(judged, [F.col("order").alias("o")], cols)
    name = F.concat(F.lit("listing_"), url_hash("source_url"), F.lit("."), extension_from_raw_url("source_url"))
    manifest = first.select(
        "source_url", "source", name.alias("filename"), "property_url",
        F.col("fetched_at").alias("downloaded_at"), "width", "height", "n_bytes",
    )
    base = output_dir(spark, "listing_collection")
    manifest.write.mode("overwrite").parquet(base + "/manifest")
    stored = spark.read.parquet(base + "/manifest")
    _write_csv(stored, base + "/manifest_csv")
    pages = read_table(spark, root, "html_pages")
    html.listing_links(pages).groupBy("search_id").agg(
        F.count_distinct("property_url").alias("n_listings")
    ).write.mode("overwrite").parquet(base + "/listings_per_search")
    stored.groupBy("property_url").agg(F.count("*").alias("n_photos")).write.mode("overwrite").parquet(
        base + "/photos_per_listing"
    )
    judged.where(F.col("reason") != "ok").drop("order").write.mode("overwrite").parquet(base + "/rejected")
    return stored


# --- COCO sample ------------------------------------------------------------------------------

def coco_sample_collection(
    spark: SparkSession, root: str, seed: str = "42", draw: int = 1000, quota: int = 1000
) -> DataFrame:
    """A seeded, strictly validated sample of index images with a manifest and source counts.

    Side outputs: counts per source and in total, and the sampled images that
    failed or were rejected, with their reason.
    """
    outcomes = sampled_outcomes(spark, root, seed, draw).withColumn(
        "reason", F.coalesce("reason", F.lit("not_attempted"))
    )
    outcomes = _stage(outcomes, "coco_sample_collection", root)
    kept = outcomes.where(F.col("reason") == "ok").orderBy("rank").limit(quota)
    name = F.concat(F.lit("coco_sample_"), url_hash("source_url"), F.lit("."), extension_from_path("source_url"))
    manifest = kept.select(
        F.col("image_id").alias("coco_id"), F.col("rank").alias("sample_rank"), name.alias("filename"),
        "source_url", F.lit("coco_dataset").alias("source"), F.lit(mf.COCO_CATEGORY).alias("category"),
        "width", "height", "n_bytes",
    )
    base = output_dir(spark, "coco_sample_collection")
    manifest.write.mode("overwrite").parquet(base + "/manifest")
    stored = spark.read.parquet(base + "/manifest")
    _write_counts(stored, base + "/counts")
    outcomes.where(F.col("reason") != "ok").write.mode("overwrite").parquet(base + "/rejected")
    return stored


COCO_SAMPLE_COLLECTION_SQL = _SAMPLED_OUTCOMES + r"""
SELECT image_id AS coco_id, rank AS sample_rank,
  'coco_sample_' || substr(md5(source_url), 1, 8) || '.' ||
  CASE WHEN lower(string_split(regexp_replace(regexp_extract(source_url,
    '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '.')[-1])
    IN ('jpg', 'jpeg', 'png', 'webp') THEN lower(string_split(regexp_replace(regexp_extract(source_url,
    '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '.')[-1]) ELSE 'jpg' END
    AS filename,
  source_url, 'coco_dataset' AS source, 'tv_detection' AS category, width, height, n_bytes
FROM outcomes WHERE reason = 'ok' ORDER BY rank LIMIT 1000
"""


API_COLLECTION_SQL = JUDGED_ATTEMPTS.rstrip() + f""",
cands AS (
  SELECT 'photo_api' AS source, source_url, search_id, run_id, page, response_id, pos, photo_id, description,
         NULL::VARCHAR AS tag_photo_id, NULL::VARCHAR AS title FROM {_PHOTO_ENTRIES} WHERE source_url IS NOT NULL
  UNION ALL
  SELECT 'tag_api', source_url, search_id, run_id, page, response_id, pos, NULL, NULL, photo_id, title
  FROM {_TAG_ENTRIES} WHERE source_url IS NOT NULL
),
first_try AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, source_url ORDER BY {ATTEMPT_ORDER}) AS rn
                 FROM judged WHERE source IN ('photo_api', 'tag_api')) WHERE rn = 1
),
ranked AS (
  SELECT c.*, f.fetched_at, f.width, f.height, f.n_bytes, row_number() OVER (
    PARTITION BY c.source, c.source_url ORDER BY s.query_idx, c.run_id, c.page, c.response_id, c.pos) AS rk
  FROM cands c JOIN first_try f ON f.source = c.source AND f.source_url = c.source_url
  LEFT JOIN search_specs s ON s.search_id = c.search_id
  WHERE f.reason = 'ok' AND c.source_url <> ''
)
SELECT source, source_url, source || '_' || substr(md5(source_url), 1, 8) || '.' || {RAW_EXT} AS filename,
  photo_id, description, tag_photo_id, title, fetched_at AS downloaded_at, width, height, n_bytes
FROM ranked WHERE rk = 1
"""


# --- where images get lost ----------------------------------------------------------------------

def found_urls(spark: SparkSession, root: str) -> DataFrame:
    """The distinct image URLs that each search found: search_id, source, source_url."""
    pages, specs = read_table(spark, root, "html_pages"), read_table(spark, root, "search_specs")
    gallery = html.gallery_candidates(pages, specs)
    gallery = gallery.select("search_id", F.lit("gallery"), upgrade_thumbnail_url("source_url"))
    links = html.listing_links(pages)
    photos = html.listing_photo_join(links, html.listing_photo_candidates(pages)).select("property_url", "source_url")
    listing = links.select("search_id", "property_url").distinct().join(photos.distinct(), "property_url")
    found = api_candidates(spark, root).select("search_id", "source", "source_url")
    found = found.union(gallery).union(listing.select("search_id", F.lit("listing"), "source_url"))
    return found.where("source_url <> ''").distinct()


def collection_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per search spec, zeros included: its pages, the image URLs they gave, and how far those came."""
    tried = judged_rows(read_table(spark, root, "fetch_log")).groupBy("source", "source_url").agg(
        F.bool_or("fetched_ok").alias("fetched"), F.bool_or("accepted").alias("accepted")
    )
    urls = found_urls(spark, root).join(tried.withColumn("attempted", F.lit(True)), ["source", "source_url"], "left")
    urls = urls.groupBy("search_id").agg(
        F.count("*").alias("n_urls"), F.count_if("attempted").alias("n_attempted"),
        F.count_if("fetched").alias("n_fetched"), F.count_if("accepted").alias("n_accepted"),
    )
    outcomes = api.parsed_responses(read_table(spark, root, "api_responses")).select("search_id", "outcome")
    stored = read_table(spark, root, "html_pages").select("search_id", html.page_outcome().alias("outcome"))
    pages = outcomes.union(stored).groupBy("search_id").agg(
        F.count("*").alias("n_pages"), F.count_if(F.col("outcome") == "ok").alias("n_pages_ok")
    )
    specs = read_table(spark, root, "search_specs").select("search_id", "source", "query")
    counts = ["n_pages", "n_pages_ok", "n_urls", "n_attempted", "n_fetched", "n_accepted"]
    joined = specs.join(pages, "search_id", "left").join(urls, "search_id", "left")
    return joined.select("search_id", "source", "query", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
