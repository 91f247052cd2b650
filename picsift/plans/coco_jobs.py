"""Jobs over the COCO-style index: ingest, selection by category, sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.functions.naming import extension_from_path, url_hash
from picsift.operators import coco
from picsift.operators.attempts import first_attempt_per_url, judged_rows
from picsift.operators.selection import sample_exact as draw_sample
from picsift.plans.sql_fragments import ATTEMPT_ORDER, JUDGED_ATTEMPTS
from picsift.session import output_dir
from picsift.sources.tables import read_table

COCO_SOURCE = "coco_dataset"


def _index(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "coco_images"),
        read_table(spark, root, "coco_annotations"),
        read_table(spark, root, "coco_categories"),
    )


def coco_image_urls(spark: SparkSession, root: str, base: str = coco.COCO_IMAGE_BASE) -> DataFrame:
    """Download URL of each index image, built from its id."""
    return coco.image_urls(read_table(spark, root, "coco_images"), base)


COCO_IMAGE_URLS_SQL = """
SELECT image_id, 'http://images.cocoset.example/train2017/' || printf('%012d', image_id) || '.jpg' AS url
FROM coco_images
"""


def sample_exact(spark: SparkSession, root: str, seed: str = "42", n: int = 1000) -> DataFrame:
    """Exactly n index images (or all), reproducible for a seed."""
    return draw_sample(read_table(spark, root, "coco_images"), seed, n)


SAMPLE_EXACT_SQL = """
SELECT image_id, rank FROM (
  SELECT image_id, row_number() OVER (ORDER BY md5('42:' || image_id::VARCHAR), image_id)::INTEGER AS rank
  FROM coco_images) WHERE rank <= 1000
"""


def sampled_outcomes(
    spark: SparkSession, root: str, seed: str = "42", draw: int = 1000, base: str = coco.COCO_IMAGE_BASE
) -> DataFrame:
    """The seeded sample with each image's URL and its first recorded download attempt.

    Columns: image_id, rank, source_url, plus attempt_id, reason, width,
    height, n_bytes of the first attempt (null when the URL was never tried).
    """
    images = read_table(spark, root, "coco_images")
    sample = draw_sample(images, seed, draw).join(coco.image_urls(images, base), "image_id")
    sample = sample.withColumnRenamed("url", "source_url")
    log = read_table(spark, root, "fetch_log").where(F.col("source") == COCO_SOURCE)
    tried = log.join(sample.select("source_url"), "source_url", "left_semi")
    first = first_attempt_per_url(judged_rows(tried), ["attempt_id", "reason", "width", "height", "n_bytes"])
    return sample.join(first.drop("source"), "source_url", "left")


def success_quota(
    spark: SparkSession, root: str, seed: str = "42", draw: int = 1000, quota: int = 500
) -> DataFrame:
    """Walk the seeded sample by rank and keep the first ``quota`` accepted images."""
    outcomes = sampled_outcomes(spark, root, seed, draw)
    kept = outcomes.where(F.col("reason") == "ok").orderBy("rank").limit(quota)
    return kept.select("image_id", "rank", "attempt_id")


_SAMPLED_OUTCOMES = JUDGED_ATTEMPTS.rstrip() + f""",
sample AS (
  SELECT image_id, rank, 'http://images.cocoset.example/train2017/' || printf('%012d', image_id) || '.jpg' AS url
  FROM (SELECT image_id, row_number() OVER (ORDER BY md5('42:' || image_id::VARCHAR), image_id)::INTEGER AS rank
        FROM coco_images) WHERE rank <= 1000
),
first_try AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY {ATTEMPT_ORDER}) AS rn
                 FROM judged WHERE source = 'coco_dataset') WHERE rn = 1
),
outcomes AS (
  SELECT s.image_id, s.rank, s.url AS source_url, f.attempt_id, f.reason, f.width, f.height, f.n_bytes
  FROM sample s LEFT JOIN first_try f ON f.source_url = s.url
)
"""

SUCCESS_QUOTA_SQL = _SAMPLED_OUTCOMES + """
SELECT image_id, rank, attempt_id FROM outcomes WHERE reason = 'ok' ORDER BY rank LIMIT 500
"""


def coco_images_by_category(spark: SparkSession, root: str, names: Sequence[str] = ("tv",)) -> DataFrame:
    """Index images with an annotation of every named category."""
    return coco.images_by_category(*_index(spark, root), names)


COCO_IMAGES_BY_CATEGORY_SQL = """
SELECT image_id, coco_url FROM coco_images i WHERE EXISTS (
  SELECT 1 FROM coco_annotations a JOIN coco_categories c USING (category_id)
  WHERE a.image_id = i.image_id AND c.name = 'tv')
"""


def coco_image_lookup(spark: SparkSession, root: str, names: Sequence[str] = ("tv",), n: int = 50) -> DataFrame:
    """Download URLs of the first n selected images (lowest ids)."""
    return coco.image_lookup(coco.images_by_category(*_index(spark, root), names), n)


COCO_IMAGE_LOOKUP_SQL = COCO_IMAGES_BY_CATEGORY_SQL + " ORDER BY image_id LIMIT 50"


def coco_category_image_counts(spark: SparkSession, root: str) -> DataFrame:
    """Annotations and annotated images per category, zeros included."""
    return coco.category_image_counts(*_index(spark, root))


COCO_CATEGORY_IMAGE_COUNTS_SQL = """
SELECT c.category_id, c.name,
  (SELECT count(DISTINCT ann_id) FROM coco_annotations a WHERE a.category_id = c.category_id)::BIGINT AS n_annotations,
  (SELECT count(DISTINCT a.image_id) FROM coco_annotations a JOIN coco_images i USING (image_id)
   WHERE a.category_id = c.category_id)::BIGINT AS n_images
FROM coco_categories c
"""


def coco_index_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write images, deduplicated annotations and categories; quarantine unknown-image annotations."""
    images, annotations, categories = _index(spark, root)
    base = output_dir(spark, "coco_index")
    images.write.mode("overwrite").parquet(base + "/images")
    categories.write.mode("overwrite").parquet(base + "/categories")
    enriched = coco.annotated_index(images, annotations, categories)
    enriched.write.mode("overwrite").parquet(base + "/annotations_checked")
    checked = spark.read.parquet(base + "/annotations_checked")
    checked.where("image_known").write.mode("overwrite").parquet(base + "/annotations")
    checked.where("NOT image_known").write.mode("overwrite").parquet(base + "/quarantine")
    return checked.drop("bbox")


COCO_INDEX_INGEST_SQL = """
SELECT a.ann_id, a.image_id, a.category_id, c.name, i.image_id IS NOT NULL AS image_known, a.iscrowd, a.area
FROM (SELECT DISTINCT ON (ann_id) * FROM coco_annotations) a
LEFT JOIN coco_categories c USING (category_id)
LEFT JOIN coco_images i ON i.image_id = a.image_id
"""


def coco_tv_collection(spark: SparkSession, root: str) -> DataFrame:
    """Every index image that shows a TV and whose first recorded download passed strict validation, with its TV boxes.

    Images that have no URL, were never fetched, failed or were rejected are
    kept beside the manifest with the reason.
    """
    images, annotations, categories = _index(spark, root)
    shown = coco.images_by_category(images, annotations, categories, ["tv"])
    first = first_attempt_per_url(
        judged_rows(read_table(spark, root, "fetch_log").where("source = 'coco_dataset'")),
        ["reason", "width", "height", "n_bytes"],
    )
    outcomes = shown.join(first.drop("source").withColumnRenamed("source_url", "coco_url"), "coco_url", "left")
    no_url = F.coalesce(F.col("coco_url") == "", F.lit(True))
    reason = F.when(no_url, F.lit("no_url")).otherwise(F.coalesce("reason", F.lit("not_attempted")))
    base = output_dir(spark, "coco_tv_collection")
    outcomes.withColumn("reason", reason).write.mode("overwrite").parquet(base + "/outcomes")
    outcomes = spark.read.parquet(base + "/outcomes")
    outcomes.where("reason <> 'ok'").write.mode("overwrite").parquet(base + "/left_out")

    tv = categories.where("name = 'tv'").select("category_id")
    boxes = coco.distinct_annotations(annotations).join(tv, "category_id", "left_semi")
    boxes = boxes.groupBy("image_id").agg(F.sort_array(F.collect_list(F.struct("ann_id", "bbox"))).alias("boxes"))
    name = F.concat(F.lit("coco_tv_"), url_hash("coco_url"), F.lit("."), extension_from_path("coco_url"))
    manifest = outcomes.where("reason = 'ok'").join(boxes, "image_id").select(
        F.col("image_id").alias("coco_id"), name.alias("filename"), F.col("coco_url").alias("source_url"),
        F.lit("coco").alias("source"), F.lit("tv").alias("category"), F.col("boxes.bbox").alias("tv_boxes"),
        "width", "height", "n_bytes",
    )
    manifest.write.mode("overwrite").parquet(base + "/manifest")
    return spark.read.parquet(base + "/manifest")
