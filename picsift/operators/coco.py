"""COCO-style index: ingest, category selection, lookups and sampled URLs.

Annotations can be delivered twice (identical rows sharing ``ann_id``) and
can point at images missing from the index.  Category names compare exactly:
'tv' and 'tv ' are different categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picsift.functions.urls import coco_image_url

# Download location of the index's training images.
COCO_IMAGE_BASE = "http://images.cocoset.example/train2017"


def distinct_annotations(annotations: DataFrame) -> DataFrame:
    return annotations.dropDuplicates(["ann_id"])


def annotated_index(images: DataFrame, annotations: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per distinct annotation with its category name and whether its image is known."""
    anns = distinct_annotations(annotations)
    known = images.select("image_id", F.lit(True).alias("image_known"))
    cats = categories.select("category_id", "name")
    out = anns.join(cats, "category_id", "left").join(known, "image_id", "left")
    return out.select(
        "ann_id", "image_id", "category_id", "name",
        F.coalesce("image_known", F.lit(False)).alias("image_known"), "iscrowd", "area", "bbox",
    )


def images_by_category(
    images: DataFrame, annotations: DataFrame, categories: DataFrame, names: Sequence[str] = ("tv",)
) -> DataFrame:
    """Images that have, for every given name, an annotation of a category with that name."""
    wanted = sorted(set(names))
    cats = categories.where(F.col("name").isin(*wanted)).select("category_id", "name")
    hits = annotations.select("image_id", "category_id").join(cats, "category_id").select("image_id", "name")
    per_image = hits.distinct().groupBy("image_id").agg(F.count("*").alias("n_names"))
    full = per_image.where(F.col("n_names") == len(wanted)).select("image_id")
    return images.join(full, "image_id", "left_semi").select("image_id", "coco_url")


def image_lookup(selected: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` selected images with the lowest ids (all when fewer)."""
    return selected.orderBy("image_id").limit(n).select("image_id", "coco_url")


def image_urls(images: DataFrame, base: str = COCO_IMAGE_BASE) -> DataFrame:
    """Download URL of every index image, built from its id."""
    return images.select("image_id", coco_image_url(base, "image_id").alias("url"))


def category_image_counts(images: DataFrame, annotations: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: distinct annotations (unknown images included) and distinct known images."""
    anns = annotations.select("ann_id", "image_id", "category_id")
    known = images.select("image_id", F.lit(True).alias("known"))
    tagged = anns.join(known, "image_id", "left")
    per_cat = tagged.groupBy("category_id").agg(
        F.count_distinct("ann_id").alias("n_annotations"),
        F.count_distinct(F.when(F.col("known"), F.col("image_id"))).alias("n_images"),
    )
    out = categories.select("category_id", "name").join(per_cat, "category_id", "left")
    return out.select(
        "category_id", "name",
        F.coalesce("n_annotations", F.lit(0)).cast("bigint").alias("n_annotations"),
        F.coalesce("n_images", F.lit(0)).cast("bigint").alias("n_images"),
    )
