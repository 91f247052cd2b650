"""Checks and summaries of hand-filled annotation rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A box: four non-negative integers separated by commas, spaces allowed around each.
BOX_PATTERN = r"^ *[0-9]+ *, *[0-9]+ *, *[0-9]+ *, *[0-9]+ *\z"
# Score range of a filled row.
MIN_QUALITY, MAX_QUALITY = 1, 5


def valid_box(box: str) -> Column:
    return F.coalesce(F.col(box).rlike(BOX_PATTERN), F.lit(False))


def normalized_room(col: str = "room_type") -> Column:
    """Room type trimmed of white space, lower-cased, inner spaces as '_'; null for null or ''."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    norm = F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))
    return F.when(norm != "", norm)


def annotation_problems(labels: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every label row with ``valid`` and the first ``problem`` that applies.

    Problems: 'unknown_file', 'bad_quality', 'missing_presence',
    'bad_tv_bbox', 'bad_fireplace_bbox'.  Boxes of absent objects are not
    checked.
    """
    known = manifest.select(F.col("filename").alias("_known")).distinct()
    joined = labels.join(known, labels["filename"] == known["_known"], "left")
    q = F.col("quality_score")
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_file"))
        .when(q.isNull() | (q < MIN_QUALITY) | (q > MAX_QUALITY), F.lit("bad_quality"))
        .when(F.col("tv_present").isNull() | F.col("fireplace_present").isNull(), F.lit("missing_presence"))
        .when(F.col("tv_present") & ~valid_box("tv_bbox"), F.lit("bad_tv_bbox"))
        .when(F.col("fireplace_present") & ~valid_box("fireplace_bbox"), F.lit("bad_fireplace_bbox"))
    )
    checked = joined.withColumn("problem", problem).drop("_known")
    return checked.withColumn("valid", F.col("problem").isNull())


def _agree(col: Column) -> Column:
    """All non-null values equal (true when fewer than two are non-null).

    min == max over the non-null values is a plain combinable aggregate,
    unlike a distinct count.
    """
    return F.coalesce(F.min(col) == F.max(col), F.lit(True))


def label_agreement(labels: DataFrame) -> DataFrame:
    """For filenames labelled at least twice: do the non-null answers agree?"""
    out = labels.groupBy("filename").agg(
        F.count("*").alias("n_labels"),
        _agree(F.col("tv_present")).alias("tv_agree"),
        _agree(F.col("fireplace_present")).alias("fireplace_agree"),
        _agree(normalized_room()).alias("room_agree"),
    )
    return out.where(F.col("n_labels") >= 2)


def room_type_label_counts(labels: DataFrame) -> DataFrame:
    """Label rows per normalised room ('unknown' for null or ''), with TV and fireplace counts."""
    room = F.coalesce(normalized_room(), F.lit("unknown"))
    return labels.groupBy(room.alias("room")).agg(
        F.count("*").alias("n_labels"),
        F.count_if(F.coalesce(F.col("tv_present"), F.lit(False))).alias("n_tv"),
        F.count_if(F.coalesce(F.col("fireplace_present"), F.lit(False))).alias("n_fireplace"),
    )


def annotation_coverage(labels: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per source: distinct manifest filenames and how many have at least one valid label row."""
    files = manifest.select(F.coalesce("source", F.lit("unknown")).alias("source"), "filename").distinct()
    valid = annotation_problems(labels, manifest).where("valid").select("filename").distinct()
    marked = files.join(valid.withColumn("labelled", F.lit(True)), "filename", "left")
    return marked.groupBy("source").agg(
        F.count("*").alias("n_images"), F.count_if(F.coalesce("labelled", F.lit(False))).alias("n_labelled")
    )


def labelled_images(checked: DataFrame, manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Label rows with their image's URL, sources and stored files, and the ``problem`` that leaves a row out.

    ``checked`` comes from :func:`annotation_problems`, ``files`` holds the
    path, name and length of each stored file.
    """
    known = manifest.groupBy("filename").agg(
        F.min("source_url").alias("source_url"), F.max("source_url").alias("_last_url"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    stored = files.where("length > 0").groupBy(F.col("name").alias("filename"))
    stored = stored.agg(F.sort_array(F.collect_list("path")).alias("paths"))
    joined = checked.join(known, "filename", "left").join(stored, "filename", "left")
    shared = F.when(F.col("source_url") != F.col("_last_url"), F.lit("ambiguous_file"))

    def box(present: str, name: str) -> Column:
        return F.when(F.col(present), F.regexp_replace(name, r"\s+", "")).alias(name)

    return joined.select(
        "label_id", "filename", "source_url", "sources",
        F.coalesce("paths", F.array().cast("array<string>")).alias("paths"),
        "tv_present", "fireplace_present", box("tv_present", "tv_bbox"), box("fireplace_present", "fireplace_bbox"),
        normalized_room().alias("room_type"), "quality_score", F.coalesce("problem", shared).alias("problem"),
    )
