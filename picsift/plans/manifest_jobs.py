"""Jobs over the stored manifest, the image store listing and the annotation sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from picsift.operators import labels as lb
from picsift.operators import manifest as mf
from picsift.operators import storage as st
from picsift.schemas import MANIFEST
from picsift.session import output_dir
from picsift.sinks.sheets import write_annotation_sheet
from picsift.sources import files
from picsift.sources.tables import read_table

# Keywords searched for in captions by default.
CAPTION_KEYWORDS = ("tv", "fireplace", "Kamin")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prior_manifest")


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_files")


def count_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Manifest records per source and in total."""
    return mf.count_by_source(_manifest(spark, root))


COUNT_BY_SOURCE_SQL = """
SELECT coalesce(source, 'unknown') AS source, count(*)::BIGINT AS n_records,
  (SELECT count(*) FROM prior_manifest)::BIGINT AS total_records
FROM prior_manifest GROUP BY 1
"""


def caption_keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Manifest images whose caption mentions a keyword."""
    return mf.caption_keyword_filter(_manifest(spark, root), CAPTION_KEYWORDS)


CAPTION_KEYWORD_FILTER_SQL = """
SELECT filename, source_url FROM (
  SELECT *, lower(coalesce(description, '') || ' ' || coalesce(title, '')) AS txt FROM prior_manifest)
WHERE contains(txt, 'tv') OR contains(txt, 'fireplace') OR contains(txt, 'Kamin')
"""


def filename_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored filenames shared by different URLs."""
    return mf.filename_collisions(_manifest(spark, root))


FILENAME_COLLISIONS_SQL = """
SELECT filename, count(DISTINCT source_url)::BIGINT AS n_urls FROM prior_manifest
GROUP BY filename HAVING count(DISTINCT source_url) >= 2
"""


def manifest_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Manifest records stored more than once."""
    return mf.manifest_duplicate_audit(_manifest(spark, root))


MANIFEST_DUPLICATE_AUDIT_SQL = """
SELECT filename, source, source_url, count(*)::BIGINT AS copies FROM prior_manifest
GROUP BY ALL HAVING count(*) >= 2
""".replace(
    "GROUP BY ALL",
    "GROUP BY filename, source_url, source, category, has_tv, search_term, photo_id, description, "
    "tag_photo_id, title, property_url, coco_id, downloaded_at, width, height, n_bytes",
)


def annotation_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Write and return one pre-filled labelling row per manifest image."""
    sheet = mf.annotation_sheet(_manifest(spark, root))
    path = output_dir(spark, "annotation_sheet")
    write_annotation_sheet(sheet, path)
    return spark.read.parquet(path + "/parquet")


ANNOTATION_SHEET_SQL = """
SELECT DISTINCT filename, false AS tv_present, false AS fireplace_present, '' AS tv_bbox,
  '' AS fireplace_bbox, '' AS room_type, 0 AS quality_score FROM prior_manifest
"""


def manifest_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the manifest as CSV with a header and read it back."""
    path = output_dir(spark, "manifest_csv_export")
    files.write_manifest_csv(_manifest(spark, root), path)
    return files.read_manifest_csv(spark, path)


def manifest_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan a CSV manifest with the fixed schema (here the stored manifest, written first)."""
    path = output_dir(spark, "manifest_csv_scan")
    files.write_manifest_csv(_manifest(spark, root), path)
    return files.read_manifest_csv(spark, path)


_STRING_COLUMNS = [f.name for f in MANIFEST.fields if f.dataType.simpleString() == "string"]
MANIFEST_CSV_EXPORT_SQL = "SELECT " + ", ".join(
    f"nullif({f.name}, '') AS {f.name}" if f.name in _STRING_COLUMNS else f.name for f in MANIFEST.fields
) + " FROM prior_manifest"
MANIFEST_CSV_SCAN_SQL = MANIFEST_CSV_EXPORT_SQL


def manifest_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the manifest as JSON Lines without null fields and read it back."""
    path = output_dir(spark, "manifest_json_export")
    files.write_manifest_json(_manifest(spark, root), path)
    return files.read_manifest_json(spark, path)


MANIFEST_JSON_EXPORT_SQL = "SELECT * FROM prior_manifest"


def image_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Image files of the sharded store with their sizes."""
    return files.image_file_scan(_listing(spark, root))


_IMAGE_FILES = r"""
(SELECT path, regexp_extract(rel, '^(shard=[0-9]+)/([^/]+)$', 1) AS shard,
        regexp_extract(rel, '^(shard=[0-9]+)/([^/]+)$', 2) AS name, length
 FROM (SELECT *, substr(path, length('file:/srv/roomset/dataset/images/') + 1) AS rel FROM stored_files
       WHERE starts_with(path, 'file:/srv/roomset/dataset/images/'))
 WHERE regexp_matches(rel, '^(shard=[0-9]+)/([^/]+)$') {ext})
"""
_EXT_FILTER = (
    "AND (ends_with(rel, '.jpg') OR ends_with(rel, '.jpeg') OR ends_with(rel, '.png') OR ends_with(rel, '.webp'))"
)
IMAGE_FILES = _IMAGE_FILES.format(ext=_EXT_FILTER)
IMAGE_FILE_SCAN_SQL = f"SELECT * FROM {IMAGE_FILES}"


def storage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Number of image files and their size in GiB."""
    return st.storage_stats(image_file_scan(spark, root))


STORAGE_STATS_SQL = f"""
SELECT count(*)::BIGINT AS total_images, (coalesce(sum(length), 0) / 1073741824.0)::DOUBLE AS size_gb
FROM {IMAGE_FILES}
"""


def count_by_file_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Image files per name prefix."""
    return st.count_by_file_prefix(image_file_scan(spark, root))


COUNT_BY_FILE_PREFIX_SQL = f"""
SELECT split_part(name, '_', 1) AS prefix, count(*)::BIGINT AS n_files FROM {IMAGE_FILES} GROUP BY 1
"""


def dataset_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """The dataset statistics record: images, GiB and files per prefix."""
    return st.dataset_stats_report(image_file_scan(spark, root))


DATASET_STATS_REPORT_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS total_images,
  (coalesce(sum(b), 0) / 1073741824.0)::DOUBLE AS size_gb,
  coalesce(map_from_entries(list(struct_pack(k := prefix, v := n::BIGINT)) FILTER (WHERE prefix IS NOT NULL)),
           MAP {{}}::MAP(VARCHAR, BIGINT)) AS sources
FROM (SELECT split_part(name, '_', 1) AS prefix, count(*) AS n, sum(length) AS b FROM {IMAGE_FILES} GROUP BY 1)
"""


def manifest_file_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Manifest filenames against the store's files, either side missing."""
    return st.manifest_file_reconcile(_manifest(spark, root), files.shard_files(_listing(spark, root)))


MANIFEST_FILE_RECONCILE_SQL = f"""
WITH recs AS (SELECT filename, count(*) AS n_records FROM prior_manifest GROUP BY 1),
disk AS (SELECT name AS filename, count(*) AS n_files, sum(length) AS total_length
         FROM {_IMAGE_FILES.format(ext="")} GROUP BY 1)
SELECT coalesce(r.filename, d.filename) AS filename,
  coalesce(n_records, 0) > 0 AS in_manifest, coalesce(n_files, 0) > 0 AS on_disk,
  coalesce(n_records, 0)::BIGINT AS n_records, coalesce(n_files, 0)::BIGINT AS n_files,
  total_length::BIGINT AS total_length
FROM recs r FULL OUTER JOIN disk d ON r.filename = d.filename
"""


def annotation_sheet_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check filled annotation rows; write valid ones as labels and quarantine the rest."""
    checked = lb.annotation_problems(read_table(spark, root, "annotation_labels"), _manifest(spark, root))
    base = output_dir(spark, "annotation_sheet_validation")
    checked.write.mode("overwrite").parquet(base + "/checked")
    stored = spark.read.parquet(base + "/checked")
    stored.where("valid").drop("problem", "valid").write.mode("overwrite").parquet(base + "/labels")
    stored.where("NOT valid").drop("valid").write.mode("overwrite").parquet(base + "/quarantine")
    return stored.select("label_id", "filename", "valid", "problem")


ANNOTATION_SHEET_VALIDATION_SQL = r"""
SELECT label_id, filename, problem IS NULL AS valid, problem FROM (
  SELECT l.label_id, l.filename,
    CASE WHEN NOT EXISTS (SELECT 1 FROM prior_manifest m WHERE m.filename = l.filename) THEN 'unknown_file'
         WHEN quality_score IS NULL OR quality_score < 1 OR quality_score > 5 THEN 'bad_quality'
         WHEN tv_present IS NULL OR fireplace_present IS NULL THEN 'missing_presence'
         WHEN tv_present AND NOT coalesce(regexp_full_match(tv_bbox, ' *[0-9]+ *, *[0-9]+ *, *[0-9]+ *, *[0-9]+ *'), false)
           THEN 'bad_tv_bbox'
         WHEN fireplace_present
           AND NOT coalesce(regexp_full_match(fireplace_bbox, ' *[0-9]+ *, *[0-9]+ *, *[0-9]+ *, *[0-9]+ *'), false)
           THEN 'bad_fireplace_bbox'
    END AS problem
  FROM annotation_labels l)
"""


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of annotators on images labelled more than once."""
    return lb.label_agreement(read_table(spark, root, "annotation_labels"))


_ROOM = r"nullif(replace(lower(regexp_replace(room_type, '^\s+|\s+$', '', 'g')), ' ', '_'), '')"

LABEL_AGREEMENT_SQL = f"""
SELECT filename, count(*)::BIGINT AS n_labels,
  count(DISTINCT tv_present) <= 1 AS tv_agree,
  count(DISTINCT fireplace_present) <= 1 AS fireplace_agree,
  count(DISTINCT {_ROOM}) <= 1 AS room_agree
FROM annotation_labels GROUP BY filename HAVING count(*) >= 2
"""


def room_type_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images per normalised room type with TV and fireplace counts."""
    return lb.room_type_label_counts(read_table(spark, root, "annotation_labels"))


ROOM_TYPE_LABEL_COUNTS_SQL = f"""
SELECT coalesce({_ROOM}, 'unknown') AS room, count(*)::BIGINT AS n_labels,
  count(*) FILTER (WHERE tv_present)::BIGINT AS n_tv,
  count(*) FILTER (WHERE fireplace_present)::BIGINT AS n_fireplace
FROM annotation_labels GROUP BY 1
"""


def annotation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Manifest images per source and how many carry a valid label, to follow labelling progress."""
    return lb.annotation_coverage(read_table(spark, root, "annotation_labels"), _manifest(spark, root))


ANNOTATION_COVERAGE_SQL = f"""
WITH valid AS (SELECT DISTINCT filename FROM ({ANNOTATION_SHEET_VALIDATION_SQL}) WHERE valid),
files AS (SELECT DISTINCT coalesce(source, 'unknown') AS source, filename FROM prior_manifest)
SELECT source, count(*)::BIGINT AS n_images,
  count(*) FILTER (WHERE filename IN (SELECT filename FROM valid))::BIGINT AS n_labelled
FROM files GROUP BY source
"""


def labelled_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The finished dataset: every validly labelled image with its sources, stored files and labels.

    Label rows that are left out are kept beside it with the reason.
    """
    checked = lb.annotation_problems(read_table(spark, root, "annotation_labels"), _manifest(spark, root))
    rows = lb.labelled_images(checked, _manifest(spark, root), files.shard_files(_listing(spark, root)))
    base = output_dir(spark, "labelled_dataset")
    rows.write.mode("overwrite").parquet(base + "/checked")
    rows = spark.read.parquet(base + "/checked")
    rows.where("problem is not null").write.mode("overwrite").parquet(base + "/left_out")
    rows.where("problem is null").drop("problem").write.mode("overwrite").parquet(base + "/dataset")
    return spark.read.parquet(base + "/dataset")


def import_manifest_array(spark: SparkSession, path: str) -> DataFrame:
    """Load a manifest kept as one JSON array into the manifest table, every record as it is."""
    out = output_dir(spark, "manifest_array_import")
    files.read_manifest_array(spark, path).write.mode("overwrite").parquet(out)
    return spark.read.schema(MANIFEST).parquet(out)
