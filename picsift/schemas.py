"""Declared schemas of every input table and of the manifest family.

Readers always pass these schemas; nothing is inferred.  Timestamps are
instants (UTC-adjusted in Parquet), so they load as ``TimestampType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

SEQ = T.StructType(
    [
        T.StructField("source_idx", T.IntegerType()),
        T.StructField("query_idx", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
)


_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "date": T.DateType(),
    "map<string,string>": T.MapType(T.StringType(), T.StringType()),
    "map<string,bigint>": T.MapType(T.StringType(), T.LongType()),
    "array<double>": T.ArrayType(T.DoubleType()),
    "seq": SEQ,
}


def _s(*fields: str) -> T.StructType:
    """Struct from ``"name type"`` pairs; types are the names in ``_SIMPLE``."""
    out = []
    for field in fields:
        name, kind = field.split(" ", 1)
        out.append(T.StructField(name, _SIMPLE[kind], True))
    return T.StructType(out)


SEARCH_SPECS = _s(
    "search_id bigint",
    "source string",
    "query_idx int",
    "query string",
    "per_page int",
    "pages int",
    "created_at timestamp",
)
API_RESPONSES = _s(
    "response_id bigint",
    "run_id bigint",
    "search_id bigint",
    "source string",
    "query string",
    "page int",
    "request_url string",
    "params map<string,string>",
    "status int",
    "error string",
    "body string",
    "fetched_at timestamp",
)
HTML_PAGES = _s(
    "page_id bigint",
    "run_id bigint",
    "kind string",
    "search_id bigint",
    "url string",
    "status int",
    "fetched_at timestamp",
    "html string",
)
START_URLS = _s(
    "entry_id bigint",
    "list_id bigint",
    "idx int",
    "url string",
    "category string",
    "added_at timestamp",
)
COCO_IMAGES = _s(
    "image_id bigint",
    "file_name string",
    "coco_url string",
    "width int",
    "height int",
    "license int",
    "date_captured string",
)
COCO_ANNOTATIONS = _s(
    "ann_id bigint",
    "image_id bigint",
    "category_id int",
    "bbox array<double>",
    "area double",
    "iscrowd int",
)
COCO_CATEGORIES = _s(
    "category_id int",
    "name string",
    "supercategory string",
)
FETCH_LOG = _s(
    "attempt_id bigint",
    "run_id bigint",
    "source string",
    "source_url string",
    "seq seq",
    "search_term string",
    "item_id string",
    "caption string",
    "property_url string",
    "status int",
    "error string",
    "content_type string",
    "n_bytes bigint",
    "body_head binary",
    "fetched_at timestamp",
    "logged_at timestamp",
    "elapsed_ms int",
)
MANIFEST = _s(
    "filename string",
    "source_url string",
    "source string",
    "category string",
    "has_tv boolean",
    "search_term string",
    "photo_id string",
    "description string",
    "tag_photo_id string",
    "title string",
    "property_url string",
    "coco_id bigint",
    "downloaded_at timestamp",
    "width int",
    "height int",
    "n_bytes bigint",
)
IMAGE_BODIES = _s(
    "body_id bigint",
    "source string",
    "source_url string",
    "status int",
    "error string",
    "content_type string",
    "content binary",
    "fetched_at timestamp",
)
STORED_FILES = _s(
    "path string",
    "length bigint",
    "modification_time timestamp",
)
ANNOTATION_LABELS = _s(
    "label_id bigint",
    "filename string",
    "tv_present boolean",
    "fireplace_present boolean",
    "tv_bbox string",
    "fireplace_bbox string",
    "room_type string",
    "quality_score int",
    "annotator string",
    "labeled_at timestamp",
)

ANNOTATION_SHEET = _s(
    "filename string",
    "tv_present boolean",
    "fireplace_present boolean",
    "tv_bbox string",
    "fireplace_bbox string",
    "room_type string",
    "quality_score int",
)
STATS = _s(
    "total_images bigint",
    "size_gb double",
    "sources map<string,bigint>",
)

TABLES: dict[str, T.StructType] = {
    "search_specs": SEARCH_SPECS,
    "api_responses": API_RESPONSES,
    "html_pages": HTML_PAGES,
    "start_urls": START_URLS,
    "coco_images": COCO_IMAGES,
    "coco_annotations": COCO_ANNOTATIONS,
    "coco_categories": COCO_CATEGORIES,
    "fetch_log": FETCH_LOG,
    "prior_manifest": MANIFEST,
    "stored_files": STORED_FILES,
    "image_bodies": IMAGE_BODIES,
    "annotation_labels": ANNOTATION_LABELS,
}

MANIFEST_COLUMNS = [f.name for f in MANIFEST.fields]
