"""The image store's file listing and the manifest's file formats.

The listing is a table of ``path, length, modification_time`` rows, the
shape that Spark's ``binaryFile`` source gives (see :func:`list_files`).
Image files sit one shard folder deep below the store's root:
``<root>shard=NN/<name>``.

Manifests are Parquet when at rest; CSV and JSON Lines are exports, always
read back with the fixed manifest schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.schemas import MANIFEST
from picsift.sources.json_array import json_array_records

# Root of the image store and the extensions that count as image files.
STORE_ROOT = "file:/srv/roomset/dataset/images/"
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp")
SHARD_PATTERN = r"^(shard=[0-9]+)/([^/]+)$"

# CSV dialect of manifest exports: header line, quotes doubled inside quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Listing of the files below ``root`` (path, length, modification_time) without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "length", "modificationTime").withColumnRenamed(
        "modificationTime", "modification_time"
    )


def shard_files(listing: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """Files exactly one shard folder below ``root``: path, shard, name, length."""
    under = listing.where(F.col("path").startswith(root))
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    shard = F.regexp_extract(rel, SHARD_PATTERN, 1)
    name = F.regexp_extract(rel, SHARD_PATTERN, 2)
    return under.select("path", shard.alias("shard"), name.alias("name"), "length").where(F.col("shard") != "")


def image_file_scan(
    listing: DataFrame, root: str = STORE_ROOT, extensions: Sequence[str] = IMAGE_EXTENSIONS
) -> DataFrame:
    """Image files of the sharded store: the name ends with '.' + an extension (case-sensitive)."""
    files = shard_files(listing, root)
    ends = None
    for ext in extensions:
        test = F.col("name").endswith("." + ext)
        ends = test if ends is None else ends | test
    return files.where(ends if ends is not None else F.lit(False))


def write_manifest_csv(manifest: DataFrame, path: str) -> None:
    """Write the manifest as a CSV folder with a header, overwriting."""
    manifest.select(*[f.name for f in MANIFEST.fields]).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as one file, in whatever store ``path`` lies, without a Spark job."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath)
    try:
        out.write(text.encode("utf-8"))
    finally:
        out.close()


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV manifest with the fixed schema; a missing path gives an empty frame."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).options(**CSV_OPTIONS).csv(path)


def write_manifest_json(manifest: DataFrame, path: str) -> None:
    """Write JSON Lines (null fields omitted), overwriting."""
    manifest.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines manifest with the fixed schema."""
    return spark.read.schema(MANIFEST).options(**JSON_OPTIONS).json(path)


def read_manifest_array(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest that is one JSON array, with the fixed schema.

    ``downloaded_at`` is a number there, in seconds since 1970 with six
    decimals.  Several tasks share a large file.
    """
    numbers = ", ".join(
        f"{f.name} {'decimal(20,6)' if f.name == 'downloaded_at' else f.dataType.simpleString()}" for f in MANIFEST.fields
    )
    records = json_array_records(spark, path).select(F.from_json("record", numbers).alias("r")).select("r.*")
    micros = (F.col("downloaded_at") * 1_000_000).cast("bigint")
    return records.withColumn("downloaded_at", F.timestamp_micros(micros))


def decoded_image_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Full decode of stored image files with Spark's ``image`` source: path, width, height.

    The deep check next to header profiling: every pixel is decoded, so a
    truncated or corrupt file gets null sides.  The JDK reads JPEG, PNG, GIF
    and BMP, not WebP.
    """
    images = spark.read.format("image").option("dropInvalid", "false").option("recursiveFileLookup", "true")
    df = images.load(root)
    ok = F.col("image.width") > 0
    return df.select(
        F.col("image.origin").alias("path"),
        F.when(ok, F.col("image.width")).alias("width"),
        F.when(ok, F.col("image.height")).alias("height"),
    )
