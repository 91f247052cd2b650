"""The image store: original bytes of accepted images, stored under their filenames.

The store is a Parquet table partitioned by source, one row per image
(filename, source_url, content); bytes are kept exactly as downloaded, with
no re-encoding.  :func:`export_files` additionally writes loose files for
tools that want a folder of images; it refuses to run when two URLs share
a filename, since one file would silently overwrite the other.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_image_store(images: DataFrame, path: str) -> None:
    """Write ``filename, source, source_url, content`` partitioned by source, replacing the store."""
    (
        images.select("source", "filename", "source_url", "content")
        .write.mode("overwrite")
        .partitionBy("source")
        .parquet(path)
    )


def filename_clashes(images: DataFrame) -> DataFrame:
    """Filenames that two or more distinct URLs would be stored under."""
    pairs = images.select("filename", "source_url").distinct()
    return pairs.groupBy("filename").agg(F.count("*").alias("n_urls")).where(F.col("n_urls") > 1)


def export_files(images: DataFrame, root: str) -> None:
    """Write each image's bytes to ``root/<source>/<filename>`` (local, S3, GCS or HDFS via pyarrow).

    Raises ValueError when a filename is shared by different URLs.
    """
    clash = filename_clashes(images).limit(1).collect()
    if clash:
        raise ValueError(f"filename {clash[0].filename!r} is shared by {clash[0].n_urls} URLs")
    target = root.rstrip("/")

    def write_partition(rows: Iterator) -> None:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(target)
        made: set[str] = set()
        for row in rows:
            folder = f"{base}/{row.source}"
            if folder not in made:
                filesystem.create_dir(folder, recursive=True)
                made.add(folder)
            with filesystem.open_output_stream(f"{folder}/{row.filename}") as out:
                out.write(bytes(row.content or b""))

    images.select("source", "filename", "content").foreachPartition(write_partition)
