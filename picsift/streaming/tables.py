"""Streaming reads of the download log and a keyed result table kept as changes per micro-batch.

A micro-batch writes the rows it changed to ``<base>/batch=<id>``, and
readers take each key's row of its latest batch.  A batch that is replayed
after a failure overwrites its own folder with the same rows, and no other
file is touched, so the job can stop between any two writes.

Now and then all batches before the current one are merged into
``<base>_merged/batch=<id>``; readers take the last merged table that is
complete and the batches after it, so what they read grows with the keys and
not with the stream's age. Merged batches are no longer read and may be
removed by the storage's own expiry rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picsift.schemas import FETCH_LOG
from picsift.sources.files import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The download log as a stream: a folder of Parquet files, or one Parquet file.

    New files in the folder are new micro-batches; rows are read with the
    declared schema.
    """
    reader = spark.readStream.schema(FETCH_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _batches(spark: SparkSession, path: str, complete: bool = False) -> list[int]:
    """Ids of the batch folders below ``path``, in order; with ``complete``, of those written to their end."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    ids = sorted(int(name.removeprefix("batch=")) for name in names if name.startswith("batch="))
    return [i for i in ids if not complete or path_exists(spark, f"{path}/batch={i}/_SUCCESS")]


def _latest(spark: SparkSession, base: str, keys: Sequence[str], schema: T.StructType, last: int | None = None) -> DataFrame:
    """Each key's row of its latest batch, up to batch ``last`` if given."""
    merged = [i for i in _batches(spark, f"{base}_merged", complete=True) if last is None or i <= last][-1:]
    later = [i for i in _batches(spark, base) if i > max(merged, default=-1) and (last is None or i <= last)]
    changes = spark.createDataFrame([], T.StructType([*schema, T.StructField("batch", T.LongType())]))
    for folder, ids in ((f"{base}_merged", merged), (base, later)):
        if ids:
            reader = spark.read.schema(changes.schema).option("basePath", folder)
            changes = changes.union(reader.parquet(*(f"{folder}/batch={i}" for i in ids)))
    values = [c for c in schema.names if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*schema.names)


def write_changes(updates: DataFrame, base: str, batch_id: int, keys: Sequence[str], merge_every: int = 100) -> None:
    """Store the rows of one micro-batch, which replace earlier rows of their ``keys``.

    Each ``merge_every`` batches, the earlier ones are merged first. They are
    committed by then, so none of them can be replayed with other rows.
    """
    spark = updates.sparkSession
    if batch_id and batch_id % merge_every == 0 and batch_id - 1 not in _batches(spark, f"{base}_merged", complete=True):
        merged = _latest(spark, base, keys, updates.schema, batch_id - 1)
        merged.write.mode("overwrite").parquet(f"{base}_merged/batch={batch_id - 1}")
    updates.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")


def read_latest(spark: SparkSession, base: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Each key's latest row; ``schema`` states the columns, keys included."""
    return _latest(spark, base, keys, T.StructType.fromDDL(schema))
