"""Session helpers: shared work folders and a session builder for jobs.

Jobs that cut lineage or write intermediate tables do so under the shared
folder named by ``spark.checkpoint.dir``.  That folder must be visible to
every executor (HDFS, S3, a shared mount).  Only a local-mode session
without the setting gets a fresh temporary folder, so tests and single-host
runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "picsift.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="picsift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder where a job writes its tables.

    ``picsift.output.dir`` wins when set; otherwise the job writes below the
    shared checkpoint folder.  Each job owns its own sub-folder ``name``.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        base = shared_dir(spark) + "/picsift-output"
    return f"{base.rstrip('/')}/{name}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/picsift-scratch/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "picsift", master: str | None = None, **conf: str) -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    The master comes from ``spark-submit`` or the Spark configuration unless
    one is given; without any, Spark runs on the local machine.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    its skew handling splits hot partitions, and broadcast joins stay under
    Spark's size threshold.  Arrow batches are kept small because stored
    pages are up to tens of kilobytes each, and streaming state lives in
    RocksDB so that per-URL state can outgrow executor memory.  Extra
    settings are passed as keyword arguments with dots written as ``__``
    (``spark__sql__shuffle__partitions="64"``).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.speculation": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    for key, value in conf.items():
        defaults[key.replace("__", ".")] = value
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_dir(spark: SparkSession, name: str, key: str) -> str:
    """Folder of a resumable job's state: one per job name and input (``key``, e.g. the tables folder).

    Restarting the job on the same input resumes from this state; another
    input never sees it.
    """
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return output_dir(spark, f"{name}/{digest}")


def stage_dir(spark: SparkSession, name: str, key: str) -> str:
    """Folder for a job's intermediate table (overwritten by the next run of the same job and input).

    It lies in the shared checkpoint folder, so every executor can read it.
    """
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/picsift-stage/{name}/{digest}"
