"""Downloads that go on until enough is there, repair the image store, or check what was downloaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from picsift.functions.image_body import body_state
from picsift.functions.naming import extension_from_path, url_hash
from picsift.functions.urls import coco_image_url
from picsift.operators import manifest as mf
from picsift.operators.coco import COCO_IMAGE_BASE
from picsift.operators.selection import sample_exact
from picsift.plans.coco_jobs import COCO_SOURCE
from picsift.plans.live_jobs import KEYS, recorded_bodies, with_body_verdict
from picsift.session import output_dir, scratch_dir, state_dir
from picsift.sources.fetch import fetch_urls
from picsift.sources.files import path_exists, shard_files
from picsift.sources.tables import read_table

# What is stored of each request.
ANSWERED = (
    "source string, source_url string, status int, error string, content binary, n_bytes bigint, content_md5 string,"
    " format string, width int, height int, fetched_ok boolean, reason string, accepted boolean"
)


def live_coco_collection(
    spark: SparkSession,
    root: str,
    fetch: Callable[[DataFrame], DataFrame] = fetch_urls,
    seed: str = "42",
    draw: int = 1000,
    quota: int = 1000,
) -> DataFrame:
    """Download a seeded sample of index images by rank until ``quota`` are accepted; store them and their manifest.

    ``fetch`` maps ``source_url`` to status, error and content. Each round
    requests as many images as are still missing, so none is requested once
    the quota is reached. Each run replaces the images, the manifest and the
    table of failed and rejected images.
    """
    base = output_dir(spark, "live_coco_collection")
    sample = sample_exact(read_table(spark, root, "coco_images"), seed, draw)
    sample = sample.withColumn("source_url", coco_image_url(COCO_IMAGE_BASE, "image_id"))
    n_sampled, rank, n_accepted, rounds = sample.count(), 0, 0, []
    while n_accepted < quota and rank < n_sampled:
        last = rank + quota - n_accepted
        answers = fetch(sample.where(F.col("rank").between(rank + 1, last)).select("source_url"))
        answers = answers.select(F.lit(COCO_SOURCE).alias("source"), "source_url", "status", "error", "content")
        rounds.append(scratch_dir(spark, "coco_round"))
        with_body_verdict(answers).write.parquet(rounds[-1])
        n_accepted += spark.read.parquet(rounds[-1]).where("accepted").count()
        rank = last

    name = F.concat(F.lit("coco_sample_"), url_hash("source_url"), F.lit("."), extension_from_path("source_url"))
    answered = spark.read.schema(ANSWERED).parquet(*rounds) if rounds else spark.createDataFrame([], ANSWERED)
    answered = answered.withColumn("filename", name)
    images = answered.where("accepted").select("filename", "source_url", "content")
    images.write.mode("overwrite").parquet(f"{base}/images")
    judged = answered.drop("content").join(sample, "source_url")
    judged.where("not accepted").select("image_id", "rank", "source_url", "reason").write.mode("overwrite").parquet(f"{base}/rejected")
    manifest = judged.where("accepted").select(
        F.col("image_id").alias("coco_id"), F.col("rank").alias("sample_rank"), "filename", "source_url", "source",
        F.lit(mf.COCO_CATEGORY).alias("category"), "width", "height", "n_bytes", "content_md5",
    )
    manifest.write.mode("overwrite").parquet(f"{base}/manifest")
    return spark.read.parquet(f"{base}/manifest")


def damaged_image_quarantine(spark: SparkSession, root: str, bodies: DataFrame | None = None) -> DataFrame:
    """Follow each downloaded image to its end; store whole ones unchanged and quarantine all others with their state.

    The states are 'no_image' (no format or size can be read), 'cut_off',
    'damaged' and 'whole'. ``bodies`` (body_id, content) are the successful
    answers in ``image_bodies`` unless given.
    """
    if bodies is None:
        bodies = read_table(spark, root, "image_bodies").where("error is null and status < 400 and content is not null")
    base = output_dir(spark, "damaged_image_quarantine")
    unjudged = bodies.select("body_id", "content", F.lit("").alias("source"), F.lit(200).alias("status"), F.lit(None).cast("string").alias("error"))
    profiled = with_body_verdict(unjudged)
    has_size = F.col("width").isNotNull() & F.col("height").isNotNull()
    state = body_state(F.when(has_size, F.col("content")), "format")
    checked = profiled.select("body_id", "format", "width", "height", "n_bytes", F.coalesce(state, F.lit("no_image")).alias("state"), "content")
    # One folder per state: whole images under state=whole, the quarantine beside it.
    checked.write.mode("overwrite").partitionBy("state").parquet(f"{base}/images")
    columns = ["body_id", "format", "width", "height", "n_bytes", "state"]
    return spark.read.schema(checked.schema).parquet(f"{base}/images").select(columns)


def missing_file_recovery(
    spark: SparkSession, root: str, fetch: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Download again every manifest image whose file is missing or empty, trying its URLs one after another.

    ``fetch`` maps (source, source_url) to status, error and content; without
    it the recorded bodies answer. Recovered bytes are stored under the missing
    filename. Intact files and the manifest stay as they are. Returns one row
    per filename that was missing; names recovered by an earlier run aren't.
    """
    fetch = fetch or (lambda wanted: recorded_bodies(wanted, read_table(spark, root, "image_bodies")))
    state = state_dir(spark, "missing_file_recovery", root)
    files = shard_files(read_table(spark, root, "stored_files")).where("length > 0")
    intact = files.select(F.col("name").alias("filename"))
    run = 0
    while path_exists(spark, f"{state}/images/run={run}/_SUCCESS"):
        intact = intact.union(spark.read.parquet(f"{state}/images/run={run}").select("filename"))
        run += 1
    pairs = read_table(spark, root, "prior_manifest").select("filename", *KEYS).distinct().join(intact, "filename", "left_anti")
    path = scratch_dir(spark, "missing")
    pairs.withColumn("turn", F.row_number().over(Window.partitionBy("filename").orderBy(*KEYS))).write.parquet(path)
    missing = spark.read.parquet(path)

    recovered = spark.createDataFrame([], "filename string, source string, source_url string, n_bytes bigint, content_md5 string, content binary")
    for turn in range(1, (missing.agg(F.max("turn")).first()[0] or 0) + 1):
        wanted = missing.where(F.col("turn") == turn).join(recovered.select("filename"), "filename", "left_anti")
        judged, found = scratch_dir(spark, "judged"), scratch_dir(spark, "recovered")
        with_body_verdict(fetch(wanted.select(*KEYS).distinct())).write.parquet(judged)
        wanted.join(spark.read.parquet(judged).where("accepted"), KEYS).select(recovered.columns).write.parquet(found)
        recovered = recovered.union(spark.read.parquet(found))
    recovered.write.mode("overwrite").parquet(f"{state}/images/run={run}")
    stored = spark.read.parquet(f"{state}/images/run={run}").drop("content")
    names = missing.select("filename").distinct().join(stored, "filename", "left")
    return names.select(
        "filename", F.col("source_url").isNotNull().alias("recovered"), "source", "source_url", "n_bytes", "content_md5"
    )
