"""Write intermediate tables to the cluster's shared folder, which cuts lineage and survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from picsift.session import scratch_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
