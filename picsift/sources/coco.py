"""COCO-format instances files.

An instances file is one JSON document (``images``, ``annotations``,
``categories`` arrays), so one task parses it; read it with a narrow
declared schema and write the three tables to Parquet once, then work from
those.  The mixed-type ``segmentation`` field is left out of the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSTANCES_SCHEMA = T.StructType(
    [
        T.StructField(
            "images",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("file_name", T.StringType()),
                        T.StructField("coco_url", T.StringType()),
                        T.StructField("width", T.IntegerType()),
                        T.StructField("height", T.IntegerType()),
                        T.StructField("license", T.IntegerType()),
                        T.StructField("date_captured", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "annotations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("image_id", T.LongType()),
                        T.StructField("category_id", T.IntegerType()),
                        T.StructField("bbox", T.ArrayType(T.DoubleType())),
                        T.StructField("area", T.DoubleType()),
                        T.StructField("iscrowd", T.IntegerType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "categories",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.IntegerType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("supercategory", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def read_instances(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(images, annotations, categories) of a COCO instances file, with the index tables' columns."""
    doc = spark.read.schema(INSTANCES_SCHEMA).option("multiLine", "true").json(path)
    images = doc.select(F.inline("images")).withColumnRenamed("id", "image_id")
    annotations = doc.select(F.inline("annotations")).withColumnRenamed("id", "ann_id")
    categories = doc.select(F.inline("categories")).withColumnRenamed("id", "category_id")
    return images, annotations, categories


def convert_instances(spark: SparkSession, path: str, out: str) -> None:
    """Write the three tables of an instances file as Parquet under ``out`` (overwriting)."""
    images, annotations, categories = read_instances(spark, path)
    images.write.mode("overwrite").parquet(out + "/coco_images.parquet")
    annotations.write.mode("overwrite").parquet(out + "/coco_annotations.parquet")
    categories.write.mode("overwrite").parquet(out + "/coco_categories.parquet")
