"""Annotation sheets for people to fill in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from picsift.sources.files import CSV_OPTIONS


def write_annotation_sheet(sheet: DataFrame, path: str) -> None:
    """Write the sheet as CSV with a header (``path/csv``) and as Parquet (``path/parquet``), overwriting."""
    sheet.write.mode("overwrite").options(**CSV_OPTIONS).csv(path + "/csv")
    sheet.write.mode("overwrite").parquet(path + "/parquet")
