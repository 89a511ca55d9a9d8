"""Raw station files as (file_name, fetched_at, body) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sensor_directory(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """One row per file: its name, modification time and whole text.

    Each file is one record (``wholetext``), which suits many small
    station-year files.
    """
    df = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
