"""Access to the landed input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "prescriptions",
    "extract_resources",
    "deprivation_2011",
    "area_crosswalk",
    "area_boundaries",
    "district_lookup",
    "postcode_areas",
    "sensor_files",
    "exposure_fallback",
    "deprivation_2021",
    "station_sites",
    "list_sizes",
)


class Inputs:
    """Lazily opened input tables of one data folder.

    Opening a table only reads its footer; columns and filters used later
    are pushed into the Parquet scan by Catalyst.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return self.table(name)
        raise AttributeError(name)
