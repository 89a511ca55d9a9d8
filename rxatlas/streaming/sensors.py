"""Streaming monthly station means from arriving raw sensor files.

Files are parsed with the batch operators (usability, header aliases, day
lines); the stateful aggregate keeps a running mean per station, pollutant
and month in the checkpoint, and each micro-batch's updated means are merged
into a table partitioned by year.  The file source records processed files in
the checkpoint, so a restart never counts a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.functions.rounding import round_half_away
from rxatlas.operators.sensors import parse_readings, readings_long, usable_files
from rxatlas.schemas import AIR_QUALITY_SCHEMA, conform
from rxatlas.session import materialize
from rxatlas.sources.sinks import merge_into_path, read_merged

KEY = ("station", "pollutant", "year", "month")


def sensor_file_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """(file_name, body) of whole text files arriving in ``source_dir``.

    A micro-batch takes all files that are there, or ``files_per_batch`` at most.
    Every batch has a fixed cost, whatever it holds, and station files are small.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(source_dir)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))


def maintain_station_means(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the streaming means; the result table is ``{table_dir}/means``."""
    means_path = f"{table_dir}/means"
    readings = readings_long(parse_readings(usable_files(sensor_file_stream(spark, source_dir))))
    running = (
        readings.where(F.col("value").isNotNull())
        .groupBy(*KEY)
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    )

    def apply(batch: DataFrame, epoch_id: int) -> None:
        means = batch.select(
            *KEY,
            round_half_away(F.col("total") / F.col("n"), 2).alias("mean_concentration"),
            F.lit(False).alias("is_synthetic"),
        )
        updates = materialize(means)
        if not updates.isEmpty():
            merge_into_path(spark, means_path, updates, list(KEY), ["year"], null_safe=True)

    writer = running.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_station_means(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform(read_merged(spark, f"{table_dir}/means"), AIR_QUALITY_SCHEMA)
