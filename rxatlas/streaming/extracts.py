"""Streaming landing of region rows from arriving extract files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxatlas.operators.prepare import filter_any_column
from rxatlas.schemas import PRESCRIPTION_SCHEMA, conform
from rxatlas.session import partition_writer_session
from rxatlas.sources.extracts import UNIT_COLUMN


def extract_rows(
    spark: SparkSession,
    source_dir: str,
    schema: StructType = PRESCRIPTION_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Prescribing rows of Parquet extract files as they arrive in ``source_dir``.

    A micro-batch takes all files that are there, or ``files_per_batch`` at most.
    """
    reader = spark.readStream.schema(schema).option("basePath", source_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def land_region_rows(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    keywords: Sequence[str],
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Append the region's rows to a landed table partitioned by extract.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in the checkpoint, so every source row lands exactly
    once even across restarts.  Returns the started query, which runs in a session
    of its own.
    """
    spark = partition_writer_session(spark)
    rows = filter_any_column(conform(extract_rows(spark, source_dir, files_per_batch=files_per_batch), PRESCRIPTION_SCHEMA), keywords)
    unit = F.regexp_replace(F.col("extract_name"), r"\W", "_")
    writer = (
        rows.withColumn(UNIT_COLUMN, unit)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(UNIT_COLUMN)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
