"""Streaming practice x month x category rollup; late rows update their month.

Distinct counts are not allowed in streaming aggregations, so the stateful
aggregate runs one level finer, per group and substance (sums and maxima are
exact there).  Each micro-batch's updated rows are merged into a
substance-level table, and the rollup of every month the batch touched is
rebuilt from it; both tables are partitioned by year and month so a batch
rewrites only the months it touched.  No watermark is set: late rows must
never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.operators.prepare import build_fact
from rxatlas.schemas import ATLAS_KEY, PRESCRIPTION_SCHEMA, ROLLUP_SCHEMA, conform
from rxatlas.session import materialize
from rxatlas.sources.sinks import merge_into_path, read_merged
from rxatlas.streaming.extracts import extract_rows

SUBSTANCE = "bnf_chemical_substance_code"


def substance_partials(fact: DataFrame) -> DataFrame:
    """Per group and substance: label maxima and money sums."""
    return fact.groupBy(*ATLAS_KEY, SUBSTANCE).agg(
        F.max("practice_name").alias("practice_name"),
        F.max("postcode").alias("postcode"),
        F.max("icb_name").alias("icb_name"),
        F.max("icb_code").alias("icb_code"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("nic").alias("nic"),
        F.sum("actual_cost").alias("actual_cost"),
    )


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """Combine substance-level partials into the rollup (distinct count = non-NULL substances)."""
    out = partials.groupBy(*ATLAS_KEY).agg(
        F.max("practice_name").alias("practice_name"),
        F.max("postcode").alias("postcode"),
        F.max("icb_name").alias("icb_name"),
        F.max("icb_code").alias("icb_code"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("nic").alias("nic"),
        F.sum("actual_cost").alias("actual_cost"),
        F.count(SUBSTANCE).alias("unique_substances"),
    )
    return conform(out, ROLLUP_SCHEMA)


def maintain_rollup(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Start the streaming rollup; the result table is ``{table_dir}/rollup``.

    Each micro-batch merges into every month it touches, so a batch takes all files
    that are there, or ``files_per_batch`` at most; results do not depend on the
    batch size.
    """
    partial_path = f"{table_dir}/substances"
    rollup_path = f"{table_dir}/rollup"
    fact = build_fact(conform(extract_rows(spark, source_dir, files_per_batch=files_per_batch), PRESCRIPTION_SCHEMA))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        updates = materialize(batch)
        if updates.isEmpty():
            return
        months = updates.select("year", "month").distinct()
        merge_into_path(spark, partial_path, updates, [*ATLAS_KEY, SUBSTANCE], ["year", "month"], null_safe=True)
        partials = read_merged(spark, partial_path)
        on = [partials.year.eqNullSafe(months.year), partials.month.eqNullSafe(months.month)]
        rebuilt = rollup_from_partials(partials.join(months, on, "left_semi"))
        merge_into_path(spark, rollup_path, rebuilt, list(ATLAS_KEY), ["year", "month"], null_safe=True)

    writer = (
        substance_partials(fact)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform(read_merged(spark, f"{table_dir}/rollup"), ROLLUP_SCHEMA)
