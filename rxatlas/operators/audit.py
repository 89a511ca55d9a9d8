"""Checks of prescribing extracts before their rows reach the atlas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.session import materialize


def readable_period(text: Column) -> Column:
    """``text`` as six digits, year and month; null if it is anything else once hyphens are removed."""
    digits = F.replace(text, F.lit("-"), F.lit(""))
    return F.when(digits.rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z"), digits)


def _identity(columns: list[str]) -> list[Column]:
    """A short key that equal rows share: two hashes of 64 bits and which columns are null."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [nulls.alias("_nulls"), *[F.xxhash64(F.lit(seed), *columns).alias(f"_hash{seed}") for seed in (1, 2)]]


def extract_practices(raw: DataFrame) -> DataFrame:
    """Every practice of every extract, once."""
    return raw.where("extract_name is not null and practice_code is not null").select("extract_name", "practice_code").distinct()


def missing_practices(practices: DataFrame) -> DataFrame:
    """Practices that the extract before had and an extract lacks: ``extract_name, practice_code``.

    ``practices`` comes from :func:`extract_practices`; extracts follow each other by name.
    """
    # One row per extract, so ordering all of them is one small task.
    order = Window.orderBy("extract_name")
    names = practices.select("extract_name").distinct().withColumn("_next", F.lead("extract_name").over(order))
    due = practices.join(names.where("_next is not null"), "extract_name").select(F.col("_next").alias("extract_name"), "practice_code")
    return due.join(practices, ["extract_name", "practice_code"], "left_anti")


def audit_extracts(raw: DataFrame) -> DataFrame:
    """One row per extract: its rows, the unusable, late and repeated ones, and its changes.

    ``late_rows`` have a period before the month that ends the extract's name (null
    if it ends otherwise).  ``repeated_rows`` equal another row in every column; the
    first of each set does not count.  ``missing_practices`` and ``items_change``
    compare with the extract of the next smaller name and are null for the first
    extract and for rows without an extract name.  Rows are compared by hashes, so
    the shuffle carries a few numbers for each row, not its texts.
    """
    period, own = readable_period(F.col("year_month")), readable_period(F.right("extract_name", F.lit(6)))
    keyed = raw.select("extract_name", "items", period.alias("_period"), own.alias("_own"), *_identity(raw.columns))
    sets = keyed.groupBy("extract_name", "_period", "_own", "_nulls", "_hash1", "_hash2").agg(F.count(F.lit(1)).alias("n"), F.sum("items").alias("items"))
    total = sets.groupBy("extract_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("_period").isNull(), F.col("n")).otherwise(0)).alias("unreadable_rows"),
        F.when(F.first("_own").isNotNull(), F.sum(F.when(F.col("_period") < F.col("_own"), F.col("n")).otherwise(0))).alias("late_rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum("items").alias("items"),
    )
    practices = materialize(extract_practices(raw))
    present = practices.groupBy(F.col("extract_name").alias("_name")).agg(F.count(F.lit(1)).alias("practices"))
    missing = missing_practices(practices).groupBy(F.col("extract_name").alias("_late")).agg(F.count(F.lit(1)).alias("missing"))
    nameless = raw.where("extract_name is null").agg(F.count_distinct("practice_code")).scalar()
    order = Window.partitionBy(F.col("extract_name").isNull()).orderBy("extract_name")
    joined = total.join(present, F.col("extract_name") == F.col("_name"), "left").join(missing, F.col("extract_name") == F.col("_late"), "left")
    joined = joined.withColumn("_before", F.lag("items").over(order)).withColumn("_place", F.row_number().over(order))
    return joined.select(
        *("extract_name", "n_rows", "unreadable_rows", "late_rows", "repeated_rows"),
        F.when(F.col("extract_name").isNull(), nameless).otherwise(F.coalesce("practices", F.lit(0))).alias("practices"),
        F.when(F.col("_place") > 1, F.coalesce("missing", F.lit(0))).alias("missing_practices"),
        "items",
        (F.try_divide(F.col("items").cast("double"), F.col("_before")) - 1).alias("items_change"),
    )
