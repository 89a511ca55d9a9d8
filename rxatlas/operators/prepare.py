"""Row-level preparation: region filter, classification, periods, keys, cohorts.

All of these are narrow transformations (no shuffle) except the ``distinct``
helpers, which aggregate with a map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.functions.codes import (
    DEFAULT_CATEGORY,
    DRUG_CATEGORY_RULES,
    REGION_COLUMN_MARKERS,
    lookup_key,
    mentions_any,
    period_month,
    period_year,
    prefix_category,
    region_columns,
)
from rxatlas.schemas import FACT_SCHEMA


def filter_any_column(
    df: DataFrame,
    keywords: Sequence[str],
    markers: Sequence[str] = REGION_COLUMN_MARKERS,
) -> DataFrame:
    """Rows where any region column (by name) mentions any keyword.

    The region columns are found at plan time from ``df.columns``; if there
    are none the result is empty.  Other columns (addresses) are never searched.
    """
    cols = region_columns(df.columns, markers)
    return df.where(mentions_any(cols, keywords))


def select_districts(df: DataFrame, codes: Sequence[str] | None, column: str = "lad19cd") -> DataFrame:
    """Rows whose district code is in ``codes``; ``None`` keeps every district."""
    if codes is None:
        return df
    return df.where(F.col(column).isin(list(codes)))


def classify_by_prefix(
    df: DataFrame,
    code_col: str = "bnf_chemical_substance_code",
    out: str = "drug_category",
    rules: Sequence[tuple[str, str]] = DRUG_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Add the first-match prefix category of ``code_col``."""
    return df.withColumn(out, prefix_category(F.col(code_col), rules, default))


def split_period(df: DataFrame, column: str = "year_month") -> DataFrame:
    """Add integer ``year`` and ``month`` from ``YYYYMM`` or ``YYYY-MM`` text."""
    return df.withColumn("year", period_year(F.col(column))).withColumn("month", period_month(F.col(column)))


def build_fact(raw: DataFrame) -> DataFrame:
    """The seventeen-column analysis fact: source columns plus period and category.

    A pure projection: no row is dropped and Catalyst prunes the unused
    address columns from the scan.
    """
    period = F.col("year_month")
    return raw.select(
        "year_month",
        period_year(period).alias("year"),
        period_month(period).alias("month"),
        "practice_code",
        "practice_name",
        "postcode",
        "icb_name",
        "icb_code",
        "bnf_chemical_substance_code",
        "bnf_chemical_substance",
        "bnf_chapter_plus_code",
        prefix_category(F.col("bnf_chemical_substance_code")).alias("drug_category"),
        F.col("items").cast("bigint").alias("items"),
        F.col("nic").cast("double").alias("nic"),
        F.col("actual_cost").cast("double").alias("actual_cost"),
        F.col("quantity").cast("double").alias("quantity"),
        "snomed_code",
    )


FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)


def code_categories(raw: DataFrame, code_col: str = "bnf_chemical_substance_code") -> DataFrame:
    """One row per distinct drug code (NULL included) with its category."""
    codes = raw.select(code_col).distinct()
    return codes.select(code_col, prefix_category(F.col(code_col)).alias("drug_category"))


def period_parts(raw: DataFrame, column: str = "year_month") -> DataFrame:
    """One row per distinct non-NULL period text with its year and month."""
    periods = raw.select(column).where(F.col(column).isNotNull()).distinct()
    return periods.select(column, period_year(F.col(column)).alias("year"), period_month(F.col(column)).alias("month"))


def normalized_keys(df: DataFrame, column: str = "postcode", out: str = "postcode_key") -> DataFrame:
    """Distinct non-blank lookup keys of ``column`` (trimmed, upper-cased)."""
    keys = df.select(lookup_key(F.col(column)).alias(out))
    return keys.where(F.col(out).isNotNull()).distinct()


def cohort(atlas: DataFrame, category: str | None = "antidepressants", real_only: bool = True) -> DataFrame:
    """Atlas rows with a real deprivation rank, optionally of one category.

    Practices given the default band for lack of a rank have a NULL rank and
    are left out.
    """
    out = atlas
    if real_only:
        out = out.where(F.col("imd19").isNotNull())
    if category is not None:
        out = out.where(F.col("drug_category") == F.lit(category))
    return out


def scatter_points(atlas: DataFrame, category: str = "antidepressants") -> DataFrame:
    """Practice-month points of rank against rate, labelled ``Q<band>``."""
    return cohort(atlas, category).select(
        "year",
        "month",
        "practice_code",
        "practice_name",
        "imd19",
        "items_per_1000",
        F.concat(F.lit("Q"), F.col("imd_quintile").cast("string")).alias("band_label"),
    )
