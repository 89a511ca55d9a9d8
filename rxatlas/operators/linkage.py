"""Joins that link facts to areas, ranks, list sizes and exposure.

All are equi-joins with SQL NULL semantics (a NULL key never matches).  The
join strategy is left to Catalyst and adaptive execution: a side is broadcast
only when its measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
otherwise the join is sort-merge.  Explicit broadcasts are used only for
tables whose size is bounded by construction (one row per calendar month).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.functions.codes import lookup_key
from rxatlas.functions.rounding import round_half_away


def restrict_to_keys(df: DataFrame, keys: DataFrame, left_on: str, right_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi-join; never collected)."""
    right_on = right_on or left_on
    k = keys.select(F.col(right_on).alias("_key")).where(F.col("_key").isNotNull())
    return df.join(k, F.col(left_on) == F.col("_key"), "left_semi")


def unmatched_keys(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key finds no row in ``lookup`` (an anti-join)."""
    right_on = right_on or left_on
    k = lookup.select(F.col(right_on).alias("_key")).where(F.col("_key").isNotNull())
    return df.join(k, F.col(left_on) == F.col("_key"), "left_anti")


def apply_crosswalk(imd: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add 2021 area codes to 2011 records.

    Split areas fan out (one row per 2021 code, each with the record's rank);
    records without a crosswalk row keep a NULL code.
    """
    cw = crosswalk.select("lsoa11cd", "lsoa21cd")
    return imd.join(cw, "lsoa11cd", "left").select(*imd.columns, "lsoa21cd")


def area_ranks(imd_lsoa: DataFrame) -> DataFrame:
    """Lowest rank per 2021 area, so merged areas give one rank and one row."""
    return (
        imd_lsoa.where(F.col("lsoa21cd").isNotNull())
        .groupBy("lsoa21cd")
        .agg(F.min("imd19").alias("imd19"))
    )


def locate_entities(register: DataFrame, postcodes: DataFrame, imd_lsoa: DataFrame) -> DataFrame:
    """Two hops for every practice: normalised postcode -> 2021 area -> rank.

    Every practice is kept; unlocated ones have NULL area and rank.
    """
    keyed = register.select("organisation_code", lookup_key(F.col("postcode")).alias("postcode_key"))
    lookup = postcodes.select(F.col("pcds").alias("postcode_key"), "lsoa21cd")
    located = keyed.join(lookup, "postcode_key", "left")
    return located.join(area_ranks(imd_lsoa), "lsoa21cd", "left").select(
        "organisation_code", "postcode_key", "lsoa21cd", "imd19"
    )


def unlocated(register: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Practices whose normalised postcode is blank or not in the lookup."""
    keyed = register.select("organisation_code", lookup_key(F.col("postcode")).alias("postcode_key"))
    return unmatched_keys(keyed, postcodes, "postcode_key", "pcds").select("organisation_code", "postcode_key")


def attach_rate(
    rollup: DataFrame,
    population: DataFrame,
    default: float = 6500.0,
    per: float = 1000.0,
    key: str = "practice_code",
) -> DataFrame:
    """Add ``est_list_size`` (estimate or ``default``) and ``items_per_1000``.

    The rate is round(items / size * per, 2); a zero size gives NULL.
    """
    sizes = population.select(key, F.col("est_list_size").alias("_size"))
    size = F.coalesce(F.col("_size"), F.lit(float(default)))
    rate = round_half_away(F.try_divide(F.col("items").cast("double"), size) * F.lit(float(per)), 2)
    return (
        rollup.join(sizes, key, "left")
        .withColumn("est_list_size", size)
        .withColumn("items_per_1000", rate)
        .drop("_size")
    )


def attach_rate_window(
    rollup: DataFrame,
    periods: int = 3,
    uptake: float = 0.7,
    default: float = 6500.0,
    per: float = 1000.0,
    key: str = "practice_code",
) -> DataFrame:
    """As :func:`attach_rate` with the estimate from a window over each practice's rows.

    est = round(total items / periods / uptake), half away from zero; rows
    with a NULL practice code match no estimate and get ``default``.
    """
    total = F.sum("items").over(Window.partitionBy(key))
    est = round_half_away(F.try_divide(total / F.lit(float(periods)), F.lit(float(uptake))), 0)
    size = F.when(F.col(key).isNotNull(), est).otherwise(F.lit(float(default)))
    size = F.coalesce(size, F.lit(float(default)))
    rate = round_half_away(F.try_divide(F.col("items").cast("double"), F.col("est_list_size")) * F.lit(float(per)), 2)
    return rollup.withColumn("est_list_size", size).withColumn("items_per_1000", rate)


def attach_exposure(df: DataFrame, exposure: DataFrame) -> DataFrame:
    """Add the month's pollutant means and flags; months without readings stay NULL.

    ``exposure`` has one row per calendar month, so its size is bounded by the
    number of months and it is broadcast rather than shuffled.
    """
    return df.join(F.broadcast(exposure), ["year", "month"], "left")


def with_fallback(primary: DataFrame, fallback: DataFrame, flag: str = "is_synthetic") -> DataFrame:
    """All or nothing: ``primary`` when it has any row, else all of ``fallback``, flagged.

    The choice is an EXISTS subquery inside the plan, so nothing is collected
    and the two sources are never mixed.
    """
    cols = [c for c in primary.columns if c != flag]
    prim = primary.select(*cols, F.lit(False).alias(flag))
    fb = fallback.select(*cols, F.lit(True).alias(flag)).where(~primary.exists())
    return prim.unionByName(fb)


def area_layer(boundaries: DataFrame, metric: DataFrame) -> DataFrame:
    """Every boundary with its metric value (0.0 when missing) and ``has_data``."""
    m = metric.select("lsoa21cd", F.col("value").alias("_v"))
    return boundaries.select("lsoa21cd", "lsoa21nm").join(m, "lsoa21cd", "left").select(
        "lsoa21cd",
        "lsoa21nm",
        F.coalesce(F.col("_v"), F.lit(0.0)).alias("value"),
        F.col("_v").isNotNull().alias("has_data"),
    )


def restrict_boundaries(boundaries: DataFrame, districts: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Boundaries of 2021 areas whose district (by lookup) is in ``codes``."""
    chosen = districts.where(F.col("ltla22cd").isin(list(codes))).select("lsoa21cd")
    return restrict_to_keys(boundaries, chosen, "lsoa21cd").select("lsoa21cd", "lsoa21nm", "geometry")
