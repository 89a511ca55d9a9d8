"""The atlas build: facts, areas, practice bands and exposure, composed.

One lazy plan per output.  The prescribing fact is scanned once: the rollup
(practice x month x category) is aggregated first, and everything that needs
a per-practice value (list size, postcode, band) is derived from the rollup
rather than from a second scan of the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.operators import aggregate, banding, linkage, prepare, sensors
from rxatlas.schemas import ATLAS_SCHEMA, PROXY_ATLAS_SCHEMA, conform
from rxatlas.session import materialize

DEPRIVATION_COLUMNS = ("fid", "lsoa11cd", "lsoa11nm", "lad19cd", "lad19nm", "imd19")


def area_deprivation(
    deprivation: DataFrame, crosswalk: DataFrame, districts: Sequence[str] | None = None
) -> DataFrame:
    """``imd_lsoa``: 2011 records of the chosen districts with 2021 codes (fanned out)."""
    chosen = prepare.select_districts(deprivation.select(*DEPRIVATION_COLUMNS), districts)
    return linkage.apply_crosswalk(chosen, crosswalk)


def area_summary(imd_lsoa: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``imd_summary``: area records with 2021 names and equal-count bands (1 = least deprived)."""
    names = boundaries.select("lsoa21cd", "lsoa21nm")
    named = imd_lsoa.join(names, "lsoa21cd", "left").select(
        "lsoa11cd", "lsoa11nm", "lsoa21cd", "imd19", "lsoa21nm"
    )
    return banding.ntile_bands(named, "imd19", 5, "imd_quintile", descending=True)


def practice_bands(practices: DataFrame, postcodes: DataFrame, imd_lsoa: DataFrame) -> DataFrame:
    """Each practice's 2021 area, its rank and its rank quintile (3 when unranked).

    ``practices`` needs ``organisation_code`` and ``postcode``.
    """
    located = materialize(linkage.locate_entities(practices, postcodes, imd_lsoa))
    banded = banding.quantile_bands(located, "imd19", 5, default=3, out="imd_quintile")
    return banded.select("organisation_code", "lsoa21cd", "imd19", "imd_quintile")


def approx_practice_bands(practices: DataFrame, postcodes: DataFrame, imd_lsoa: DataFrame) -> DataFrame:
    """As :func:`practice_bands` with sketched quantile edges."""
    located = materialize(linkage.locate_entities(practices, postcodes, imd_lsoa))
    banded = banding.approx_quantile_bands(located, "imd19", 5, default=3, out="imd_quintile")
    return banded.select("organisation_code", "imd19", "imd_quintile")


def air_quality(sensor_files: DataFrame, fallback: DataFrame) -> DataFrame:
    """``air_quality_monthly``: measured station means, or the flagged fallback when none parse.

    The means are written once, so asking whether there are any does not parse
    the sensor files again.
    """
    measured = materialize(sensors.station_monthly_means(sensor_files))
    stand_in = fallback.select("station", "pollutant", "year", "month", "mean_concentration")
    return linkage.with_fallback(measured, stand_in)


def rated_rollup(prescriptions: DataFrame, periods: int | None = 3, uptake: float = 0.7) -> DataFrame:
    """Monthly rollup with estimated list size and items per 1,000.

    The practice total is a window sum over the practice's rollup rows (at
    most months x categories of them, even for the largest practice), so no
    aggregate-and-join-back is needed.
    """
    rollup = aggregate.monthly_rollup(prepare.build_fact(prescriptions))
    if periods is not None:
        return linkage.attach_rate_window(rollup, periods, uptake)
    sizes = aggregate.estimate_population(rollup, periods, uptake)
    return linkage.attach_rate(rollup, sizes)


def practices_from_rollup(rollup: DataFrame) -> DataFrame:
    """One row per practice with its postcode, from the (much smaller) rollup.

    The maximum postcode over a practice's rollup rows equals the maximum over
    its raw rows, so the register's postcode needs no second fact scan.
    """
    return (
        rollup.where(F.col("practice_code").isNotNull())
        .groupBy(F.col("practice_code").alias("organisation_code"))
        .agg(F.max("postcode").alias("postcode"))
    )


def atlas_from_parts(rated: DataFrame, bands: DataFrame, air: DataFrame) -> DataFrame:
    """Join rated rollup rows to their practice's band and the month's exposure."""
    b = bands.select(
        F.col("organisation_code").alias("practice_code"), "lsoa21cd", "imd19", "imd_quintile"
    )
    banded = rated.join(b, "practice_code", "left")
    return conform(linkage.attach_exposure(banded, aggregate.exposure_by_month(air)), ATLAS_SCHEMA)


def atlas_monthly(
    prescriptions: DataFrame,
    postcodes: DataFrame,
    imd_lsoa: DataFrame,
    air: DataFrame,
) -> DataFrame:
    """The final atlas: one row per year, month, practice and category.

    The rated rollup is materialised once: the atlas rows and the practice
    table (postcode, then band) both read it, so the facts are scanned once.
    """
    rated = materialize(rated_rollup(prescriptions))
    bands = practice_bands(practices_from_rollup(rated), postcodes, imd_lsoa)
    return atlas_from_parts(rated, bands, air)


def proxy_atlas(prescriptions: DataFrame, imd_summary: DataFrame, air: DataFrame) -> DataFrame:
    """The atlas without a postcode lookup: every row gets the region's context.

    Median rank, median band (half-even to an integer) and the most deprived
    area are one-row aggregates read as scalar subqueries.
    """
    rated = materialize(rated_rollup(prescriptions))
    ctx = aggregate.median_context(imd_summary).select(F.struct("median_imd_quintile", "median_imd19")).scalar()
    worst = banding.most_deprived_area(imd_summary).select("lsoa21cd").scalar()
    with_air = linkage.attach_exposure(rated, aggregate.exposure_by_month(air))
    out = with_air.select(
        "*",
        worst.alias("lsoa21cd"),
        ctx.getField("median_imd19").alias("median_imd19"),
        F.rint(ctx.getField("median_imd_quintile")).cast("int").alias("imd_quintile"),
    )
    return conform(out, PROXY_ATLAS_SCHEMA)
