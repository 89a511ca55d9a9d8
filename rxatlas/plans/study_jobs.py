"""Batch jobs of the studies: each writes its table and returns a report.

They read the tables that the atlas steps have built (see
:mod:`rxatlas.plans.jobs`) and take their other inputs and constants as
parameters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.operators import audit, gaps, geography, hotspots, ml, panel, prepare, regions, releases, resampling, stats
from rxatlas.plans.jobs import _counts, _require
from rxatlas.plans.models import score_new_months
from rxatlas.session import materialize
from rxatlas.sources.extracts import land_extract_files, read_landed
from rxatlas.sources.reissues import apply_reissues
from rxatlas.sources.sinks import replace_table


def land_files(spark: SparkSession, files: Mapping[str, str], landing_root: str, out_root: str, keywords: Sequence[str]) -> dict:
    """Land CSV extracts with differing headers and load every landed unit as ``prescribing_raw``."""
    report = land_extract_files(spark, files, landing_root, keywords)
    return {**report, **_counts(replace_table(spark, read_landed(spark, landing_root), "prescribing_raw", out_root))}


def build_registered_atlas(spark: SparkSession, list_sizes: DataFrame, out_root: str, category: str = "antidepressants") -> dict:
    """Write ``atlas_registered``; report its size sources and the disparity by either denominator."""
    atlas = _require(spark, "atlas_monthly")
    registered = replace_table(spark, releases.registered_rates(atlas, list_sizes), "atlas_registered", out_root)
    ratios = {
        name: stats.disparity_ratio(prepare.cohort(rows, category)).first()["ad_ratio"]
        for name, rows in (("registered", registered), ("estimated", atlas))
    }
    sources = {r["size_source"]: r["count"] for r in registered.groupBy("size_source").count().collect()}
    return {"rows_per_source": sources, "disparity_ratio": ratios}


def locate_exposure(spark: SparkSession, stations: DataFrame, out_root: str) -> dict:
    """Write ``practice_exposure`` from the nearest stations and list the practices that get none."""
    practices, air = _require(spark, "practice_imd"), _require(spark, "air_quality_monthly")
    exposure = geography.exposure_by_nearest_station(practices, _require(spark, "boundaries"), stations, air)
    exposure = replace_table(spark, exposure, "practice_exposure", out_root)
    without = practices.join(exposure, "organisation_code", "left_anti").select("organisation_code", "lsoa21cd")
    without = replace_table(spark, without, "practices_without_exposure", out_root)
    return {**_counts(exposure), "practices_without_exposure": without.count()}


def list_linkage_gaps(spark: SparkSession, postcodes: DataFrame, out_root: str) -> dict:
    """Write ``linkage_gaps``; report keys, practices and items per gap."""
    raw, imd, boundaries = (_require(spark, name) for name in ("prescribing_raw", "imd_lsoa", "boundaries"))
    lost = replace_table(spark, gaps.linkage_gaps(raw, postcodes, imd, boundaries), "linkage_gaps", out_root)
    totals = lost.groupBy("gap").agg(F.count(F.lit(1)).alias("keys"), F.sum("practices").alias("practices"), F.sum("items").alias("items"))
    return {r["gap"]: {c: r[c] for c in ("keys", "practices", "items")} for r in totals.collect()}


def compare_releases(spark: SparkSession, second: DataFrame, out_root: str) -> dict:
    """Write ``practice_releases`` (ranks and bands in both releases); report who changed band or is ranked once only."""
    both = replace_table(spark, releases.both_releases(_require(spark, "practice_imd"), second), "practice_releases", out_root)
    first, later = F.col("first_band"), F.col("second_band")
    return both.agg(
        F.avg((first != later).cast("int")).alias("share_changed"),
        F.count_if(first.isNotNull() & later.isNull()).alias("only_in_first"),
        F.count_if(first.isNull() & later.isNotNull()).alias("only_in_second"),
    ).first().asDict()


def score_months(spark: SparkSession, year: int, month: int, model_path: str, out_root: str, **params) -> dict:
    """Write ``excess_prescribing`` for the months from ``year, month`` on; report the model's errors there."""
    rows = ml.feature_table(_require(spark, "atlas_monthly"))
    scored = replace_table(spark, score_new_months(spark, rows, year, month, model_path, **params), "excess_prescribing", out_root)
    logs = scored.select(F.log1p("rate").alias("label"), F.log1p("expected_rate").alias("prediction"))
    return ml.regression_metrics(logs).first().asDict()


def audit_extracts(spark: SparkSession, raw: DataFrame, out_root: str) -> dict:
    """Write ``extract_audit``, ``missing_practices`` and the rows themselves.

    Rows without a readable period go to ``prescribing_quarantine``, all others
    unchanged to ``prescribing_checked``.
    """
    readable = audit.readable_period(F.col("year_month")).isNotNull()
    checked = replace_table(spark, raw.where(readable), "prescribing_checked", out_root)
    held = replace_table(spark, raw.where(~readable), "prescribing_quarantine", out_root)
    missing = replace_table(spark, audit.missing_practices(audit.extract_practices(raw)), "missing_practices", out_root)
    extracts = replace_table(spark, audit.audit_extracts(raw), "extract_audit", out_root)
    return {"extracts": extracts.count(), "checked": checked.count(), "quarantined": held.count(), "missing_practices": missing.count()}


def find_hotspots(spark: SparkSession, out_root: str, radius_km: float = 20.0, threshold: float = 2.0) -> dict:
    """Write ``prescribing_hotspots``; report the number of hot spots per drug category."""
    values = hotspots.area_values(_require(spark, "atlas_monthly"), _require(spark, "practice_imd"))
    found = hotspots.hot_spots(values, _require(spark, "boundaries"), radius_km, threshold)
    found = replace_table(spark, found, "prescribing_hotspots", out_root)
    return {r["drug_category"]: r["n"] for r in found.groupBy("drug_category").agg(F.count_if("hot_spot").alias("n")).collect()}


def bound_disparity(spark: SparkSession, out_root: str, draws: int = 2000, seed: int = 1) -> dict:
    """Write ``disparity_confidence``; report each category's interval."""
    found = resampling.disparity_confidence(_require(spark, "atlas_monthly"), _require(spark, "practice_imd"), draws, seed)
    found = replace_table(spark, found, "disparity_confidence", out_root)
    return {r["drug_category"]: [r["lower"], r["upper"]] for r in found.collect()}


def measure_lagged_effects(spark: SparkSession, out_root: str, lags: Sequence[int] = (0, 1, 2, 3)) -> dict:
    """Write ``lagged_exposure_effect`` from the atlas and each practice's nearest station (``practice_exposure``)."""
    air = _require(spark, "practice_exposure").where("pollutant = 'NO2'")
    return _counts(replace_table(spark, panel.lagged_effects(_require(spark, "atlas_monthly"), air, lags), "lagged_exposure_effect", out_root))


def apply_reissued_extracts(
    spark: SparkSession, resources: DataFrame, read_extract: Callable[[str, str], DataFrame], landing_root: str, out_root: str, keywords: Sequence[str]
) -> dict:
    """Replace landed extracts by their reissues and load ``prescribing_raw`` again; ``reissue_changes`` lists the figures that change."""

    def keep(changes: DataFrame) -> DataFrame:
        return replace_table(spark, changes, "reissue_changes", out_root)

    changes = apply_reissues(spark, resources, read_extract, landing_root, keywords, keep=keep)
    return {"changed_figures": changes.count(), **_counts(replace_table(spark, read_landed(spark, landing_root), "prescribing_raw", out_root))}


def compare_regions(spark: SparkSession, out_root: str, bands: int = 5, threshold: float = 2.0) -> dict:
    """Write ``region_comparison`` and ``regions_without_bands``; report the latter with their reasons."""
    places = _require(spark, "practice_imd").select("organisation_code", "imd19")
    practices = _require(spark, "gp_practices").select("organisation_code", "icb_code").join(places, "organisation_code", "left")
    banded = materialize(regions.region_bands(practices, bands))
    compared = regions.compare_regions(_require(spark, "atlas_monthly"), banded, bands, threshold)
    compared = replace_table(spark, compared, "region_comparison", out_root)
    without = replace_table(spark, regions.regions_without_bands(banded), "regions_without_bands", out_root)
    return {"regions": compared.select("icb_code").distinct().count(), "without_bands": [r.asDict() for r in without.collect()]}
