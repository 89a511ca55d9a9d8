"""The batch jobs: each builds its outputs, writes them and returns a report.

These are the standalone steps of the atlas, run in order (or from the
command line, ``python -m rxatlas``): land extracts, build area deprivation,
ingest air quality, build the practice register, locate and band practices,
build the atlas, analyse it, train and explain the model, publish the
dashboard tables.  Constants are parameters with the defaults used above.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.operators import aggregate, banding, linkage, prepare, stats
from rxatlas.plans import atlas as plan
from rxatlas.schemas import (
    AIR_QUALITY_SCHEMA,
    ANALYSIS_QUINTILE_SCHEMA,
    ATLAS_SCHEMA,
    AREA_DEPRIVATION_SCHEMA,
    PRACTICE_BANDS_SCHEMA,
    REGISTER_SCHEMA,
    conform,
)
from rxatlas.sources.sinks import export_csv, read_published, replace_table

PUBLISHED = (
    ("atlas_monthly", ATLAS_SCHEMA),
    ("analysis_quintile", ANALYSIS_QUINTILE_SCHEMA),
    ("gp_practices", REGISTER_SCHEMA),
)


def _require(spark: SparkSession, name: str) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise RuntimeError(f"input table {name} is missing: run the step that builds it first")
    return spark.table(name)


def _counts(df: DataFrame) -> dict:
    return {"rows": df.count(), "columns": len(df.columns)}


def ingest_prescribing(
    spark: SparkSession,
    resources: DataFrame,
    read_extract,
    landing_root: str,
    out_root: str,
    keywords: Sequence[str] = ("staffordshire", "qnc"),
    n: int = 3,
) -> dict:
    """Land the newest extracts' region rows and load every landed unit as ``prescribing_raw``."""
    from rxatlas.sources.extracts import ingest_extracts, read_landed

    report = ingest_extracts(spark, resources, read_extract, landing_root, keywords, n)
    loaded = replace_table(spark, read_landed(spark, landing_root), "prescribing_raw", out_root)
    return {**report, **_counts(loaded)}


def build_area_deprivation(
    spark: SparkSession,
    deprivation: DataFrame,
    crosswalk: DataFrame,
    boundaries: DataFrame,
    districts_lookup: DataFrame,
    out_root: str,
    districts: Sequence[str] | None = None,
) -> dict:
    """Write ``imd_lsoa`` and the chosen districts' boundaries; report coverage.

    The 2011 codes without a 2021 code are listed in ``unmatched_areas``.
    """
    imd = conform(plan.area_deprivation(deprivation, crosswalk, districts), AREA_DEPRIVATION_SCHEMA)
    imd = replace_table(spark, imd, "imd_lsoa", out_root)
    coverage = aggregate.match_report(imd, ["lsoa21cd"]).first().asDict()
    missing = linkage.unmatched_keys(imd.select("lsoa11cd").distinct(), crosswalk, "lsoa11cd")
    missing = replace_table(spark, missing, "unmatched_areas", out_root)
    chosen = boundaries
    if districts is not None:
        chosen = linkage.restrict_boundaries(boundaries, districts_lookup, districts)
    replace_table(spark, chosen.select("lsoa21cd", "lsoa21nm", "geometry"), "boundaries", out_root)
    return {"coverage": coverage, "unmatched_2011_areas": missing.count()}


def ingest_air_quality(spark: SparkSession, sensor_files: DataFrame, fallback: DataFrame, out_root: str) -> dict:
    """Write ``air_quality_monthly`` (measured, or the flagged fallback)."""
    air = replace_table(spark, conform(plan.air_quality(sensor_files, fallback), AIR_QUALITY_SCHEMA), "air_quality_monthly", out_root)
    return aggregate.table_inventory([("air_quality_monthly", air)]).first().asDict()


def build_practice_register(spark: SparkSession, out_root: str, csv_path: str) -> dict:
    """Write ``gp_practices`` from the loaded prescribing table and export it as CSV."""
    raw = _require(spark, "prescribing_raw")
    register = replace_table(spark, conform(aggregate.entity_dimension(raw), REGISTER_SCHEMA), "gp_practices", out_root)
    export_csv(register, csv_path)
    return _counts(register)


def locate_and_band(spark: SparkSession, postcodes: DataFrame, out_root: str) -> dict:
    """Write the practice band table; report located, ranked and defaulted practices.

    Practices without an area are listed in ``unlocated_practices``.
    """
    register = _require(spark, "gp_practices")
    imd = _require(spark, "imd_lsoa")
    bands = conform(plan.practice_bands(register, postcodes, imd), PRACTICE_BANDS_SCHEMA)
    bands = replace_table(spark, bands, "practice_imd", out_root)
    summary = bands.agg(
        F.count(F.lit(1)).alias("practices"),
        F.count("lsoa21cd").alias("located"),
        F.count("imd19").alias("ranked"),
    ).first().asDict()
    summary["defaulted"] = summary["practices"] - summary["ranked"]
    nowhere = bands.where("lsoa21cd is null").select("organisation_code").join(register, "organisation_code")
    nowhere = replace_table(spark, nowhere.select("organisation_code", "postcode"), "unlocated_practices", out_root)
    summary["unlocated_keys"] = nowhere.count()
    summary["per_band"] = {r["imd_quintile"]: r["practices"] for r in aggregate.band_distribution(bands).collect()}
    return summary


def build_atlas(spark: SparkSession, out_root: str) -> dict:
    """Write ``atlas_monthly`` from the loaded tables; report coverage and the band profile."""
    raw = _require(spark, "prescribing_raw")
    bands = _require(spark, "practice_imd")
    air = _require(spark, "air_quality_monthly")
    atlas = replace_table(spark, plan.atlas_from_parts(plan.rated_rollup(raw), bands, air), "atlas_monthly", out_root)
    return {
        "coverage": aggregate.coverage_counts(atlas).first().asDict(),
        "band_profile": [r.asDict() for r in aggregate.band_profile(atlas).orderBy("imd_quintile").collect()],
    }


def analyse_atlas(spark: SparkSession, out_root: str) -> dict:
    """Write ``analysis_quintile`` and ``outlier_practices``; report the headline findings."""
    atlas = _require(spark, "atlas_monthly")
    replace_table(spark, conform(aggregate.band_category_means(atlas), ANALYSIS_QUINTILE_SCHEMA), "analysis_quintile", out_root)
    ad = prepare.cohort(atlas, "antidepressants")
    replace_table(spark, banding.zscore_outliers(ad), "outlier_practices", out_root)
    resp = prepare.cohort(atlas, "respiratory")
    headline = stats.headline_summary(
        stats.disparity_ratio(ad),
        stats.rank_rate_test(ad),
        stats.spearman(stats.exposure_rate_points(resp), "x", "y"),
        banding.zscore_outliers(ad),
    )
    return headline.first().asDict()


def build_proxy_atlas(spark: SparkSession, out_root: str) -> dict:
    """Write the proxy ``atlas_monthly`` (regional context instead of practice areas)."""
    from rxatlas.schemas import PROXY_ATLAS_SCHEMA

    raw = _require(spark, "prescribing_raw")
    air = _require(spark, "air_quality_monthly")
    summary = plan.area_summary(_require(spark, "imd_lsoa"), _require(spark, "boundaries"))
    atlas = replace_table(spark, conform(plan.proxy_atlas(raw, summary, air), PROXY_ATLAS_SCHEMA), "atlas_monthly", out_root)
    return {"atlas_monthly": _counts(atlas)}


def train_model(spark: SparkSession, model_path: str, min_rows: int = 50, **params) -> dict:
    """Evaluate the boosted-tree model, refit on all rows and save it."""
    from rxatlas.operators import ml
    from rxatlas.plans.models import MODEL_PARAMS, save_model

    rows = ml.feature_table(_require(spark, "atlas_monthly"))
    p = {**MODEL_PARAMS, **params}
    seed = p.pop("seed")
    report, model = ml.train_and_evaluate(rows, min_rows, 5, 0.2, seed, **p)
    saved = save_model(model, model_path)
    return {**report, "model_path": saved}


def explain_model(spark: SparkSession, model_path: str, out_root: str) -> dict:
    """Attribute the saved model's predictions; write the long attribution table."""
    from rxatlas.operators import ml, shap
    from rxatlas.plans.models import current_model_path, load_model

    rows = ml.feature_table(_require(spark, "atlas_monthly"))
    saved = current_model_path(model_path)
    model = load_model(saved)
    long = replace_table(spark, shap.shap_values(spark, model, saved, rows, ml.FEATURES, ml.ROW_KEY), "shap_values", out_root)
    return {"importance": [r.asDict() for r in shap.importance(long).collect()]}


def publish_tables(spark: SparkSession, root: str, atlas: DataFrame, band_means: DataFrame, register: DataFrame) -> DataFrame:
    """Replace the three dashboard tables and report rows and columns read back."""
    frames = {"atlas_monthly": atlas, "analysis_quintile": band_means, "gp_practices": register}
    report = []
    for name, schema in PUBLISHED:
        replace_table(spark, conform(frames[name], schema), name, root)
        back = read_published(spark, name, schema)
        report.append((name, back.count(), len(back.columns)))
    return spark.createDataFrame(report, "table_name string, row_count bigint, column_count int")
