"""One callable per named query: ``f(spark, data_dir) -> DataFrame``.

``data_dir`` holds the landed input tables (see :mod:`rxatlas.plans.inputs`).
Each callable only builds a lazy plan over those tables; nothing is collected
unless the query's job is to write and read back (sources, sinks, models).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.operators import aggregate, banding, linkage, prepare, sensors
from rxatlas.plans import atlas as plan
from rxatlas.plans.inputs import Inputs

# Region keywords of the target commissioning region in these inputs (its
# code and a word of its name), matched lower-cased as substrings.
REGION_KEYWORDS = ("mercia", "q9m")
# Districts used by the district-selection queries.
DEFAULT_DISTRICTS = ("X06100001", "X06100002", "X06100003")
CATEGORY = "antidepressants"
TREND_PRACTICE = "ZZ0001"


# --- shared building blocks ---------------------------------------------------


def _imd_lsoa(t: Inputs, districts=None) -> DataFrame:
    return plan.area_deprivation(t.deprivation_2011, t.area_crosswalk, districts)


def _imd_summary(t: Inputs) -> DataFrame:
    return plan.area_summary(_imd_lsoa(t), t.area_boundaries)


def _register(t: Inputs) -> DataFrame:
    return aggregate.entity_dimension(t.prescriptions)


def _bands(t: Inputs) -> DataFrame:
    return plan.practice_bands(_register(t), t.postcode_areas, _imd_lsoa(t))



def _air(t: Inputs) -> DataFrame:
    return plan.air_quality(t.sensor_files, t.exposure_fallback)


def _atlas(t: Inputs, reuse: bool = False) -> DataFrame:
    """The atlas; materialised when the query reads it more than once."""
    from rxatlas.session import materialize

    atlas = plan.atlas_monthly(t.prescriptions, t.postcode_areas, _imd_lsoa(t), _air(t))
    return materialize(atlas) if reuse else atlas


def _cohort(t: Inputs, category: str | None = CATEGORY, reuse: bool = False) -> DataFrame:
    return prepare.cohort(_atlas(t, reuse), category)


# --- preparation ----------------------------------------------------------------


def filter_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribing rows of the target region (region columns found by name)."""
    return prepare.filter_any_column(Inputs(spark, data_dir).prescriptions, REGION_KEYWORDS)


def select_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprivation records of the default districts."""
    return prepare.select_districts(Inputs(spark, data_dir).deprivation_2011, DEFAULT_DISTRICTS)


def classify_drug_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every distinct drug code."""
    return prepare.code_categories(Inputs(spark, data_dir).prescriptions)


def split_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of every distinct period text."""
    return prepare.period_parts(Inputs(spark, data_dir).prescriptions)


def build_prescribing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen-column analysis fact."""
    return prepare.build_fact(Inputs(spark, data_dir).prescriptions)


def normalized_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct practice postcode lookup keys."""
    return prepare.normalized_keys(Inputs(spark, data_dir).prescriptions, "postcode", "postcode_key")


# --- areas and practices -------------------------------------------------------


def build_area_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``imd_lsoa`` over all districts."""
    return _imd_lsoa(Inputs(spark, data_dir))


def unmatched_crosswalk_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """2011 areas without a 2021 code."""
    t = Inputs(spark, data_dir)
    areas = t.deprivation_2011.select("lsoa11cd").distinct()
    return linkage.unmatched_keys(areas, t.area_crosswalk, "lsoa11cd").select("lsoa11cd")


def area_deprivation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """``imd_summary``: equal-count bands over area records."""
    return _imd_summary(Inputs(spark, data_dir))


def median_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median band and rank of the area table."""
    return aggregate.median_context(_imd_summary(Inputs(spark, data_dir)))


def approx_median_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median rank and band of the area table."""
    return aggregate.approx_median_context(_imd_summary(Inputs(spark, data_dir)))


def most_deprived_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area with the lowest rank."""
    return banding.most_deprived_area(_imd_summary(Inputs(spark, data_dir)))


def restrict_boundaries_to_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries of areas in the default districts."""
    t = Inputs(spark, data_dir)
    return linkage.restrict_boundaries(t.area_boundaries, t.district_lookup, DEFAULT_DISTRICTS)


def build_practice_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One register row per practice."""
    return _register(Inputs(spark, data_dir))


def practice_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted practice names with one code each."""
    return banding.entity_directory(_register(Inputs(spark, data_dir)))


def restrict_postcodes_to_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode lookup rows needed by the practices."""
    t = Inputs(spark, data_dir)
    keys = prepare.normalized_keys(t.prescriptions, "postcode", "postcode_key")
    return linkage.restrict_to_keys(t.postcode_areas, keys, "pcds", "postcode_key").select("pcds", "lsoa21cd")


def unlocated_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practices whose postcode is not in the lookup."""
    t = Inputs(spark, data_dir)
    return linkage.unlocated(_register(t), t.postcode_areas)


def locate_and_band_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each practice's area, rank and rank quintile."""
    return _bands(Inputs(spark, data_dir))


def approx_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice rank quintiles from sketched edges."""
    t = Inputs(spark, data_dir)
    return plan.approx_practice_bands(_register(t), t.postcode_areas, _imd_lsoa(t))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practices per band."""
    return aggregate.band_distribution(_bands(Inputs(spark, data_dir)))


# --- prescribing rollups -------------------------------------------------------


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice x month x category rollup."""
    return aggregate.monthly_rollup(prepare.build_fact(Inputs(spark, data_dir).prescriptions))


def approx_unique_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup with a sketched distinct-substance count."""
    return aggregate.monthly_rollup_approx(prepare.build_fact(Inputs(spark, data_dir).prescriptions))


def estimate_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated list size per practice."""
    return aggregate.estimate_population(Inputs(spark, data_dir).prescriptions)


def practice_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup rows with list size and items per 1,000."""
    rated = plan.rated_rollup(Inputs(spark, data_dir).prescriptions)
    return rated.select("year", "month", "practice_code", "drug_category", "items", "est_list_size", "items_per_1000")


# --- air quality ---------------------------------------------------------------


def read_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of each usable sensor file."""
    return sensors.header_columns(sensors.usable_files(Inputs(spark, data_dir).sensor_files))


def resolve_pollutant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column holding each pollutant in each usable file."""
    return sensors.resolve_measures(sensors.usable_files(Inputs(spark, data_dir).sensor_files))


def parse_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated NO2 and PM2.5 readings of usable files."""
    return sensors.parse_readings(sensors.usable_files(Inputs(spark, data_dir).sensor_files))


def exposure_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured monthly means, or the whole flagged fallback."""
    return _air(Inputs(spark, data_dir))


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``air_quality_monthly``."""
    return _air(Inputs(spark, data_dir))


def exposure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional monthly exposure per pollutant."""
    return aggregate.exposure_by_month(_air(Inputs(spark, data_dir)))


# --- atlas -----------------------------------------------------------------------


def build_atlas_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final practice x month x category atlas."""
    t = Inputs(spark, data_dir)
    return plan.atlas_monthly(t.prescriptions, t.postcode_areas, _imd_lsoa(t), _air(t))


def build_proxy_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The atlas with regional context instead of practice areas."""
    t = Inputs(spark, data_dir)
    return plan.proxy_atlas(t.prescriptions, _imd_summary(t), _air(t))


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the atlas enrichment columns."""
    return aggregate.match_report(_atlas(Inputs(spark, data_dir)), ["lsoa21cd", "imd19", "mean_no2", "mean_pm25"])


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, practices, areas and months of the atlas."""
    return aggregate.coverage_counts(_atlas(Inputs(spark, data_dir)))


def band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antidepressant rate profile per band, defaulted practices included."""
    return aggregate.band_profile(_atlas(Inputs(spark, data_dir)), CATEGORY)


def analysis_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antidepressant atlas rows with a real rank."""
    return _cohort(Inputs(spark, data_dir))


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-rate points labelled by band."""
    return prepare.scatter_points(_atlas(Inputs(spark, data_dir)), CATEGORY)


def practice_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per practice of the antidepressant cohort."""
    return aggregate.entity_means(_cohort(Inputs(spark, data_dir)))


def analyse_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """``analysis_quintile``: mean rate per band and category."""
    return aggregate.band_category_means(_atlas(Inputs(spark, data_dir)))


def monthly_band_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean antidepressant rate per band and month."""
    return aggregate.monthly_band_trend(_cohort(Inputs(spark, data_dir)))


def area_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean antidepressant rate per area."""
    return aggregate.area_metric(_atlas(Inputs(spark, data_dir)), CATEGORY, "items_per_1000")


def area_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary with its area rate and a has-data flag."""
    t = Inputs(spark, data_dir)
    return linkage.area_layer(t.area_boundaries, aggregate.area_metric(_atlas(t), CATEGORY, "items_per_1000"))


def map_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six equal-width classes over the area rates."""
    metric = aggregate.area_metric(_atlas(Inputs(spark, data_dir), reuse=True), CATEGORY, "items_per_1000")
    return banding.equal_width_bins(metric, "value", 6, "map_class").select("lsoa21cd", "value", "map_class")


def band_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean antidepressant rate per band, in band order."""
    return aggregate.band_gradient(aggregate.band_category_means(_atlas(Inputs(spark, data_dir))), CATEGORY)


def practice_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One practice's mean rate per month and category; only its own rows are aggregated."""
    return aggregate.entity_trend(plan.rated_rollup(Inputs(spark, data_dir).prescriptions), TREND_PRACTICE)


# --- statistics --------------------------------------------------------------------


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practices with unusually high antidepressant rates."""
    return banding.zscore_outliers(_cohort(Inputs(spark, data_dir), reuse=True))


def exclude_outlier_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort without outlier practices."""
    return banding.exclude_outliers(_cohort(Inputs(spark, data_dir), reuse=True))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the built tables."""
    t = Inputs(spark, data_dir)
    return aggregate.table_inventory(
        [
            ("prescriptions", t.prescriptions),
            ("prescribing_fact", prepare.build_fact(t.prescriptions)),
            ("imd_summary", _imd_summary(t)),
            ("atlas_monthly", _atlas(t)),
            ("air_quality_monthly", _air(t)),
        ]
    )


# --- model -----------------------------------------------------------------------


def _features(t: Inputs) -> DataFrame:
    from rxatlas.operators import ml

    return ml.feature_table(_atlas(t, reuse=True), CATEGORY)


def _model(spark: SparkSession, data_dir: str):
    from rxatlas.plans import models

    rows = _features(Inputs(spark, data_dir))
    return models.fitted_on_all_rows(spark, rows), rows


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows: features and log-rate label."""
    return _features(Inputs(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded row-level 80/20 split of the model rows."""
    from rxatlas.operators import ml

    split = ml.holdout_split(_features(Inputs(spark, data_dir)), ml.ROW_KEY, 0.2, 42)
    return split.select(*ml.ROW_KEY, "part")


def grouped_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping each practice on one side."""
    from rxatlas.operators import ml

    split = ml.holdout_split(_features(Inputs(spark, data_dir)), ["practice_code"], 0.2, 42)
    return split.select(*ml.ROW_KEY, "part")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of the log rate for every model row."""
    from rxatlas.operators import ml

    (model, _), rows = _model(spark, data_dir)
    return ml.predict(model, rows).select(*ml.ROW_KEY, "label", "prediction")


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared of five contiguous, unshuffled folds."""
    from rxatlas.operators import ml
    from rxatlas.plans.models import MODEL_PARAMS

    folds = ml.cross_validate(_features(Inputs(spark, data_dir)), 5, **MODEL_PARAMS)
    return spark.createDataFrame(folds, "fold int, n_test bigint, r2 double")


def train_prescribing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model, refit on all rows and save it; one report row."""
    from rxatlas.operators import ml
    from rxatlas.plans import models
    from rxatlas.session import scratch_path

    rows = _features(Inputs(spark, data_dir))
    params = models.MODEL_PARAMS
    report, final = ml.train_and_evaluate(
        rows, 50, 5, 0.2, params["seed"], trees=params["trees"], depth=params["depth"], rate=params["rate"]
    )
    models.save_model(final, scratch_path(spark, "prescribing-model"))
    schema = "method string, n_rows bigint, n_test bigint, r2 double, mae_log double, mae_raw double"
    return spark.createDataFrame([report], schema)


def tree_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and feature tree Shapley attributions."""
    from rxatlas.plans import models

    (model, path), rows = _model(spark, data_dir)
    return models.attributions(spark, model, path, rows)


def explain_prescribing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution."""
    from rxatlas.operators import shap
    from rxatlas.plans import models

    (model, path), rows = _model(spark, data_dir)
    return shap.importance(models.attributions(spark, model, path, rows))


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions before and after a save and load of the model."""
    from rxatlas.plans import models
    from rxatlas.session import scratch_path

    (model, _), rows = _model(spark, data_dir)
    return models.save_and_reload(model, scratch_path(spark, "saved-model"), rows)


# --- sources and sinks -------------------------------------------------------------


def export_practices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the practice register as CSV and read it back with its types."""
    from rxatlas.schemas import REGISTER_SCHEMA
    from rxatlas.session import scratch_path
    from rxatlas.sources.sinks import export_csv, read_csv

    path = export_csv(_register(Inputs(spark, data_dir)), scratch_path(spark, "gp_practices_csv"))
    return read_csv(spark, path, REGISTER_SCHEMA)


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish atlas, band-category means and register; report what reads back."""
    from rxatlas.plans.jobs import publish_tables
    from rxatlas.session import scratch_path

    t = Inputs(spark, data_dir)
    atlas = _atlas(t, reuse=True)
    return publish_tables(
        spark,
        scratch_path(spark, "published"),
        atlas=atlas,
        band_means=aggregate.band_category_means(atlas),
        register=_register(t),
    )


def read_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published atlas read for serving with its declared schema."""
    from rxatlas.schemas import ATLAS_SCHEMA
    from rxatlas.session import scratch_path
    from rxatlas.sources.sinks import read_published, replace_table

    replace_table(spark, _atlas(Inputs(spark, data_dir)), "atlas_monthly", scratch_path(spark, "serving"))
    return read_published(spark, "atlas_monthly", ATLAS_SCHEMA)


# --- further profiles ----------------------------------------------------------------


def district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antidepressant rate profile per local-authority district of the practices' areas."""
    t = Inputs(spark, data_dir)
    return aggregate.district_profile(_atlas(t), t.district_lookup, CATEGORY)


def band_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, actual cost and cost per item per deprivation band and category."""
    return aggregate.band_cost_profile(_atlas(Inputs(spark, data_dir)))
