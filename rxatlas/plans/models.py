"""Model jobs: fit, evaluate, save and attribute the prescribing model.

Every job fits the rows it is given; what needs a fitted model takes it as an
argument, so a model never outlives the data it was made from.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.operators import ml, shap
from rxatlas.session import materialize, scratch_path
from rxatlas.sources.files import child_directories, path_exists

MODEL_PARAMS = {"trees": 200, "depth": 3, "rate": 0.05, "seed": 42}


def save_model(model: PipelineModel, path: str) -> str:
    """Persist the fitted pipeline as the new current model at ``path``.

    Each save is a new version folder under ``path``, so a later save
    replaces an earlier one for readers without deleting anything; returns
    the version folder.
    """
    location = f"{path.rstrip('/')}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    model.write().save(location)
    return location


def current_model_path(path: str) -> str:
    """The newest complete save under ``path`` (or ``path`` itself for a plain save)."""
    spark = SparkSession.getActiveSession()
    best = None
    for version in sorted(child_directories(spark, path), reverse=True):
        if path_exists(spark, f"{path.rstrip('/')}/{version}/metadata/_SUCCESS"):
            best = f"{path.rstrip('/')}/{version}"
            break
    return best or path


def load_model(path: str) -> PipelineModel:
    """Load the current model saved under ``path``."""
    return PipelineModel.load(current_model_path(path))


def fitted_on_all_rows(spark: SparkSession, rows: DataFrame, **params) -> tuple[PipelineModel, str]:
    """The model fitted on every row of ``rows`` and the folder it is saved in."""
    model = ml.fit_boosted(rows, **{**MODEL_PARAMS, **params})
    return model, save_model(model, scratch_path(spark, "model"))


def attributions(spark: SparkSession, model: PipelineModel, path: str, rows: DataFrame) -> DataFrame:
    """Per row and feature tree Shapley values on the log scale."""
    return shap.shap_values(spark, model, path, rows, ml.FEATURES, ml.ROW_KEY)


def save_and_reload(model: PipelineModel, path: str, rows: DataFrame) -> DataFrame:
    """Predictions of the fitted model next to those of its saved-and-loaded copy."""
    save_model(model, path)
    loaded = load_model(path)
    first = ml.predict(model, rows)
    both = ml.predict(loaded, first.withColumnRenamed("prediction", "_fitted"))
    return both.select(
        *ml.ROW_KEY, F.col("_fitted").alias("prediction"), F.col("prediction").alias("prediction_loaded")
    )


def _from_month(year: int, month: int):
    return F.struct("year", "month") >= F.struct(F.lit(year), F.lit(month))


def score_new_months(spark: SparkSession, rows: DataFrame, year: int, month: int, path: str, **params) -> DataFrame:
    """Rates of the months from ``year, month`` on, next to those that earlier months lead to expect.

    The model is fitted on the earlier rows alone, saved under ``path`` and loaded
    again to score the later ones.  Labels and predictions are logarithms of
    1 + rate; the result has rates.  No earlier rows are an error.
    """
    rows = materialize(rows)
    earlier = rows.where(~_from_month(year, month))
    if earlier.isEmpty():
        raise ValueError(f"no model rows before {year}-{month:02d} to fit on")
    save_model(ml.fit_boosted(earlier, **{**MODEL_PARAMS, **params}), path)
    scored = ml.predict(load_model(path), rows.where(_from_month(year, month)))
    rate, expected = F.expm1("label"), F.expm1("prediction")
    return scored.select(*ml.ROW_KEY, rate.alias("rate"), expected.alias("expected_rate"), (rate - expected).alias("excess_rate"))
