"""Model operators: splits, fits, attributions and persistence."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rxatlas.operators import ml, shap
from rxatlas.plans import models
from rxatlas.session import scratch_path


def _planted(spark, n=240, seed=7):
    """Model rows whose label depends on the rank only (other features constant)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rank = float(rnd.randint(1, 30000))
        label = 3.0 - rank / 15000.0 + rnd.gauss(0, 0.05)
        rows.append((2025, 1 + i % 12, f"P{i:04d}", rank, 3.0, 20.0, 8.0, label))
    return spark.createDataFrame(
        rows,
        "year int, month int, practice_code string, imd19 double, imd_quintile double, "
        "mean_no2 double, mean_pm25 double, label double",
    )


def test_split_is_seeded_and_key_only(spark):
    df = _planted(spark)
    a = {r.practice_code: r.part for r in ml.holdout_split(df).collect()}
    b = {r.practice_code: r.part for r in ml.holdout_split(df.repartition(5)).collect()}
    assert a == b
    share = sum(p == "test" for p in a.values()) / len(a)
    assert 0.1 < share < 0.3


def test_contiguous_folds_sizes(spark):
    df = _planted(spark, n=23)
    sizes = {r.fold: r["count"] for r in ml.contiguous_folds(df).groupBy("fold").count().collect()}
    assert [sizes[f] for f in range(1, 6)] == [5, 5, 5, 4, 4]


def test_fit_attribution_laws_and_round_trip(spark):
    df = _planted(spark)
    model = ml.fit_boosted(df, trees=20)
    path = models.save_model(model, scratch_path(spark, "test-model"))
    pred = ml.predict(model, df)
    metrics = ml.regression_metrics(pred).first()
    assert metrics.r2 > 0.5
    attributions = shap.shap_values(spark, model, path, df, ml.FEATURES, ml.ROW_KEY)
    per_row = attributions.groupBy(*ml.ROW_KEY).agg(
        F.sum("shap_value").alias("s"), F.first("base_value").alias("b"), F.first("prediction").alias("p")
    )
    worst = per_row.agg(F.max(F.abs(F.col("b") + F.col("s") - F.col("p")))).first()[0]
    assert worst < 1e-6
    assert attributions.select("base_value").distinct().count() == 1
    unused = attributions.where(F.col("feature") != "imd19").agg(F.max(F.abs("shap_value"))).first()[0]
    assert unused == 0.0
    ranked = shap.importance(attributions, top=3).collect()
    assert ranked[0].feature == "imd19" and [r.importance_rank for r in ranked] == [1, 2, 3]
    both = models.save_and_reload(model, scratch_path(spark, "test-model-2"), df)
    assert both.where(F.col("prediction") != F.col("prediction_loaded")).count() == 0


def test_train_and_evaluate_reports(spark):
    report, model = ml.train_and_evaluate(_planted(spark, n=40), min_rows=50, trees=10)
    assert report["method"] == "5-fold CV" and report["n_test"] is None
    report, _ = ml.train_and_evaluate(_planted(spark, n=120), min_rows=50, trees=10)
    assert report["method"] == "80/20 split" and report["n_test"] > 0


def test_empty_model_input_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError, match="empty"):
        ml.train_and_evaluate(_planted(spark).limit(0), trees=5)
