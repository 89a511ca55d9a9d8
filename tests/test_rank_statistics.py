"""Rank correlations with heavy ties, band edges and model fits against fixed expectations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from rxatlas.operators import aggregate, banding, ml


def test_only_edges_between_bands_must_differ(spark):
    ranks = [1, 1, 1, 5, 6, 7, 8, 9, 10, 11]
    rows = banding.quantile_bands(spark.createDataFrame([(r,) for r in ranks], "imd19 int")).orderBy("imd19").collect()
    assert [r.imd_quintile for r in rows] == [1, 1, 1, 2, 3, 3, 4, 4, 5, 5]
    with pytest.raises(Exception, match="not unique"):
        banding.quantile_bands(spark.createDataFrame([(r,) for r in [1] * 8 + [5, 6]], "imd19 int")).collect()


def test_area_means_of_measures_with_more_decimals(spark):
    rows = [("X", "antidepressants", v, r) for v, r in ((10.004, 1.0), (10.004, 2.0), (10.008, 2.01))]
    atlas = spark.createDataFrame(rows, "lsoa21cd string, drug_category string, mean_no2 double, items_per_1000 double")
    assert aggregate.area_metric(atlas, metric="mean_no2").first().value == 10.01
    assert aggregate.area_metric(atlas).first().value == 1.67


def test_fit_follows_the_rows_and_not_their_partitions(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(200, 4))
    rows = [(2025, i % 12 + 1, f"P{i}", *map(float, v), float(v[0])) for i, v in enumerate(x)]
    schema = "year int, month int, practice_code string, imd19 double, imd_quintile double, mean_no2 double, mean_pm25 double, label double"
    df = spark.createDataFrame(rows, schema)

    def predictions(train):
        model = ml.fit_boosted(train, trees=3)
        return {r.practice_code: r.prediction for r in ml.predict(model, df).collect()}

    first = predictions(df)
    assert predictions(df.repartition(5)) == pytest.approx(first)
    assert predictions(df.withColumn("label", -df["label"])) != pytest.approx(first)
