"""Clusters of neighbouring areas with high values (the Getis-Ord statistic)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.functions.rounding import rounded_mean
from rxatlas.operators.geography import area_points, neighbours_within
from rxatlas.session import materialize


def area_values(rates: DataFrame, practice_areas: DataFrame) -> DataFrame:
    """Mean rate per drug category and area of the practices: ``drug_category, lsoa21cd, value``."""
    placed = practice_areas.where("lsoa21cd is not null").select(F.col("organisation_code").alias("practice_code"), "lsoa21cd")
    rows = rates.where("items_per_1000 is not null").select("practice_code", "drug_category", "items_per_1000").join(placed, "practice_code")
    return rows.groupBy("drug_category", "lsoa21cd").agg(rounded_mean(F.col("items_per_1000"), 2).alias("value"))


def hot_spots(values: DataFrame, boundaries: DataFrame, radius_km: float = 20.0, threshold: float = 2.0) -> DataFrame:
    """How far the mean of each area and its neighbours lies above that of all areas.

    ``values`` has one ``value`` of at most two decimals per ``drug_category`` and
    ``lsoa21cd``; areas without a boundary drop out.  Neighbours are areas with a
    value at most ``radius_km`` away, the area itself included.  ``z_score`` is null
    where every area is a neighbour or all values are equal.  An area is a
    ``hot_spot`` above ``threshold``.
    """
    areas = values.select("lsoa21cd").distinct()
    points = materialize(area_points(boundaries.join(areas, "lsoa21cd", "left_semi")).dropDuplicates(["lsoa21cd"]))
    values = materialize(values.join(points.select("lsoa21cd"), "lsoa21cd").withColumn("_cents", F.rint(F.col("value") * 100).cast("long")))
    every = values.groupBy("drug_category").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("_cents") / F.count(F.lit(1)) / 100).alias("m"),
        (F.stddev_pop("_cents") / 100).alias("s"),
        (F.min("_cents") == F.max("_cents")).alias("flat"),
    )
    pairs = neighbours_within(points, "lsoa21cd", radius_km)
    other = values.select("drug_category", F.col("lsoa21cd").alias("other"), "_cents")
    around = pairs.join(other, "other").groupBy("drug_category", "lsoa21cd").agg(
        F.count(F.lit(1)).alias("neighbours"), (F.sum("_cents") / F.count(F.lit(1)) / 100).alias("neighbour_mean")
    )
    k, n = F.col("neighbours"), F.col("n")
    spread = F.col("s") * F.sqrt(F.try_divide(k * (n - k), n - 1))
    z = F.when((k < n) & ~F.col("flat"), F.try_divide((F.col("neighbour_mean") - F.col("m")) * k, spread))
    scored = values.join(around, ["drug_category", "lsoa21cd"]).join(every, "drug_category").withColumn("z_score", z)
    hot = F.coalesce(F.col("z_score") > threshold, F.lit(False)).alias("hot_spot")
    return scored.select("drug_category", "lsoa21cd", "value", "neighbours", "neighbour_mean", "z_score", hot)
