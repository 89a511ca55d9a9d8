"""The atlas's main findings for every commissioning region at once."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.operators import stats
from rxatlas.operators.banding import grouped_quantile_bands
from rxatlas.session import materialize

KEY = ["icb_code", "drug_category"]


def region_bands(practices: DataFrame, q: int = 5) -> DataFrame:
    """``practices`` (``organisation_code, icb_code, imd19``) with the bands of their own region."""
    return grouped_quantile_bands(practices.select("organisation_code", "icb_code", "imd19"), "icb_code", "imd19", q)


def regions_without_bands(banded: DataFrame) -> DataFrame:
    """Regions whose practices could not be banded, with the reason: ``icb_code, practices, reason``."""
    regions = banded.groupBy("icb_code").agg(
        F.count(F.lit(1)).alias("practices"), F.count("imd19").alias("_ranked"), F.count("imd_quintile").alias("_banded")
    )
    reason = F.when(F.col("_ranked") == 0, "no practice has a rank").otherwise("edges between bands are equal")
    return regions.where("_banded = 0").select("icb_code", "practices", reason.alias("reason"))


def count_outliers(points: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Practices per region and category whose mean rate is over ``threshold`` sample deviations above the mean."""
    moments = points.groupBy(*[F.col(k).alias(f"_{k}") for k in KEY]).agg(F.avg("rate").alias("_mean"), F.stddev_samp("rate").alias("_sd"))
    scored = points.join(moments, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY])
    high = (F.col("_sd") > 0) & (F.col("rate") > F.col("_mean") + F.lit(threshold) * F.col("_sd"))
    return scored.groupBy(*KEY).agg(F.count_if(high).alias("outliers"))


def compare_regions(rates: DataFrame, banded: DataFrame, q: int = 5, threshold: float = 2.0) -> DataFrame:
    """Band disparity, rank correlation and outliers per region and drug category.

    ``rates`` are practice-months with ``items_per_1000``; ``banded`` comes from
    :func:`region_bands`.  A region is its code as it stands, and practices without
    one form a region too.  Only practices with a rank count in the figures, but
    every category that a region's practices prescribe has a row.  Means and ratio
    are NULL where the region has no bands.
    """
    own = banded.withColumnRenamed("organisation_code", "practice_code")
    rows = materialize(rates.select("practice_code", "drug_category", "items_per_1000").join(own, "practice_code"))
    # Rates have two decimals: sums of whole hundredths make equal means equal in any row order.
    points = rows.where("imd19 is not null").groupBy(*KEY, "practice_code").agg(
        F.min("imd19").alias("imd19"), (F.avg(F.rint(F.col("items_per_1000") * 100)) / 100).alias("rate")
    )
    points = materialize(points)
    parts = [
        stats.band_ratios(rows, KEY, 1, q),
        stats.spearman_test(points, "imd19", "rate", KEY).select(*KEY, "n", "r", "p_value"),
        count_outliers(points, threshold),
    ]
    # Grouping the stacked parts matches regions without a code too, which a join by name would not.
    stacked = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    figures = [F.max(c).alias(c) for c in ("low_mean", "high_mean", "ratio")]
    figures += [F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.max("r").alias("r"), F.max("p_value").alias("p_value")]
    return stacked.groupBy(*KEY).agg(*figures, F.coalesce(F.max("outliers"), F.lit(0)).alias("outliers"))
