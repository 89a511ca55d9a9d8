"""Values that hold from a date on, and changes between two releases of the ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.functions.rounding import round_half_away
from rxatlas.operators.banding import quantile_bands


def _months(year: str = "year", month: str = "month") -> Column:
    return F.col(year).cast("long") * 12 + F.col(month)


def latest_listing(rows: DataFrame, listings: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with the latest listed ``value`` of their ``key`` up to their own month.

    Both frames have ``key``, ``year`` and ``month``.  Adds ``value`` and
    ``months_old`` (0 for the row's own month), both null where nothing was
    listed yet or the key is null; later listings are never used.  Rows and
    listings are sorted together by month in one shuffle on the key, without a
    join that would pair each row with every earlier listing.
    """
    listed = F.struct(_months().alias("at"), F.col(value).alias("value"))
    given = rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), _months().alias("_at"))
    known = listings.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), _months().alias("_at"), listed.alias("_listed"))
    # A null row sorts first, so a month's listing precedes the rows of that month.
    until = Window.partitionBy("_key").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = known.unionByName(given, allowMissingColumns=True).withColumn("_last", F.last("_listed", ignorenulls=True).over(until))
    return both.where(F.col("_row").isNotNull()).select(
        "_row.*", F.col("_last.value").alias(value), (F.col("_at") - F.col("_last.at")).alias("months_old")
    )


def registered_rates(atlas: DataFrame, list_sizes: DataFrame, per: float = 1000.0) -> DataFrame:
    """The atlas with registered patients as the denominator of its rates.

    ``list_size`` takes the place of the estimated size: the patients of the row's
    month, else of the latest earlier listed month, else the estimate;
    ``size_source`` says which (``month``, ``earlier`` or ``estimate``).  A listed 0
    counts and gives no rate.
    """
    sized = latest_listing(atlas, list_sizes.select("practice_code", "year", "month", "patients"), "practice_code", "patients")
    source = F.when(F.col("months_old") == 0, "month").when(F.col("months_old") > 0, "earlier").otherwise("estimate")
    size = F.when(source == "estimate", F.col("est_list_size")).otherwise(F.col("patients").cast("double"))
    rate = round_half_away(F.try_divide(F.col("items").cast("double"), F.col("list_size")) * F.lit(per), 2)
    sized = sized.withColumns({"list_size": size, "size_source": source}).withColumn("items_per_1000", rate)
    columns = [c for old in atlas.columns for c in (("list_size", "size_source") if old == "est_list_size" else (old,))]
    return sized.select(*columns)


def both_releases(first: DataFrame, second: DataFrame, q: int = 5) -> DataFrame:
    """Practices with their rank and band in two releases of the area ranks.

    ``first`` is the practice band table; ``second`` has ``lsoa21cd`` and ``imd25``.
    Bands of each release come from all practices that it ranks; unranked ones
    have neither rank nor band.  Equal edges between bands fail the job.
    """
    later = first.join(second.select("lsoa21cd", "imd25"), "lsoa21cd", "left")
    banded = quantile_bands(later, "imd25", q, default=0, out="second_band")
    return banded.select(
        "organisation_code",
        "imd19",
        F.when(F.col("imd19").isNotNull(), F.col("imd_quintile")).alias("first_band"),
        "imd25",
        F.when(F.col("imd25").isNotNull(), F.col("second_band")).alias("second_band"),
    )


def band_changes(releases: DataFrame) -> DataFrame:
    """Practices per pair of bands, and their share of the practices of that first band."""
    counts = releases.where("first_band is not null and second_band is not null").groupBy("first_band", "second_band")
    counts = counts.agg(F.count(F.lit(1)).alias("practices"))
    total = F.sum("practices").over(Window.partitionBy("first_band"))
    return counts.withColumn("share", F.col("practices") / total)
