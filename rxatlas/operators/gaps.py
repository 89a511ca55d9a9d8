"""What the linkage loses, and what makes up the gap between deprivation bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.operators import linkage
from rxatlas.session import materialize

WITHOUT_AREA = "postcode_without_area"
WITHOUT_RANK = "area_without_rank"
WITHOUT_BOUNDARY = "area_without_boundary"
WITHOUT_NEW_CODE = "area_without_2021_code"


def linkage_gaps(raw: DataFrame, postcodes: DataFrame, imd_lsoa: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every postcode and area that drops out of the linkage, with what it costs.

    One row per ``gap`` and ``missing_key``: postcodes that lead to no area (null
    for practices without a postcode), areas without a rank or a boundary, and
    2011 areas without a 2021 code, which cost no practice by themselves.
    ``practices`` and ``items`` are those of the key; an area may be in two gaps.
    """
    by_postcode = raw.where("practice_code is not null").groupBy("practice_code", "postcode").agg(F.sum("items").alias("items"))
    practices = by_postcode.groupBy(F.col("practice_code").alias("organisation_code"))
    practices = materialize(practices.agg(F.max("postcode").alias("postcode"), F.sum("items").alias("items")))
    located = linkage.locate_entities(practices, postcodes, imd_lsoa).join(practices.select("organisation_code", "items"), "organisation_code")
    drawn = boundaries.select(F.col("lsoa21cd").alias("_drawn")).distinct()
    located = located.join(drawn, F.col("lsoa21cd") == F.col("_drawn"), "left")
    area = F.col("lsoa21cd")

    def lost(condition: Column, gap: str, key: Column) -> Column:
        return F.when(condition, F.struct(F.lit(gap).alias("gap"), key.alias("missing_key")))

    losses = F.array(
        lost(area.isNull(), WITHOUT_AREA, F.col("postcode_key")),
        lost(area.isNotNull() & F.col("imd19").isNull(), WITHOUT_RANK, area),
        lost(area.isNotNull() & F.col("_drawn").isNull(), WITHOUT_BOUNDARY, area),
    )
    costs = located.select("items", F.explode(F.array_compact(losses)).alias("loss")).groupBy("loss.gap", "loss.missing_key")
    costs = costs.agg(F.count(F.lit(1)).alias("practices"), F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"))
    uncoded = imd_lsoa.where("lsoa21cd is null").select("lsoa11cd").distinct()
    nothing = F.lit(0).cast("bigint")
    return costs.union(uncoded.select(F.lit(WITHOUT_NEW_CODE), "lsoa11cd", nothing, nothing))


def disparity_drivers(fact: DataFrame, bands: DataFrame, sizes: DataFrame, low: int = 1, high: int = 5, per: float = 1000.0) -> DataFrame:
    """The gap between two bands' prescribing rates, split by drug substance.

    ``fact`` has the rows of all practices, ``bands`` the practice band table and
    ``sizes`` the estimated list size of each practice.  Rates are items per 1,000
    patient-months: a practice counts its list once for each month with any row.
    So the gaps of a category's substances add up to the category's gap.
    """
    ranked = bands.where(F.col("imd19").isNotNull() & F.col("imd_quintile").isin(low, high))
    ranked = ranked.select(F.col("organisation_code").alias("practice_code"), F.col("imd_quintile").alias("band"))
    grain = ["practice_code", "year", "month", "drug_category", "bnf_chemical_substance_code"]
    # One pass over the facts serves both the patient-months and the items.
    rows = materialize(fact.join(ranked, "practice_code").groupBy("band", *grain).agg(F.sum("items").alias("items")))
    months = rows.select("band", "practice_code", "year", "month").distinct().join(sizes, "practice_code")

    def of(band: int, column: str) -> Column:
        return F.sum(F.when(F.col("band") == band, F.col(column)))

    people = months.agg(F.struct(of(low, "est_list_size").alias("low"), of(high, "est_list_size").alias("high"))).scalar()
    items = rows.groupBy("drug_category", "bnf_chemical_substance_code").agg(
        F.coalesce(of(low, "items"), F.lit(0)).cast("bigint").alias(f"items_band{low}"),
        F.coalesce(of(high, "items"), F.lit(0)).cast("bigint").alias(f"items_band{high}"),
    )
    for band, side in ((low, "low"), (high, "high")):
        rate = F.try_divide(F.col(f"items_band{band}").cast("double"), people.getField(side)) * F.lit(per)
        items = items.withColumn(f"rate_band{band}", rate)
    return items.withColumn("gap", F.col(f"rate_band{low}") - F.col(f"rate_band{high}"))
