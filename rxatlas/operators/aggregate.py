"""Group-by operators.  Each is a plain aggregate that Spark runs as a
map-side partial aggregate, one shuffle on the grouping keys, and a final
merge, so a hot key (one practice holding a large share of rows) is combined
on the map side before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.functions.rounding import round_half_away, rounded_mean
from rxatlas.operators.prepare import cohort
from rxatlas.schemas import ATLAS_KEY

REGISTER_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("name", "practice_name"),
    ("address_1", "address_1"),
    ("address_2", "address_2"),
    ("address_3", "address_3"),
    ("address_4", "address_4"),
    ("postcode", "postcode"),
    ("icb_name", "icb_name"),
    ("icb_code", "icb_code"),
    ("pco_name", "pco_name"),
)


def entity_dimension(raw: DataFrame, key: str = "practice_code") -> DataFrame:
    """Practice register: one row per non-NULL practice code.

    Each attribute is its own maximum (binary UTF-8 order), so the values may
    come from different rows; ``prescribing_rows`` counts every row.

    String maxima cannot use Spark's hash aggregate buffers, so the rows are
    first hash-aggregated with the attributes as grouping keys (a practice has
    few attribute variants); the sort-based maxima then run on that small set.
    """
    attrs = [src for _, src in REGISTER_ATTRIBUTES]
    variants = (
        raw.where(F.col(key).isNotNull())
        .groupBy(key, *dict.fromkeys(attrs))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return variants.groupBy(F.col(key).alias("organisation_code")).agg(
        *[F.max(src).alias(out) for out, src in REGISTER_ATTRIBUTES],
        F.sum("_rows").cast("bigint").alias("prescribing_rows"),
    )


ROLLUP_LABELS = ("practice_name", "postcode", "icb_name", "icb_code")
# Parts that the rollup's rows are dealt into.  Up to this number a shuffle
# writes its parts directly, beyond it each task first holds its rows in memory.
ROLLUP_PARTS = 200


def monthly_rollup(fact: DataFrame) -> DataFrame:
    """Practice x month x category rollup of the fact.

    Labels are independent maxima, money and items are sums (NULL when all
    inputs are NULL) and ``unique_substances`` is an exact distinct count.
    NULL keys form their own groups.

    Rows are dealt by the rollup's key once, which serves every level below.  The
    first one is a hash aggregate keyed by group, substance and label values; the
    string maxima and the distinct count then run on the reduced rows.  Few rows of
    one extract share all those values, so combining them before the shuffle would
    hold most of a file's rows in memory and save little.

    A task holds its part's rows in memory, so they are dealt into many parts even in
    a session with few shuffle partitions; adaptive execution joins small ones.
    """
    substance = "bnf_chemical_substance_code"
    needed = fact.select(*ATLAS_KEY, substance, *ROLLUP_LABELS, "items", "nic", "actual_cost")
    dealt = needed.hint("rebalance", ROLLUP_PARTS, *ATLAS_KEY)
    partial = dealt.groupBy(*ATLAS_KEY, substance, *ROLLUP_LABELS).agg(
        F.sum("items").alias("items"),
        F.sum("nic").alias("nic"),
        F.sum("actual_cost").alias("actual_cost"),
    )
    return partial.groupBy(*ATLAS_KEY).agg(
        *[F.max(c).alias(c) for c in ROLLUP_LABELS],
        F.sum("items").cast("bigint").alias("items"),
        F.sum("nic").alias("nic"),
        F.sum("actual_cost").alias("actual_cost"),
        F.count_distinct(substance).alias("unique_substances"),
    )


def monthly_rollup_approx(fact: DataFrame, bits: int = 12) -> DataFrame:
    """Rollup whose distinct-substance count is a HyperLogLog estimate.

    Exact items sums; the sketch lists few values as they are and grows to
    2^``bits`` registers at most, so small groups shuffle little and count
    almost exactly.
    """
    sketch = F.hll_sketch_agg("bnf_chemical_substance_code", bits)
    return fact.groupBy(*ATLAS_KEY).agg(
        F.sum("items").cast("bigint").alias("items"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("unique_substances_approx"),
    )


def estimate_population(
    items_by_row: DataFrame,
    periods: int | None = 3,
    uptake: float = 0.7,
    key: str = "practice_code",
) -> DataFrame:
    """Estimated list size per practice: round(total items / periods / uptake).

    ``periods=None`` divides by the number of distinct (year, month) pairs
    of the input instead of a fixed count.
    """
    if periods is None:
        grouped = items_by_row.groupBy(key).agg(
            F.sum("items").cast("bigint").alias("total_items"),
            F.count_distinct("year", "month").alias("_periods"),
        )
        divisor = F.col("_periods").cast("double")
    else:
        grouped = items_by_row.groupBy(key).agg(F.sum("items").cast("bigint").alias("total_items"))
        divisor = F.lit(float(periods))
    est = round_half_away(F.try_divide(F.col("total_items") / divisor, F.lit(float(uptake))), 0)
    return grouped.select(key, "total_items", est.alias("est_list_size"))


def monthly_means(readings: DataFrame, value_col: str = "value") -> DataFrame:
    """Station x pollutant x month mean of daily readings, to 2 places.

    Months whose readings are all NULL are dropped; measured rows are flagged
    ``is_synthetic = false``.
    """
    return (
        readings.where(F.col(value_col).isNotNull())
        .groupBy("station", "pollutant", "year", "month")
        .agg(round_half_away(F.avg(value_col), 2).alias("mean_concentration"))
        .withColumn("is_synthetic", F.lit(False))
    )


def exposure_by_month(air: DataFrame, pollutants: Mapping[str, str] | None = None) -> DataFrame:
    """Per month: the unweighted mean of station means per pollutant and
    whether any of them was synthetic, as one conditional aggregate."""
    pollutants = pollutants or {"NO2": "no2", "PM25": "pm25"}
    aggs = []
    for code, short in pollutants.items():
        is_it = F.col("pollutant") == F.lit(code)
        aggs.append(F.avg(F.when(is_it, F.col("mean_concentration"))).alias(f"mean_{short}"))
        aggs.append(F.max(F.when(is_it, F.col("is_synthetic"))).alias(f"{short}_synthetic"))
    return air.groupBy("year", "month").agg(*aggs)


def median_context(imd_summary: DataFrame) -> DataFrame:
    """Interpolated median band and median rank (NULLs ignored)."""
    return imd_summary.agg(
        F.median("imd_quintile").cast("double").alias("median_imd_quintile"),
        F.median("imd19").cast("double").alias("median_imd19"),
    )


def approx_median_context(imd_summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Medians from Greenwald-Khanna sketches: bounded memory at any size.

    With ``accuracy = 10000`` the rank error is at most n / 10000.
    """
    return imd_summary.agg(
        F.percentile_approx("imd19", 0.5, accuracy).cast("double").alias("median_imd19"),
        F.percentile_approx("imd_quintile", 0.5, accuracy).cast("double").alias("median_imd_quintile"),
    )


def match_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Total, matched (non-NULL) and unmatched rows per enrichment column.

    One pass over ``df``; the wide row is unpivoted to one row per column.
    """
    wide = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.col(c)).alias(f"m_{i}") for i, c in enumerate(columns)],
    )
    stack = ", ".join(f"'{c}', m_{i}" for i, c in enumerate(columns))
    long = wide.selectExpr("total_rows", f"stack({len(columns)}, {stack}) as (column_name, matched_rows)")
    return long.select(
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("matched_rows").cast("bigint").alias("matched_rows"),
        (F.col("total_rows") - F.col("matched_rows")).cast("bigint").alias("unmatched_rows"),
    )


def band_distribution(practice_bands: DataFrame) -> DataFrame:
    """Practices per band, defaulted practices included."""
    return practice_bands.groupBy("imd_quintile").agg(F.count(F.lit(1)).alias("practices"))


def band_profile(atlas: DataFrame, category: str = "antidepressants") -> DataFrame:
    """Per band: distinct practices and mean, min, max rate to 1 place.

    Includes practices defaulted to the middle band.
    """
    rows = cohort(atlas, category, real_only=False)
    rate = F.col("items_per_1000")
    return rows.groupBy("imd_quintile").agg(
        F.count_distinct("practice_code").alias("practices"),
        rounded_mean(rate, 1).alias("avg_rate"),
        round_half_away(F.min(rate), 1).alias("min_rate"),
        round_half_away(F.max(rate), 1).alias("max_rate"),
    )


def band_category_means(atlas: DataFrame) -> DataFrame:
    """Mean rate per band and category, 2 places, over rows with a real rank."""
    return (
        cohort(atlas, None)
        .groupBy("imd_quintile", "drug_category")
        .agg(rounded_mean(F.col("items_per_1000"), 2).alias("avg_rate"))
    )


def entity_means(cohort_rows: DataFrame) -> DataFrame:
    """One row per practice: mean rate, with its rank and band.

    Rank and band are constant within a practice; ``min`` picks them
    deterministically.  Practices without any rate are dropped.
    """
    return (
        cohort_rows.groupBy("practice_code")
        .agg(
            F.avg("items_per_1000").alias("rate"),
            F.min("imd19").alias("imd19"),
            F.min("imd_quintile").alias("imd_quintile"),
        )
        .where(F.col("rate").isNotNull())
    )


def coverage_counts(atlas: DataFrame) -> DataFrame:
    """Rows, practices, areas and months of the atlas, also for real-rank rows."""
    real = F.col("imd19").isNotNull()
    return atlas.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("practice_code").alias("practices"),
        F.count_distinct("lsoa21cd").alias("areas"),
        F.count_distinct("month").alias("month_numbers"),
        F.count_distinct("year", "month").alias("year_months"),
        F.count(F.when(real, 1)).alias("real_rows"),
        F.count_distinct(F.when(real, F.col("practice_code"))).alias("real_practices"),
    )


def table_inventory(tables: Sequence[tuple[str, DataFrame]], flag: str = "is_synthetic") -> DataFrame:
    """Row and column counts per table, and flagged rows where the flag exists."""
    parts = []
    for name, df in tables:
        flagged = F.count(F.when(F.col(flag), 1)) if flag in df.columns else F.lit(None)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), flagged.cast("bigint").alias("synthetic_rows")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).alias("column_count"),
                "synthetic_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def area_metric(atlas: DataFrame, category: str = "antidepressants", metric: str = "items_per_1000") -> DataFrame:
    """Mean of ``metric`` per 2021 area for one category, to 2 places.

    Defaulted practices count; areas whose values are all NULL drop out.  Rates
    have two decimals, whose mean is exact; other measures are averaged as they are.
    """
    value = F.col(metric)
    mean = rounded_mean(value, 2) if metric == "items_per_1000" else round_half_away(F.avg(value), 2)
    return (
        cohort(atlas, category, real_only=False)
        .where(F.col("lsoa21cd").isNotNull())
        .groupBy("lsoa21cd")
        .agg(mean.alias("value"))
        .where(F.col("value").isNotNull())
    )


def band_gradient(band_means: DataFrame, category: str = "antidepressants") -> DataFrame:
    """Mean ``avg_rate`` per band for one category, in band order."""
    return (
        band_means.where(F.col("drug_category") == F.lit(category))
        .groupBy("imd_quintile")
        .agg(F.avg("avg_rate").alias("avg_rate"))
        .orderBy("imd_quintile")
    )


def entity_trend(atlas: DataFrame, practice_code: str) -> DataFrame:
    """One practice's mean rate per year, month and category, in time order."""
    return (
        atlas.where(F.col("practice_code") == F.lit(practice_code))
        .groupBy("year", "month", "drug_category")
        .agg(F.avg("items_per_1000").alias("avg_rate"))
        .orderBy("year", "month", "drug_category")
    )


def monthly_band_trend(cohort_rows: DataFrame) -> DataFrame:
    """Per year, month and band: practices and mean rate to 2 places."""
    return cohort_rows.groupBy("year", "month", "imd_quintile").agg(
        F.count_distinct("practice_code").alias("practices"),
        rounded_mean(F.col("items_per_1000"), 2).alias("avg_rate"),
    )


def district_profile(atlas: DataFrame, districts: DataFrame, category: str = "antidepressants") -> DataFrame:
    """Per 2021 district of the practices' areas: practices, ranked practices and mean rate.

    Practices are placed in a district through their area (district lookup);
    unlocated practices and areas missing from the lookup drop out.
    """
    lookup = districts.select("lsoa21cd", "ltla22cd", "ltla22nm")
    rows = cohort(atlas, category, real_only=False).join(lookup, "lsoa21cd", "inner")
    return rows.groupBy("ltla22cd", "ltla22nm").agg(
        F.count_distinct("practice_code").alias("practices"),
        F.count_distinct(F.when(F.col("imd19").isNotNull(), F.col("practice_code"))).alias("ranked_practices"),
        rounded_mean(F.col("items_per_1000"), 2).alias("avg_rate"),
    )


def band_cost_profile(atlas: DataFrame) -> DataFrame:
    """Per band and category over real-rank rows: items, actual cost and cost per item."""
    grouped = cohort(atlas, None).groupBy("imd_quintile", "drug_category").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("actual_cost").alias("actual_cost"),
    )
    return grouped.withColumn(
        "cost_per_item", round_half_away(F.try_divide(F.col("actual_cost"), F.col("items").cast("double")), 2)
    )
