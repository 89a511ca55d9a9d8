"""Banding, ordering and outlier operators.

Exact quantiles and ranks come from the distinct values with their counts, put in
order across partitions, so no task holds all values or all copies of one.  The
approximate variants use bounded-memory sketches instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.session import materialize


def global_positions(
    df: DataFrame, order: list[Column], out: str = "_pos", partitions: int | None = None, weight: str | None = None
) -> DataFrame:
    """Add 1-based positions in a total order without funnelling rows through one task.

    Rows are range-partitioned on the order and checkpointed (so both uses
    below see the same partitioning); each partition numbers its own rows and
    adds the count of all earlier partitions, taken from a table with one row
    per partition.  With ``weight``, a column of counts, each row stands for as many
    equal rows and gets the position of the last of them.
    """
    # Without a number, adaptive execution joins small neighbouring partitions, which keeps their order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = materialize(ranged.withColumn("_pid", F.spark_partition_id()))
    counted = F.col(weight) if weight else F.lit(1)
    sizes = ranged.groupBy("_pid").agg(F.sum(counted).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    own = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(counted).over(own))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def equal_count_band(position: Column, total: Column, n: int) -> Column:
    """Band of a 1-based position among ``total`` rows split into ``n`` equal-count
    bands, the first ``total mod n`` bands one row larger (as SQL ``ntile``)."""
    size = F.floor(total / F.lit(n))
    extra = total - size * F.lit(n)
    big = extra * (size + F.lit(1))
    first = F.floor((position - F.lit(1)) / (size + F.lit(1))) + F.lit(1)
    rest = extra + F.floor((position - big - F.lit(1)) / size) + F.lit(1)
    return F.when(position <= big, first).otherwise(rest).cast("int")


def ntile_bands(
    df: DataFrame,
    column: str = "imd19",
    n: int = 5,
    out: str = "imd_quintile",
    descending: bool = True,
    tie_breakers: tuple[str, ...] = ("lsoa11cd", "lsoa21cd"),
) -> DataFrame:
    """Equal-count bands over a global order (NULL last), the first n mod bands one larger.

    Tied values may straddle bands; the tie breakers only make reruns
    repeatable.  Positions come from :func:`global_positions`, so no step
    holds every row in one task.
    """
    key = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    order = [key] + [F.col(c).asc_nulls_last() for c in tie_breakers if c in df.columns]
    positioned = global_positions(df, order)
    total = df.agg(F.count(F.lit(1))).scalar()
    return positioned.withColumn(out, equal_count_band(F.col("_pos"), total, n)).drop("_pos")


def _quantile_band(below: Column, last: Column, q: int) -> Column:
    """Band of a value with ``below`` smaller ones among ``last + 1`` values.

    A value v lies above the interpolated edge k exactly when more than
    floor(k * last / q) values are below v, so the band is computed from
    integer counts and never from rounded interpolations.
    """
    band: Column = F.lit(1)
    for k in range(1, q):
        band = band + F.when(below > F.floor(F.lit(k) * last / q), 1).otherwise(0)
    return band.cast("int")


def _spans_edges(below: Column, upto: Column, last: Column, q: int) -> Column:
    """Whether the copies of one value, at places ``below`` to ``upto - 1``, make two edges equal.

    Edges k and k + 1 are equal exactly when the copies reach from the last place
    at or before the one to the first place at or after the other.
    """
    spans = F.lit(False)
    for k in range(1, q - 1):
        spans = spans | ((below <= F.floor(F.lit(k) * last / q)) & (F.ceil(F.lit(k + 1) * last / q) < upto))
    return spans


def _band_table(values: DataFrame, column: str, q: int, check_edges: bool) -> DataFrame:
    """One row per distinct value with its exact quantile band."""
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_cnt"))
    total = values.agg(F.count(F.lit(1))).scalar()
    ranked = global_positions(counts, [F.col(column)], "_upto", weight="_cnt")
    ranked = ranked.withColumn("_below", F.col("_upto") - F.col("_cnt")).withColumn("_last", total - 1)
    band = _quantile_band(F.col("_below"), F.col("_last"), q)
    if check_edges:
        spans = _spans_edges(F.col("_below"), F.col("_upto"), F.col("_last"), q)
        duplicate = ranked.select(spans.alias("_spans")).agg(F.max("_spans")).scalar()
        band = F.when(
            F.coalesce(duplicate, F.lit(False)),
            F.raise_error(F.lit(f"quantile bands: bin edges of {column} are not unique")),
        ).otherwise(band)
    return ranked.select(column, band.alias("_band"))


def quantile_bands(
    df: DataFrame,
    column: str = "imd19",
    q: int = 5,
    default: int = 3,
    out: str = "imd_quintile",
    check_edges: bool = True,
) -> DataFrame:
    """Bands by value with interpolated edges, right-closed; 1 = lowest values.

    Equal values share a band, rows with a NULL value get ``default`` and
    equal edges between bands fail the job.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    table = _band_table(values, column, q, check_edges)
    joined = df.join(table, column, "left")
    return joined.withColumn(out, F.coalesce(F.col("_band"), F.lit(default)).cast("int")).drop("_band")


def grouped_quantile_bands(df: DataFrame, by: str, column: str = "imd19", q: int = 5, out: str = "imd_quintile") -> DataFrame:
    """Quantile bands within each group of ``by``; NULL is a group of its own.

    Rows without a value have no band, nor have groups with equal edges between
    bands.  All groups are put in order together, so none is held by one task.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(by).alias("_group"), F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = materialize(global_positions(counts, [F.col("_group"), F.col("_value")], "_upto", weight="_cnt"))
    groups = ranked.groupBy(F.col("_group").alias("_own")).agg(
        F.min(F.col("_upto") - F.col("_cnt")).alias("_before"), (F.sum("_cnt") - 1).alias("_last")
    )
    upto = F.col("_upto") - F.col("_before")
    placed = ranked.join(groups, F.col("_group").eqNullSafe(F.col("_own"))).select(
        "_group", "_value", "_last", upto.alias("_upto"), (upto - F.col("_cnt")).alias("_below")
    )
    spans = _spans_edges(F.col("_below"), F.col("_upto"), F.col("_last"), q)
    equal = placed.where(spans).select(F.col("_group").alias("_own")).distinct()
    usable = placed.join(equal, F.col("_group").eqNullSafe(F.col("_own")), "left_anti")
    bands = usable.select("_group", "_value", _quantile_band(F.col("_below"), F.col("_last"), q).alias(out))
    return df.join(bands, F.col(by).eqNullSafe(F.col("_group")) & (F.col(column) == F.col("_value")), "left").drop("_group", "_value")


def approx_quantile_bands(
    df: DataFrame,
    column: str = "imd19",
    q: int = 5,
    default: int = 3,
    out: str = "imd_quintile",
    accuracy: int = 10000,
) -> DataFrame:
    """Bands from sketched edges: band = 1 + edges strictly below the value.

    ``percentile_approx`` keeps a bounded summary, so this scales to any
    number of rows; equal edges are allowed.
    """
    probs = F.array(*[F.lit(k / q) for k in range(1, q)])
    edges = df.agg(F.percentile_approx(column, probs, accuracy)).scalar()
    v = F.col(column)
    band: Column = F.lit(1)
    for k in range(1, q):
        band = band + F.when(F.element_at(edges, k) < v, 1).otherwise(0)
    return df.withColumn(out, F.when(v.isNull(), F.lit(default)).otherwise(band).cast("int"))


def equal_width_bins(df: DataFrame, column: str = "value", bins: int = 6, out: str = "map_class") -> DataFrame:
    """Classes of equal width from the minimum to the maximum; the maximum is in the top class."""
    lo_hi = df.agg(F.struct(F.min(column).alias("lo"), F.max(column).alias("hi"))).scalar()
    lo, hi = lo_hi.getField("lo"), lo_hi.getField("hi")
    v = F.col(column)
    width = (hi - lo) / F.lit(float(bins))
    raw = F.lit(1) + F.floor(F.try_divide(v - lo, width))
    cls = F.when(v.isNull(), F.lit(None)).when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    return df.withColumn(out, cls.cast("int"))


def _group_means(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(
            F.avg("items_per_1000").alias("rate"),
            F.min("imd19").alias("imd19"),
            F.min("imd_quintile").alias("imd_quintile"),
        )
        .where(F.col("rate").isNotNull())
    )


def _zscores(means: DataFrame) -> DataFrame:
    moments = means.agg(F.struct(F.avg("rate").alias("mu"), F.stddev_samp("rate").alias("sd"))).scalar()
    z = F.try_divide(F.col("rate") - moments.getField("mu"), moments.getField("sd"))
    return means.withColumn("z_score", z)


def zscore_outliers(cohort_rows: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Practice groups (code and name) whose mean rate has z above ``threshold``.

    z uses the sample deviation of the group means; upper tail only, highest
    first.  A zero or undefined deviation yields no outliers.
    """
    scored = _zscores(_group_means(cohort_rows, ["practice_code", "practice_name"]))
    return (
        scored.where(F.col("z_score") > F.lit(threshold))
        .select(
            "practice_code",
            "practice_name",
            F.col("rate").alias("antidep_rate_per_1000"),
            "z_score",
            "imd19",
            "imd_quintile",
        )
        .orderBy(F.col("z_score").desc())
    )


def exclude_outliers(cohort_rows: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Drop every row of practices (by code) whose mean rate has z above ``threshold``."""
    means = cohort_rows.groupBy("practice_code").agg(F.avg("items_per_1000").alias("rate"))
    scored = _zscores(means)
    outliers = scored.where(F.col("z_score") > F.lit(threshold)).select("practice_code")
    return cohort_rows.join(outliers, "practice_code", "left_anti").select(*cohort_rows.columns)


def most_deprived_area(imd_summary: DataFrame) -> DataFrame:
    """The area row with the lowest non-NULL rank (a top-1, not a sort)."""
    return (
        imd_summary.where(F.col("imd19").isNotNull())
        .orderBy(F.col("imd19").asc(), F.col("lsoa21cd").asc_nulls_last())
        .limit(1)
        .select("lsoa21cd", "imd19")
    )


def entity_directory(register: DataFrame) -> DataFrame:
    """Distinct non-NULL practice names, each with the smallest code bearing it."""
    return (
        register.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("organisation_code").alias("organisation_code"))
        .orderBy("name")
    )
