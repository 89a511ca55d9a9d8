"""Effects within practices over time, set apart from what is common to a practice or a month."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.session import materialize

LEAST_SHARE = 1e-9  # of the exposure's variance must be left once practices and months are set aside
GROUP = ["drug_category", "lag_months"]


def _month(year: str = "year", month: str = "month") -> Column:
    return F.col(year).cast("int") * 12 + F.col(month).cast("int")


def lagged_points(rates: DataFrame, exposure: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Each practice's months per category and lag: ``points`` of month ``t``, exposure ``x`` and rate ``y``."""
    earlier = exposure.where("mean_concentration is not null").select(
        F.col("organisation_code").alias("practice_code"),
        F.col("mean_concentration").alias("x"),
        F.explode(F.array(*map(F.lit, lags))).alias("lag_months"),
        _month().alias("t"),
    )
    earlier = earlier.withColumn("t", F.col("t") + F.col("lag_months"))
    own = rates.where("items_per_1000 is not null").select("practice_code", "drug_category", _month().alias("t"), F.col("items_per_1000").alias("y"))
    point = F.struct("t", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    return own.join(earlier, ["practice_code", "t"]).groupBy(*GROUP, "practice_code").agg(F.collect_list(point).alias("points"))


def _practices(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str | None, int], np.ndarray, np.ndarray, np.ndarray]]:
    """Group, months, exposures and rates of every practice."""
    lists = batch["points"]
    t, x, y = (np.asarray(lists.flatten().field(i)) for i in range(3))
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    for category, lag, n, end in zip(batch["drug_category"].to_pylist(), batch["lag_months"].to_pylist(), np.diff(ends, prepend=0), ends):
        yield (category, lag), t[end - n : end], x[end - n : end], y[end - n : end]


def _month_sums(first: int, months: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums from which the constants of all months follow, once each practice's own means are taken off."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = defaultdict(lambda: np.zeros((months + 2, months)))
        for batch in batches:
            for group, t, x, y in _practices(batch):
                own, t = sums[group], t - first
                own[t, t] += 1
                own[np.ix_(t, t)] -= 1 / len(t)
                own[months, t] += x - x.mean()
                own[months + 1, t] += y - y.mean()
        for (category, lag), own in sums.items():
            yield pa.record_batch([pa.array([category], pa.string()), pa.array([lag], pa.int32()), pa.array([own.ravel()])], names=[*GROUP, "sums"])

    return summed


def _residual_sums(first: int, constants: dict) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per practice: products of what its own and the months' constants leave of exposure and rate."""

    def left(values: np.ndarray, month: np.ndarray) -> np.ndarray:
        rest = values - month
        return rest - rest.mean()

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for group, t, x, y in _practices(batch):
                of_x, of_y = constants[group]
                rx, ry = left(x, of_x[t - first]), left(y, of_y[t - first])
                sums.append((rx @ ry, rx @ rx))
            xy, xx = np.array(sums).reshape(-1, 2).T
            yield pa.record_batch([batch["drug_category"], batch["lag_months"], pa.array(xy), pa.array(xx)], names=[*GROUP, "xy", "xx"])

    return summed


def lagged_effects(rates: DataFrame, exposure: DataFrame, lags: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
    """How prescribing moves with the air of the same and of earlier months.

    Least squares of the rate on the exposure some months before, with a constant
    for each practice and each month, per drug category and lag.  ``rates`` has one
    row per practice, month and category, ``exposure`` one mean per practice and
    month.  ``std_error`` treats the months of a practice as related.  Both are null
    without points and where the constants alone explain the exposure.

    The constants of the months follow from sums over practices; the driver holds
    a square table with a row for each month per category and lag, whatever the
    number of practices.
    """
    points = materialize(lagged_points(rates, exposure, lags))
    each = points.select(*GROUP, F.explode("points").alias("p")).select(*GROUP, "p.*")
    first, last = each.agg(F.min("t"), F.max("t")).first()
    first, months = first or 0, (last or 0) - (first or 0) + 1
    partial = points.mapInArrow(_month_sums(first, months), "drug_category string, lag_months int, sums array<double>")
    cells = partial.select(*GROUP, F.posexplode("sums").alias("at", "value")).groupBy(*GROUP, "at").agg(F.sum("value").alias("value"))
    constants = {}
    for r in cells.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("sums")).collect():
        sums = np.array(r["sums"]).reshape(months + 2, months)
        constants[r["drug_category"], r["lag_months"]] = np.linalg.lstsq(sums[:months], sums[months:].T, rcond=1e-10)[0].T
    left = points.mapInArrow(_residual_sums(first, constants), "drug_category string, lag_months int, xy double, xx double")
    total = left.groupBy(*GROUP).agg(
        F.sum("xy").alias("xy"), F.sum("xx").alias("xx"), F.count(F.lit(1)).alias("practices"),
        F.sum(F.col("xy") * F.col("xy")).alias("aa"), F.sum(F.col("xy") * F.col("xx")).alias("ab"), F.sum(F.col("xx") * F.col("xx")).alias("bb"),
    )
    spread = each.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"), (F.var_pop("x") * F.count(F.lit(1))).alias("spread"))
    every = rates.select("drug_category").distinct().withColumn("lag_months", F.explode(F.array(*map(F.lit, lags))))
    same = F.expr("a.drug_category <=> b.drug_category and a.lag_months = b.lag_months")
    found = every.alias("a").join(total.join(spread, GROUP).alias("b"), same, "left").select("a.*", *[f"b.{c}" for c in (*total.columns[2:], "_n", "spread")])
    able = (F.col("spread") > 0) & (F.col("xx") >= F.col("spread") * LEAST_SHARE) & (F.col("practices") > 1)
    effect = F.when(able, F.try_divide("xy", "xx"))
    # The squared sums of each practice's residuals times its exposure, for the fitted effect.
    scores = F.col("aa") - 2 * F.col("effect") * F.col("ab") + F.col("effect") * F.col("effect") * F.col("bb")
    scale = F.try_divide(F.col("practices"), F.col("practices") - 1)
    error = F.when(able, F.try_divide(F.sqrt(F.greatest(scores, F.lit(0.0)) * scale), F.col("xx")))
    return found.withColumn("effect", effect).select(*GROUP, F.coalesce("_n", F.lit(0)).alias("n"), "effect", error.alias("std_error"))
