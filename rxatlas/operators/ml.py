"""Model rows, splits, boosted-tree fits and their evaluation on Spark ML.

The model input is one row per practice-month, so it is small next to the
facts; fits run on Spark's gradient-boosted trees with periodic
checkpointing of the boosting state, so a lost executor does not replay the
whole boosting history.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.operators.banding import exclude_outliers
from rxatlas.operators.prepare import cohort
from rxatlas.session import materialize

FEATURES = ("imd19", "imd_quintile", "mean_no2", "mean_pm25")
ROW_KEY = ("year", "month", "practice_code")


def feature_table(atlas: DataFrame, category: str = "antidepressants", threshold: float = 2.0) -> DataFrame:
    """Model rows: the real-rank cohort without outlier practices, complete cases only.

    Features are rank, band, NO2 and PM2.5 as doubles; the label is log(1 + rate).
    """
    rows = exclude_outliers(cohort(atlas, category), threshold)
    needed = ["items_per_1000", "imd19", "mean_no2", "mean_pm25"]
    complete = rows.dropna(subset=needed)
    return complete.select(
        *ROW_KEY,
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
        F.log1p(F.col("items_per_1000")).alias("label"),
    )


def _unit_hash(seed: int, cols: Sequence[str]):
    """A value in [0, 1) fixed by the seed and the given columns only."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1_000_003)).cast("double") / F.lit(1_000_003.0)


def holdout_split(df: DataFrame, keys: Sequence[str] = ROW_KEY, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``part`` = ``test`` or ``train`` from a seeded hash of ``keys``.

    The assignment depends on the seed and the key values only, never on
    partitioning or row order.  Passing only the practice key keeps each
    practice's rows on one side.
    """
    return df.withColumn("part", F.when(_unit_hash(seed, keys) < F.lit(test), "test").otherwise("train"))


def boosted_pipeline(
    features: Sequence[str] = FEATURES,
    trees: int = 200,
    depth: int = 3,
    rate: float = 0.05,
    seed: int = 42,
    max_bins: int = 256,
) -> Pipeline:
    """Feature assembly plus squared-error gradient-boosted trees.

    Spark fits each tree to the gradient of the squared error, which is twice
    the residual, so a learning rate ``rate`` on residuals is a step size of
    ``rate / 2``.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        lossType="squared",
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate / 2.0,
        maxBins=max_bins,
        subsamplingRate=1.0,
        seed=seed,
        checkpointInterval=10,
        cacheNodeIds=False,
    )
    return Pipeline(stages=[assembler, gbt])


def fit_boosted(df: DataFrame, **params) -> PipelineModel:
    """Fit :func:`boosted_pipeline` on ``df`` (which needs the features and ``label``).

    The training rows are checkpointed first: boosting runs several jobs per
    tree, and each would otherwise re-plan the input's lineage (with its
    subqueries) instead of reading a flat copy.  They are sorted, because Spark
    samples large inputs for split candidates by their order: equal rows give
    the same model however they were partitioned.
    """
    columns = [c for c in (*ROW_KEY, *FEATURES, "label") if c in df.columns]
    train = materialize(df.select(*columns).orderBy(*columns))
    return boosted_pipeline(**params).fit(train)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the model's ``prediction`` (the assembled vector dropped)."""
    return model.transform(df).drop("features")


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, R squared, and mean absolute error on the log and the raw scale.

    R squared is NULL when the labels are constant.
    """
    err = F.col(label) - F.col(prediction)
    sst = F.var_pop(label) * F.count(F.lit(1))
    r2 = F.when(F.var_pop(label) > 0, F.lit(1.0) - F.try_divide(F.sum(err * err), sst))
    return pred.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        r2.alias("r2"),
        F.avg(F.abs(err)).alias("mae_log"),
        F.avg(F.abs(F.expm1(F.col(label)) - F.expm1(F.col(prediction)))).alias("mae_raw"),
    )


def contiguous_folds(df: DataFrame, k: int = 5, order: Sequence[str] = ROW_KEY) -> DataFrame:
    """Add ``fold`` 1..k: contiguous runs of the key order, larger folds first.

    Positions in the key order are computed range-partitioned (see
    :func:`rxatlas.operators.banding.global_positions`), not in one task.
    """
    from rxatlas.operators.banding import equal_count_band, global_positions

    positioned = global_positions(df, [F.col(c).asc_nulls_first() for c in order])
    total = df.agg(F.count(F.lit(1))).scalar()
    return positioned.withColumn("fold", equal_count_band(F.col("_pos"), total, k)).drop("_pos")


def cross_validate(df: DataFrame, k: int = 5, parallelism: int | None = None, **params) -> list[dict]:
    """Fit on k - 1 folds and score R squared on the held-out fold, per fold.

    The k fits are independent Spark jobs and are submitted from k threads,
    as Spark ML's own cross-validator does, so they share the cluster.
    """
    folded = materialize(contiguous_folds(df, k))

    def one(fold: int) -> dict:
        train = folded.where(F.col("fold") != fold)
        test = folded.where(F.col("fold") == fold)
        model = fit_boosted(train, **params)
        m = regression_metrics(predict(model, test)).first()
        return {"fold": fold, "n_test": int(m["n"]), "r2": m["r2"]}

    with ThreadPoolExecutor(max_workers=parallelism or k) as pool:
        return list(pool.map(one, range(1, k + 1)))


def train_and_evaluate(
    df: DataFrame, min_rows: int = 50, k: int = 5, test: float = 0.2, seed: int = 42, **params
) -> tuple[dict, PipelineModel]:
    """Evaluate, then refit on all rows.

    Under ``min_rows`` rows the score is the mean R squared of k contiguous
    folds; otherwise a seeded row-level holdout gives R squared and errors on
    the test rows.  Empty input is an error.
    """
    rows = materialize(df)
    n = rows.count()
    if n == 0:
        raise ValueError("feature table is empty: no antidepressant practice-months with rank and exposure")
    pool = ThreadPoolExecutor(max_workers=1)
    final_fit = pool.submit(fit_boosted, rows, seed=seed, **params)
    if n < min_rows:
        folds = cross_validate(rows, k, seed=seed, **params)
        scores = [f["r2"] for f in folds if f["r2"] is not None]
        report = {
            "method": f"{k}-fold CV",
            "n_rows": n,
            "n_test": None,
            "r2": sum(scores) / len(scores) if scores else None,
            "mae_log": None,
            "mae_raw": None,
        }
    else:
        split = holdout_split(rows, ROW_KEY, test, seed)
        model = fit_boosted(split.where(F.col("part") == "train"), seed=seed, **params)
        m = regression_metrics(predict(model, split.where(F.col("part") == "test"))).first()
        report = {
            "method": "80/20 split",
            "n_rows": n,
            "n_test": int(m["n"]),
            "r2": m["r2"],
            "mae_log": m["mae_log"],
            "mae_raw": m["mae_raw"],
        }
    final = final_fit.result()
    pool.shutdown()
    return report, final
