"""Path-dependent tree Shapley values for Spark gradient-boosted trees.

The fitted ensemble is read from its saved Parquet node table (split,
threshold, leaf value and training row count of every node).  Each leaf
contributes to the features on its path only; with v the leaf value times
the tree weight, z_j the product of the cover fractions of the path's splits
on feature j and o_j whether the row satisfies all of them, the leaf adds to
feature i

    v * (o_i - z_i) * sum over S in U - {i} of |S|! (|U| - |S| - 1)! / |U|!
                       * prod_{j in S} o_j * prod_{j in U - S - {i}} z_j

(Lundberg, Erion and Lee, 2018), and the base value is the sum of v * prod z.
The leaf table is bounded by trees * 2^depth and checked before it is
broadcast; rows are scored in Arrow batches by ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

MAX_LEAVES = 1 << 20


def _ensemble(model: PipelineModel):
    return model.stages[-1]


def leaf_paths(spark: SparkSession, model: PipelineModel, saved_path: str) -> list[dict]:
    """Every leaf as (value, {feature: (lo, hi, cover)}) from the saved node table."""
    gbt = _ensemble(model)
    weights = list(gbt.treeWeights)
    max_nodes = len(weights) * ((1 << (gbt.getMaxDepth() + 1)) - 1)
    if max_nodes > MAX_LEAVES:
        raise ValueError(f"ensemble too large to attribute in one table: {max_nodes} nodes")
    nodes = spark.read.parquet(f"{saved_path}/stages/1_{gbt.uid}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.rawCount").alias("count"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
    )
    rows = nodes.collect()
    trees: dict[int, dict[int, object]] = {}
    for r in rows:
        trees.setdefault(r["treeID"], {})[r["id"]] = r
    leaves = []
    for tree_id, table in trees.items():
        w = weights[tree_id]
        stack = [(0, {})]
        while stack:
            node_id, bounds = stack.pop()
            node = table[node_id]
            if node["left"] < 0:
                leaves.append({"value": w * node["prediction"], "bounds": bounds})
                continue
            f, t, total = node["feature"], node["threshold"], float(node["count"])
            for child_id, goes_left in ((node["left"], True), (node["right"], False)):
                child = table[child_id]
                frac = float(child["count"]) / total if total > 0 else 0.0
                lo, hi, cover = bounds.get(f, (-math.inf, math.inf, 1.0))
                nb = dict(bounds)
                nb[f] = (lo, min(hi, t), cover * frac) if goes_left else (max(lo, t), hi, cover * frac)
                stack.append((child_id, nb))
    return leaves


def _weights(m: int) -> list[float]:
    return [math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)]


def shap_kernel(leaves: list[dict], n_features: int, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Attributions (rows x features) and the base value for a batch."""
    phi = np.zeros((x.shape[0], n_features))
    base = 0.0
    for leaf in leaves:
        v = leaf["value"]
        feats = sorted(leaf["bounds"])
        z = {f: leaf["bounds"][f][2] for f in feats}
        base += v * math.prod(z.values()) if feats else v
        if not feats:
            continue
        o = {
            f: ((x[:, f] > leaf["bounds"][f][0]) & (x[:, f] <= leaf["bounds"][f][1])).astype(float) for f in feats
        }
        m = len(feats)
        w = _weights(m)
        for i in feats:
            others = [f for f in feats if f != i]
            total = np.zeros(x.shape[0])
            for s in range(len(others) + 1):
                for subset in combinations(others, s):
                    term = np.full(x.shape[0], w[s])
                    for j in others:
                        term = term * (o[j] if j in subset else z[j])
                    total += term
            phi[:, i] += v * (o[i] - z[i]) * total
    return phi, base


def shap_values(
    spark: SparkSession,
    model: PipelineModel,
    saved_path: str,
    rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Long table: one row per input row and feature with its attribution,
    the base value and the model's own prediction."""
    leaves = leaf_paths(spark, model, saved_path)
    shared = spark.sparkContext.broadcast(leaves)
    feats = list(features)
    scored = model.transform(rows.select(*keys, *feats)).select(*keys, *feats, "prediction")
    key_fields = [scored.schema[k] for k in keys]
    out_schema = StructType(
        [
            *key_fields,
            StructField("feature", StringType()),
            StructField("shap_value", DoubleType()),
            StructField("base_value", DoubleType()),
            StructField("prediction", DoubleType()),
        ]
    )
    key_names = list(keys)

    def attribute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            phi, base = shap_kernel(table, len(feats), x)
            n = len(pdf)
            parts = []
            for idx, name in enumerate(feats):
                part = pdf[key_names].copy()
                part["feature"] = name
                part["shap_value"] = phi[:, idx]
                part["base_value"] = base
                part["prediction"] = pdf["prediction"].to_numpy()
                parts.append(part)
            yield pd.concat(parts, ignore_index=True) if n else pd.DataFrame(columns=out_schema.names)

    return scored.mapInPandas(attribute, out_schema)


def importance(attributions: DataFrame, top: int | None = None) -> DataFrame:
    """Mean absolute attribution per feature, ranked (ties by name), optionally the top few."""
    means = attributions.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    ranked = means.withColumn(
        "importance_rank",
        F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))).cast("int"),
    )
    if top is not None:
        ranked = ranked.where(F.col("importance_rank") <= top)
    return ranked.select("feature", "mean_abs_shap", "importance_rank")
