"""Exact top-k search by inner product with score bounds (MaxScore).

A vector is a document whose terms are its components.  For one query the most
that a term can add to any score in a shard follows from the shard's largest
and smallest component.  Terms with small bounds are non-essential: together
they cannot lift a vector over the k-th best score found so far.  The essential
terms are summed for every vector, the others only for vectors that can still
reach the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 1024
OUT = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones padded with zeros."""
    arr = column.combine_chunks()
    arr = arr.chunk(0) if isinstance(arr, pa.ChunkedArray) else arr
    lengths = np.asarray(arr.value_lengths())
    out = np.zeros((len(arr), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(arr.flatten())
    return out


def _width(column: pa.ChunkedArray) -> int:
    return max((int(x) for c in column.chunks for x in c.value_lengths()), default=0)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int):
    """Ids and exact scores of the ``k`` best vectors of a shard (ties: smaller id)."""
    bound = np.maximum(query * vectors.max(0), query * vectors.min(0))
    order = np.argsort(bound, kind="stable")
    other = ids != query_id
    seeds = np.flatnonzero(other)[: 8 * k]
    if len(seeds) < k:
        threshold = None
    else:
        threshold = np.partition(vectors[seeds] @ query, -k)[-k]
    # Non-essential terms: the longest run of small bounds that stays under the threshold.
    split = 0 if threshold is None else int(np.searchsorted(np.maximum.accumulate(np.cumsum(bound[order])), threshold))
    rest, essential = order[:split], order[split:]
    partial = vectors[:, essential] @ query[essential]
    alive = other if threshold is None else other & (partial + bound[rest].sum() >= threshold)
    found = np.flatnonzero(alive)
    if len(found) > 4 * k and split:
        # The best partial scores, completed, raise the threshold before the others are probed.
        best = found[np.argpartition(partial[found], -k)[-k:]]
        threshold = (partial[best] + vectors[np.ix_(best, rest)] @ query[rest]).min()
        found = found[partial[found] + bound[rest].sum() >= threshold]
    scores = partial[found] + vectors[np.ix_(found, rest)] @ query[rest]
    top = np.lexsort((ids[found], -scores))[:k]
    return ids[found][top], scores[top]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query by integer inner product.

    Both frames hold ``vec_id`` (long) and ``weights`` (array of long); a
    vector does not answer the query with its own id.  Rows with a null id or
    null weights take no part; rows that repeat an id count once, with the
    smallest weights.  Missing components of shorter vectors count as 0.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.

    Queries and vectors meet in blocks of bounded size, so each task holds at
    most about ``QUERY_ROWS`` queries and ``SHARD_ROWS`` vectors.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and weights is not null").groupBy("vec_id").agg(F.min("weights").alias("weights"))

    vectors, queries = clean(vectors), clean(queries)
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def part(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.withColumn("shard", part(shards)).withColumn("block", each(blocks))
    right = queries.withColumn("block", part(blocks)).withColumn("shard", each(shards))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(asked):
            width = max(_width(candidates["weights"]), _width(asked["weights"]), 1)
            rows, wanted = _matrix(candidates["weights"], width), _matrix(asked["weights"], width)
            ids = np.asarray(candidates["vec_id"])
            most = float(np.abs(rows).max()) * float(np.abs(wanted).max()) * width
            if most < 2**53:  # sums of these are exact as doubles, which multiply faster
                rows, wanted = rows.astype(np.float64), wanted.astype(np.float64)
            for q, weights in zip(asked["vec_id"].to_pylist(), wanted):
                best, scores = search_shard(ids, rows, q, weights, k)
                found.append((np.full(len(best), q, np.int64), best, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    merged = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, OUT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        merged.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
