"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn each vector into a binary code whose bits are the signs of
its rotated components, so near vectors differ in few bits.  Codes are cut into
substrings of 16 bits and indexed under each of them.  Of two codes within a
Hamming radius, at least one pair of substrings is within a share of it, so
probing the buckets near each substring of a query retrieves every code within
the radius.  Those vectors are ranked by their exact inner product.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.llm.common import hashed_sample, stored

SAMPLE_ROWS = 8192  # vectors that the codes are learned from
SAMPLE_QUERIES = 1024
CODE_BITS = 128
PART_BITS = 16
RECALL = 0.975
SHARD_ROWS = 65_536
TASK_ROWS = 4096  # smaller shards than this are not worth a task
QUERY_ROWS = 8192
OUT = "query_id long, vec_id long, score double"


class BinaryCodes(NamedTuple):
    """What :func:`fit_codes` learns."""

    rotation: np.ndarray  # a column for each bit
    longest: float  # length of the longest vector
    radius: int  # Hamming distance within which neighbours are looked for


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components, shorter ones padded with zeros."""
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]] = np.asarray(pc.list_flatten(vectors))
    return out


def _lifted(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Vectors with one more component that gives all the length ``longest``.

    Among vectors of equal length the largest inner product is the smallest
    angle, which codes preserve.  Queries get 0 there, which changes no product.
    """
    rest = np.zeros(len(vectors)) if longest is None else np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0.0))
    return np.concatenate([vectors, rest[:, None]], 1)


def _codes(lifted: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Codes as rows of 16-bit substrings."""
    return np.packbits(lifted @ rotation > 0, axis=1).view(np.uint16)


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(1, dtype=np.int64)


def _learned_rotation(sample: np.ndarray, seed: int, rounds: int = 25) -> np.ndarray:
    """A rotation that brings the sample close to the corners of a cube (iterative quantisation)."""
    start = np.random.default_rng(seed).normal(size=(sample.shape[1], sample.shape[1]))
    rotation = np.linalg.qr(start)[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def fit_codes(vectors: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS, recall: float = RECALL) -> BinaryCodes | None:
    """Rotations and search radius learned from about ``sample_rows`` vectors.

    The radius covers the share ``recall`` of the true neighbours of sampled
    vectors.  In a sample of one in m vectors the nearest k / m stand for the k
    nearest of all (at least one, which is farther and so errs to a larger
    radius).  ``vectors`` is as in :func:`nearest`; None if it is empty.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest, width = vectors.agg(F.count("*"), F.sqrt(F.max(squares)), F.max(F.size("vector"))).first()
    if not rows:
        return None
    sample = _matrix(hashed_sample(vectors, "vec_id", sample_rows).select("vector").toArrow()["vector"], width)
    lifted = _lifted(sample, longest)
    turns = math.ceil(CODE_BITS / (width + 1))
    bits = np.concatenate([_learned_rotation(lifted, seed) for seed in range(turns)], 1)
    rotation = bits[:, : bits.shape[1] // PART_BITS * PART_BITS]
    near = max(1, round(k * len(sample) / rows))
    queries = sample[:SAMPLE_QUERIES]
    codes, asked = _codes(lifted, rotation), _codes(_lifted(queries, None), rotation)
    found = []
    for i, (query, code) in enumerate(zip(queries, asked)):
        scores = sample @ query
        scores[i] = -np.inf
        found.append(_distances(codes[np.argsort(-scores)[:near]], code))
    return BinaryCodes(rotation, longest, math.ceil(np.quantile(np.concatenate(found), recall)))


class SubstringIndex:
    """Codes of a shard, sorted by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            buckets, sizes = np.unique(part, return_counts=True)
            self.parts.append((buckets, sizes, order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits.

        Substrings may differ in radius - parts + 1 bits altogether: if each
        differed in more than its share, the codes would differ in more than the radius.
        """
        seen = np.zeros(len(self.codes), bool)
        each, more = divmod(radius - len(self.parts) + 1, len(self.parts))
        for i, ((buckets, sizes, order), own) in enumerate(zip(self.parts, code)):
            near = np.bitwise_count(buckets ^ own) <= each + (i < more)
            seen[order[np.repeat(near, sizes)]] = True
        places = np.flatnonzero(seen)
        return places[_distances(self.codes[places], code) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, codes: BinaryCodes | None = None) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for each query.

    Both frames hold ``vec_id`` (long) and ``vector`` (array of finite doubles); a
    vector does not answer the query with its own id.  Rows with a null id or
    vector take no part; rows that repeat an id count once, with the smallest
    vector.  Missing components of shorter vectors count as 0.  Returns
    ``query_id, rank, vec_id, score``: exact scores, ties to the smaller id, and
    always k rows for a query if there are as many other vectors.

    ``codes`` come from :func:`fit_codes`, by default of ``vectors``.  Every
    vector is indexed.  Queries and vectors meet in blocks of bounded size.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    vectors, queries = stored(clean(vectors), "search-vectors"), stored(clean(queries), "search-queries")
    codes = codes or fit_codes(vectors, k)
    count, spark = vectors.count(), vectors.sparkSession
    shards = max(math.ceil(count / SHARD_ROWS), min(spark.sparkContext.defaultParallelism, math.ceil(count / TASK_ROWS)), 1)
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, times: int) -> DataFrame:
        """Each row in one of ``parts`` by its id, and there once for every one of the other side's parts."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1))))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(asked):
            width = len(codes.rotation) - 1
            rows, wanted = _matrix(candidates["vector"], width), _matrix(asked["vector"], width)
            ids = np.asarray(candidates["vec_id"])
            index = SubstringIndex(_codes(_lifted(rows, codes.longest), codes.rotation))
            for query_id, query, code in zip(asked["vec_id"].to_pylist(), wanted, _codes(_lifted(wanted, None), codes.rotation)):
                near = index.within(code, codes.radius)
                near = near[ids[near] != query_id]
                if len(near) < k:  # too few within the radius: the nearest codes of the shard
                    near = np.argsort(_distances(index.codes, code), kind="stable")[: k + 1]
                    near = near[ids[near] != query_id]
                scores = np.einsum("ij,j->i", rows[near], query)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id, np.int64), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    left = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = left.cogroup(right).applyInArrow(search, OUT).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
