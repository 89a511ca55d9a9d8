"""Approximate search against brute force, and its index against all codes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxatlas.llm import queries
from rxatlas.llm.hamming_search import SubstringIndex, fit_codes, nearest

VECTORS = "vec_id long, vector array<double>"


def brute(rows, asked, k):
    out = {}
    for q in asked:
        scored = sorted((-float(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)
        out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(got, want):
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_most_neighbours_are_found(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    rows = {r.vec_id: np.array(r.embedding, float) for r in table if r.embedding and None not in r.embedding}
    rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    want = brute(rows, [i for i in rows if i % 20 == 0], 20)
    got = found(queries.near_vectors(spark, f"{data_root}/{folder}"))
    assert got.keys() == want.keys()
    for q, answers in got.items():
        assert len(answers) == 20 and answers == sorted(answers, key=lambda a: (-a[1], a[0]))
        assert all(abs(score - rows[q] @ rows[i]) < 1e-12 and i != q for i, score in answers)
    assert recall(got, want) >= 0.9


def test_vectors_of_any_length_copies_and_few_rows(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 12)) * draw.exponential(size=(300, 1))
    vectors[100:200] = vectors[100]  # many copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, rows[0], (None, [1.0]), (900, None), (901, [1.0])], VECTORS).withColumn("score", F.lit("clash"))
    exact = {**dict(enumerate(vectors)), 901: np.eye(12)[0]}
    asked = df.where("vec_id in (0, 7, 100, 150)")
    got, want = found(nearest(df, asked, 5)), brute(exact, [0, 7, 100, 150], 5)
    assert recall(got, want) >= 0.9
    few = df.where("vec_id < 4")
    assert {q: len(a) for q, a in found(nearest(few, few, 5)).items()} == {0: 3, 1: 3, 2: 3, 3: 3}
    assert nearest(df.limit(0), df.limit(0), 5).count() == 0
    assert nearest(df, df.limit(0), 5).count() == 0
    assert fit_codes(df.where("vec_id < 0"), 5) is None


@pytest.mark.parametrize("radius", [0, 2, 9, 30, 64])
def test_probing_retrieves_every_code_within_the_radius(radius):
    draw = np.random.default_rng(radius)
    codes = draw.integers(0, 2**16, (400, 4)).astype(np.uint16)
    codes[200:] = codes[:200] ^ (np.uint16(1) << draw.integers(0, 16, (200, 4)).astype(np.uint16))
    for code in codes[::40]:
        want = [i for i, c in enumerate(codes) if sum(int(a ^ b).bit_count() for a, b in zip(c.tolist(), code.tolist())) <= radius]
        assert SubstringIndex(codes).within(code, radius).tolist() == want
