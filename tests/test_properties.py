"""Property checks of banding and rank correlation against brute-force Python."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from rxatlas.operators import banding


def _qcut_bands(values: list[int], q: int = 5) -> list[int]:
    """Right-closed bands over linearly interpolated quantile edges (like pandas qcut)."""
    xs = sorted(values)
    n = len(xs)
    edges = []
    for k in range(q + 1):
        h = k * (n - 1) / q
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        edges.append(xs[lo] + (h - lo) * (xs[hi] - xs[lo]))
    out = []
    for v in values:
        band = 1
        for e in edges[1:-1]:
            if v > e:
                band += 1
        out.append(band)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=40000), min_size=6, max_size=60, unique=True))
def test_quantile_bands_match_brute_force(spark, values):
    df = spark.createDataFrame([(f"p{i}", v) for i, v in enumerate(values)], "organisation_code string, imd19 int")
    got = {r.organisation_code: r.imd_quintile for r in banding.quantile_bands(df).collect()}
    assert [got[f"p{i}"] for i in range(len(values))] == _qcut_bands(values)


def _avg_ranks(xs: list[float]) -> list[float]:
    order = sorted(xs)
    return [order.index(x) + 1 + (order.count(x) - 1) / 2 for x in xs]


def _pearson(a: list[float], b: list[float]) -> float:
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    va = sum((x - ma) ** 2 for x in a)
    vb = sum((y - mb) ** 2 for y in b)
    return cov / math.sqrt(va * vb)
