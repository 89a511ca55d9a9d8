"""Approximate queries stay within their stated tolerances of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxatlas.plans import queries


def test_approx_unique_substances_within_five_percent(spark, sf01):
    exact = queries.monthly_rollup(spark, sf01)
    approx = queries.approx_unique_substances(spark, sf01)
    keys = ["year", "month", "practice_code", "drug_category"]
    joined = exact.join(approx, keys, "full_outer")
    assert joined.where(F.col("unique_substances").isNull() | F.col("unique_substances_approx").isNull()).count() == 0
    assert joined.where(exact["items"] != approx["items"]).count() == 0
    bad = joined.where(
        (F.abs(F.col("unique_substances_approx") - F.col("unique_substances")) > 0.05 * F.col("unique_substances"))
        | ((F.col("unique_substances") <= 1) & (F.col("unique_substances_approx") != F.col("unique_substances")))
    )
    assert bad.count() == 0


def test_approx_median_within_rank_tolerance(spark, sf01):
    summary = queries._imd_summary(queries.Inputs(spark, sf01))
    got = queries.approx_median_context(spark, sf01).first()
    values = sorted(r.imd19 for r in summary.select("imd19").collect() if r.imd19 is not None)
    n = len(values)
    tol = max(1, int(0.001 * n))
    lo = values[max(0, (n - 1) // 2 - tol)]
    hi = values[min(n - 1, n // 2 + tol)]
    assert lo <= got.median_imd19 <= hi


def test_approx_bands_within_edge_tolerance(spark, sf01):
    import math

    rows = queries.approx_quantile_bands(spark, sf01).collect()
    values = sorted(r.imd19 for r in rows if r.imd19 is not None)
    n = len(values)
    lo_edges, hi_edges = [], []
    for k in range(1, 5):
        lo = min(max(math.floor((k / 5 - 0.001) * n), 0), n - 1)
        hi = min(max(math.ceil((k / 5 + 0.001) * n), 0), n - 1)
        lo_edges.append(values[lo])
        hi_edges.append(values[hi])
    for r in rows:
        if r.imd19 is None:
            assert r.imd_quintile == 3
            continue
        fewest = 1 + sum(e < r.imd19 for e in hi_edges)
        most = 1 + sum(e < r.imd19 for e in lo_edges)
        assert fewest <= r.imd_quintile <= most, r
