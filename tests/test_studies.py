"""Studies of the atlas against reference SQL, brute force and their own laws.

All practices, areas, ranks and headers below are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxatlas.operators import audit, gaps, geography, panel, releases, resampling
from rxatlas.plans.inputs import Inputs
from rxatlas.sources.sinks import replace_table


# --- latest listings ------------------------------------------------------------


def test_only_earlier_listings_are_used(spark):
    rows = [("A", 2025, 1), ("A", 2025, 2), ("A", 2025, 4), ("A", 2024, 12), ("B", 2025, 1), (None, 2025, 1), ("A", None, 1)]
    listed = [("A", 2025, 1, 10), ("A", 2025, 3, 0), ("A", 2025, 5, 99), ("B", 2025, 2, 7), (None, 2024, 1, 5)]
    got = releases.latest_listing(
        spark.createDataFrame(rows, "practice_code string, year int, month int"),
        spark.createDataFrame(listed, "practice_code string, year int, month int, patients long"),
        "practice_code",
        "patients",
    )
    want = {("A", 2025, 1, 10, 0), ("A", 2025, 2, 10, 1), ("A", 2025, 4, 0, 1), ("A", 2024, 12, None, None)}
    want |= {("B", 2025, 1, None, None), (None, 2025, 1, None, None), ("A", None, 1, None, None)}
    assert {tuple(r) for r in got.collect()} == want


def test_every_source_of_a_list_size(spark):
    atlas = spark.createDataFrame(
        [("A", 2025, 1, 5, 100.0, 0.0), ("A", 2025, 2, 5, 100.0, 0.0), ("B", 2025, 1, 5, 100.0, 0.0), ("C", 2025, 1, 5, 100.0, 0.0)],
        "practice_code string, year int, month int, items long, est_list_size double, items_per_1000 double",
    )
    sizes = spark.createDataFrame([("A", 2025, 1, 40), ("C", 2025, 1, 0)], "practice_code string, year int, month int, patients long")
    got = {(r.practice_code, r.month): (r.list_size, r.size_source, r.items_per_1000) for r in releases.registered_rates(atlas, sizes).collect()}
    assert got == {
        ("A", 1): (40.0, "month", 125.0),
        ("A", 2): (40.0, "earlier", 125.0),
        ("B", 1): (100.0, "estimate", 50.0),
        ("C", 1): (0.0, "month", None),
    }


# --- nearest stations ---------------------------------------------------------------


def km(a, b):
    (lon, lat), (lon2, lat2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("spread", [0.05, 5, 180])
def test_nearest_sites_equal_a_search_of_all(spark, spread):
    draw = random.Random(spread)

    def place():
        return draw.uniform(-spread, spread), draw.uniform(-spread / 2.1, spread / 2.1)

    points = [(i, *place()) for i in range(60)] + [(60, 179.9, 10.0), (61, 0.0, 89.0), (62, None, 1.0)]
    sites = {f"s{i:02}": place() for i in range(25)} | {"t": (-179.9, 10.0), "u": (-179.9, 10.0)}
    # Every site measures in some months only; month 3 has a single far site.
    means = [(name, month, *at, float(i)) for i, (name, at) in enumerate(sites.items()) for month in (1, 2) if (i + month) % 3]
    means.append(("v", 3, 100.0, -60.0, -1.0))
    got = geography.nearest_sites(
        spark.createDataFrame(points, "id int, longitude double, latitude double"),
        spark.createDataFrame(means, "station string, month int, longitude double, latitude double, mean double"),
        "id", "station", ["month"],
    ).collect()
    want = {
        (i, m): min((km((lon, lat), (x, y)), name, mean) for name, month, x, y, mean in means if month == m)
        for i, lon, lat in points if lon is not None for m in (1, 2, 3)
    }
    assert {(r.id, r.month): (r.station, r.mean) for r in got} == {k: v[1:] for k, v in want.items()}
    assert all(math.isclose(r.distance_km, want[r.id, r.month][0], abs_tol=1e-6) for r in got) and len(got) == len(want)


def test_points_of_odd_areas(spark):
    shapes = [
        ("closed", '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,3],[0,0]],[[9,9],[8,8],[9,9]]]}'),
        ("open", '{"type":"Polygon","coordinates":[[[0,0],[4,2]]]}'),
        ("none", '{"type":"Polygon","coordinates":[]}'), ("null", None), ("text", "no shape"),
    ]
    got = geography.area_points(spark.createDataFrame(shapes, "lsoa21cd string, geometry string")).collect()
    assert {tuple(r) for r in got} == {("closed", 8 / 3, 1.0), ("open", 2.0, 1.0)}


def test_no_stations_give_no_exposure(spark):
    areas = spark.createDataFrame([("P", "X")], "organisation_code string, lsoa21cd string")
    shape = spark.createDataFrame([("X", '{"coordinates":[[[0,0],[4,2]]]}')], "lsoa21cd string, geometry string")
    sites = spark.createDataFrame([], "station string, longitude double, latitude double")
    air = spark.createDataFrame([("s", "NO2", 2025, 1, 1.0)], "station string, pollutant string, year int, month int, mean_concentration double")
    assert geography.exposure_by_nearest_station(areas, shape, sites, air).count() == 0


# --- gaps and effects -----------------------------------------------------------------


# --- chains of jobs --------------------------------------------------------------------


def extract_path(spark, out):
    from rxatlas.sources.sinks import latest_version

    return latest_version(spark, f"{out}/published", "atlas_monthly")


# --- new months --------------------------------------------------------------------------


def test_later_labels_change_no_expectation(spark, tmp_path):
    from rxatlas.plans.models import score_new_months

    rows = [(2025, m, f"P{p}", 100.0 * p, float(p % 5 + 1), 10.0 + m, 5.0, 1.0 + 0.1 * p) for m in range(1, 13) for p in range(8)]
    df = spark.createDataFrame(rows, "year int, month int, practice_code string, imd19 double, imd_quintile double, mean_no2 double, mean_pm25 double, label double")
    changed = df.withColumn("label", F.when(F.col("month") >= 11, F.col("label") * 7).otherwise(F.col("label")))
    one, two = (
        {(r.month, r.practice_code): r for r in score_new_months(spark, d, 2025, 11, f"{tmp_path}/{i}", trees=5).collect()}
        for i, d in enumerate((df, changed))
    )
    assert len(one) == 16 and {k: r.expected_rate for k, r in one.items()} == {k: r.expected_rate for k, r in two.items()}
    assert all(math.isclose(r.excess_rate, r.rate - r.expected_rate) and math.isclose(r.rate, math.expm1(1 + 0.1 * int(p[1:]))) for (_, p), r in one.items())
    assert score_new_months(spark, df, 2026, 1, f"{tmp_path}/3", trees=2).count() == 0
    with pytest.raises(ValueError, match="before 2024-05"):
        score_new_months(spark, df, 2024, 5, f"{tmp_path}/4")


# --- audit of extracts ---------------------------------------------------------------------


def test_audit_of_odd_extracts(spark):
    rows = [
        ("E_202501", "202501", "A", 4), ("E_202501", "2025-01", "A", 4), ("E_202501", "202412", "B", None), ("E_202501", "202501", "A", 4),
        ("E_202502", "202513", "A", 0), ("E_202502", None, None, 0), ("E_202502", "202502\n", "C", 0),
        ("latest", "202502", "C", 7), (None, "202502", "D", 1), (None, "202502", None, 1),
    ]
    df = spark.createDataFrame(rows, "extract_name string, year_month string, practice_code string, items long")
    assert {tuple(r) for r in audit.audit_extracts(df).collect()} == {
        ("E_202501", 4, 0, 1, 1, 2, None, 8 + 4, None), ("E_202502", 3, 3, 0, 0, 2, 1, 0, -1.0),
        ("latest", 1, 0, None, 0, 1, 1, 7, None), (None, 2, 0, None, 0, 1, None, 2, None),
    }
    assert audit.audit_extracts(df.limit(0)).count() == 0


# --- hot spots and confidence -----------------------------------------------------------------


def test_neighbours_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    places = [(i, float(x), float(y)) for i, (x, y) in enumerate(draw.uniform((-0.6, 52.0), (0.6, 53.0), (150, 2)))]
    places += [(200, 179.99, 0.0), (201, -179.99, 0.0), (202, 10.0, 90.0), (203, -120.0, 89.95), (204, None, 1.0)]
    df = spark.createDataFrame(places, "id long, longitude double, latitude double")
    got = {tuple(r) for r in geography.neighbours_within(df, "id", 20.0).collect()}

    def km(a, b):
        (_, x, y), (_, u, v) = a, b
        x, y, u, v = map(math.radians, (x, y, u, v))
        return 6371.0 * 2 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    assert got == {(a[0], b[0]) for a in places[:-1] for b in places[:-1] if km(a, b) <= 20}


@pytest.mark.parametrize("block", [2000, 7])
def test_interval_matches_plain_draws(spark, monkeypatch, block):
    """Made-up rates of 30 and 25 practices; the blocks they are dealt to change nothing but the draws."""
    monkeypatch.setattr(resampling, "BLOCK_PRACTICES", block)
    draw = np.random.default_rng(8)
    practices = [(f"P{i}", 1 if i < 30 else 5) for i in range(55)]
    rows = [("c", p, round(float(draw.gamma(4, 10 + 5 * (b == 1))), 2)) for p, b in practices for _ in range(int(draw.integers(1, 6)))]
    rates = spark.createDataFrame([*rows, ("c", "P1", None), ("zero", "P1", 1.0), ("zero", "P40", 0.0), ("one", "P1", 1.0)], "drug_category string, practice_code string, items_per_1000 double")
    bands = spark.createDataFrame([*[(p, 1.0, b) for p, b in practices], ("P99", None, 1)], "organisation_code string, imd19 double, imd_quintile int")
    (got,) = resampling.disparity_confidence(rates, bands).collect()
    own = [np.array([(sum(r[2] for r in rows if r[1] == p), sum(r[1] == p for r in rows)) for p, b in practices if b == band]) for band in (1, 5)]
    sums = [o[draw.integers(0, len(o), (40_000, len(o)))].sum(1) for o in own]
    ratios = (sums[0][:, 0] / sums[0][:, 1]) / (sums[1][:, 0] / sums[1][:, 1])
    whole = [o.sum(0) for o in own]
    assert (got.practices_band1, got.practices_band5) == (30, 25)
    assert math.isclose(got.ratio, whole[0][0] / whole[0][1] / (whole[1][0] / whole[1][1]))
    assert 0.01 < (ratios < got.lower).mean() < 0.04 and 0.96 < (ratios < got.upper).mean() < 0.99
    assert resampling.disparity_confidence(rates, bands).collect() == [got]


# --- lagged effects ------------------------------------------------------------------------------


def test_lagged_effects_match_dummy_variables(spark):
    """Made-up months of nine practices with gaps, across a year's end."""
    draw = np.random.default_rng(4)
    months = [(2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 3)]
    air = {(f"P{p}", y, m): float(draw.uniform(5, 40)) for p in range(9) for y, m in months if draw.random() < 0.9}
    rates = [("c", f"P{p}", y, m, float(draw.uniform(0, 9))) for p in range(9) for y, m in months if draw.random() < 0.9]
    rates += [("none", "P99", 2025, 1, 1.0), ("single", "P1", 2025, 1, 1.0), ("single", "P1", 2025, 2, 3.0), ("c", "P1", 2025, 4, None)]
    table = spark.createDataFrame(rates, "drug_category string, practice_code string, year int, month int, items_per_1000 double")
    exposure = spark.createDataFrame([(*k, v) for k, v in air.items()], "organisation_code string, year int, month int, mean_concentration double")
    got = {(r.drug_category, r.lag_months): r for r in panel.lagged_effects(table, exposure).collect()}
    assert len(got) == 12 and all(got[c, lag].effect is None and got[c, lag].std_error is None for c in ("none", "single") for lag in range(4))
    assert got["none", 0].n == 0
    for lag in (0, 1, 2):
        rows = [(p, y * 12 + m, air[at], r) for _, p, y, m, r in rates[:-4] if (at := (p, (y * 12 + m - 1 - lag) // 12, (m - 1 - lag) % 12 + 1)) in air]
        dummies = [[float(r[i] == v) for r in rows] for i in (0, 1) for v in sorted({r[i] for r in rows})]
        x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
        design = np.array([x, *dummies]).T
        fit = np.linalg.lstsq(design, y, rcond=None)[0]
        rest = x - design[:, 1:] @ np.linalg.lstsq(design[:, 1:], x, rcond=None)[0]
        names = sorted({r[0] for r in rows})
        scores = [sum(a * b for a, b, r in zip(rest, y - design @ fit, rows) if r[0] == p) for p in names]
        error = math.sqrt(sum(s * s for s in scores) * len(names) / (len(names) - 1)) / (rest @ rest)
        own = got["c", lag]
        assert own.n == len(rows) and math.isclose(own.effect, fit[0], rel_tol=1e-6) and math.isclose(own.std_error, error, rel_tol=1e-6)
    # A constant of one practice or one month changes no effect.
    moved = table.withColumn("items_per_1000", F.col("items_per_1000") + F.when(F.col("practice_code") == "P2", 50).otherwise(0) + F.when(F.col("month") == 1, 9).otherwise(0))
    for r in panel.lagged_effects(moved, exposure).collect():
        assert r.effect is None or math.isclose(r.effect, got[r.drug_category, r.lag_months].effect, rel_tol=1e-6, abs_tol=1e-9)
    assert panel.lagged_effects(table.limit(0), exposure).count() == 0


# --- jobs ----------------------------------------------------------------------------------------
