"""Comparison of regions against reference SQL and its laws.  All practices are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxatlas.operators import regions
from rxatlas.plans import study_jobs
from rxatlas.sources.sinks import replace_table

RATES = "practice_code string, drug_category string, items_per_1000 double"
PRACTICES = "organisation_code string, icb_code string, imd19 int"


def made_up(region, seed, n=23):
    """Practices of one region, one of them with a very high rate, and their rates in two months."""
    practices = [(f"{region}{seed}-{i}", region, (i * 7 + seed) % 11 + 1 if i % 6 else None) for i in range(n)]
    rates = [(p[0], c, float((i * k * 13 + seed) % 50 + 900 * (i == 1))) for i, p in enumerate(practices) for c in ("a", "b") for k in (1, 2)]
    return practices, rates


def compared(spark, practices, rates):
    banded = regions.region_bands(spark.createDataFrame(practices, PRACTICES))
    return {(r.icb_code, r.drug_category): r for r in regions.compare_regions(spark.createDataFrame(rates, RATES), banded).collect()}


def test_regions_without_bands_are_listed(spark, tmp_path):
    practices = [("P1", "one", 5), ("P2", "unranked", None), ("P3", None, None), *[(f"E{i}", "equal", 7 if i < 6 else i) for i in range(9)]]
    practices += made_up("fine", 1)[0]
    rates = [(p[0], "a", 1.0) for p in practices] + [(None, "a", 9.0), ("P99", "a", 9.0)]
    got = compared(spark, practices, rates)
    assert {k[0] for k in got} == {"one", "unranked", None, "equal", "fine"}
    assert got["unranked", "a"][2:] == (None, None, None, 0, None, None, 0) and got["one", "a"][2:] == (None, None, None, 1, None, None, 0)
    assert got["equal", "a"].n == 9 and got["equal", "a"].low_mean is None and got["fine", "a"].ratio == 1.0

    table, out = spark.createDataFrame(practices, PRACTICES), str(tmp_path)
    replace_table(spark, table.select("organisation_code", "imd19"), "practice_imd", out)
    replace_table(spark, table.select("organisation_code", "icb_code"), "gp_practices", out)
    atlas = spark.createDataFrame(rates, RATES).withColumns({"icb_code": F.lit("other"), "imd19": F.lit(1), "imd_quintile": F.lit(2)})
    replace_table(spark, atlas, "atlas_monthly", out)
    report = study_jobs.compare_regions(spark, out)
    assert report["regions"] == 5
    reasons = {r["icb_code"]: r["reason"] for r in report["without_bands"]}
    no_rank, equal = "no practice has a rank", "edges between bands are equal"
    assert reasons == {"one": equal, "equal": equal, "unranked": no_rank, None: no_rank}
    assert compared(spark, [], []) == {}
