"""Operator behaviour on small hand-made inputs, including awkward rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rxatlas.functions.codes import lookup_key
from rxatlas.functions.dates import day_first_date, lenient_double
from rxatlas.operators import aggregate, banding, linkage, prepare, sensors


def test_prefix_categories_first_match_and_null(spark):
    df = spark.createDataFrame(
        [("0403010B0",), ("0601022B0",), ("0602010V0",), ("0409010A0",), ("02",), (None,)], "code string"
    )
    got = [r["drug_category"] for r in prepare.classify_by_prefix(df, "code").collect()]
    assert got == ["antidepressants", "diabetes", "endocrine", "other", "cardiovascular", "other"]


def test_split_period_both_layouts(spark):
    df = spark.createDataFrame([("202511",), ("2026-01",)], "year_month string")
    assert [(r.year, r.month) for r in prepare.split_period(df).collect()] == [(2025, 11), (2026, 1)]


def test_lookup_keys_keep_inner_spaces(spark):
    df = spark.createDataFrame([(" st5 1qg ",), ("ST51QG",), ("  ",), (None,), ("st5 1qg\t",)], "postcode string")
    keys = sorted(r.postcode_key for r in prepare.normalized_keys(df).collect())
    assert keys == ["ST5 1QG", "ST51QG"]


def test_region_filter_searches_region_columns_only(spark):
    rows = [
        ("NHS STAFFORDSHIRE", "X1", "elsewhere"),
        ("other", "QNC", "elsewhere"),
        ("other", "X2", "staffordshire road"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "icb_name string, icb_code string, address_1 string")
    kept = prepare.filter_any_column(df, ["staffordshire", "qnc"]).collect()
    assert [r.icb_code for r in kept] == ["X1", "QNC"]
    no_cols = spark.createDataFrame([("a",)], "address_1 string")
    assert prepare.filter_any_column(no_cols, ["a"]).count() == 0


def test_day_first_dates_and_numbers(spark):
    df = spark.createDataFrame(
        [("03-02-2024", "10"), ("04/02/2024 00:00", "15"), ("31-02-2024", "1"), ("End", "99"), ("05-02-2024", "No data")],
        "d string, v string",
    )
    got = df.select(day_first_date(F.col("d")).alias("d"), lenient_double(F.col("v")).alias("v")).collect()
    assert str(got[0].d) == "2024-02-03" and str(got[1].d) == "2024-02-04"
    assert got[2].d is None and got[3].d is None
    assert got[4].v is None and got[0].v == 10.0


def test_entity_dimension_independent_maxima(spark):
    rows = [("P1", "A", "Z9"), ("P1", "B", "A1"), (None, "C", "C1")]
    df = spark.createDataFrame(rows, "practice_code string, practice_name string, postcode string")
    for c in ["address_1", "address_2", "address_3", "address_4", "icb_name", "icb_code", "pco_name"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = aggregate.entity_dimension(df).collect()
    assert len(out) == 1
    assert (out[0].name, out[0].postcode, out[0].prescribing_rows) == ("B", "Z9", 2)


def test_rate_default_zero_and_estimate(spark):
    rollup = spark.createDataFrame(
        [("P1", 95), ("P2", 65), ("P3", 10)], "practice_code string, items bigint"
    )
    sizes = spark.createDataFrame([("P1", 1000.0), ("P3", 0.0)], "practice_code string, est_list_size double")
    got = {r.practice_code: (r.est_list_size, r.items_per_1000) for r in linkage.attach_rate(rollup, sizes).collect()}
    assert got == {"P1": (1000.0, 95.0), "P2": (6500.0, 10.0), "P3": (0.0, None)}
    facts = spark.createDataFrame([("P1", 2100)], "practice_code string, items bigint")
    assert aggregate.estimate_population(facts).first().est_list_size == 1000.0


def test_crosswalk_fans_out_and_keeps_unmatched(spark):
    imd = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4)], "lsoa11cd string, imd19 int")
    cw = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z"), ("c", "z")], "lsoa11cd string, lsoa21cd string")
    out = linkage.apply_crosswalk(imd, cw).collect()
    assert len(out) == 5
    assert [r.lsoa21cd for r in out if r.lsoa11cd == "d"] == [None]


def test_locate_takes_lowest_rank_and_null_never_matches(spark):
    register = spark.createDataFrame([("P1", "ab1 2cd"), ("P2", None)], "organisation_code string, postcode string")
    postcodes = spark.createDataFrame([("AB1 2CD", "z"), ("ZZ9 9ZZ", None)], "pcds string, lsoa21cd string")
    imd = spark.createDataFrame([("b", "z", 100), ("c", "z", 900), ("d", None, 5)], "lsoa11cd string, lsoa21cd string, imd19 int")
    got = {r.organisation_code: r.imd19 for r in linkage.locate_entities(register, postcodes, imd).collect()}
    assert got == {"P1": 100, "P2": None}


def test_ntile_bands_sizes(spark):
    df = spark.createDataFrame([(i, f"a{i}", f"b{i}") for i in range(1, 8)], "imd19 int, lsoa11cd string, lsoa21cd string")
    got = {r.imd19: r.imd_quintile for r in banding.ntile_bands(df).collect()}
    assert [got[v] for v in range(7, 0, -1)] == [1, 1, 2, 2, 3, 4, 5]


def test_quantile_bands_interpolated_edges(spark):
    values = [10, 20, 20, 20, 30, 40, 50, 60, 70, 80, None]
    df = spark.createDataFrame([(f"p{i}", v) for i, v in enumerate(values)], "organisation_code string, imd19 int")
    by_code = {r.organisation_code: r.imd_quintile for r in banding.quantile_bands(df).collect()}
    ordered = [by_code[f"p{i}"] for i in range(len(values))]
    # pandas qcut gives the same bands for these values; NULL goes to band 3
    assert ordered == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5, 3]


def test_quantile_bands_equal_edges_fail(spark):
    df = spark.createDataFrame([(f"p{i}", 7) for i in range(6)], "organisation_code string, imd19 int")
    with pytest.raises(Exception, match="not unique"):
        banding.quantile_bands(df).collect()


def test_approx_quantile_bands_close_to_exact(spark):
    df = spark.createDataFrame([(f"p{i}", i) for i in range(1, 501)], "organisation_code string, imd19 int")
    exact = {r.organisation_code: r.imd_quintile for r in banding.quantile_bands(df).collect()}
    approx = {r.organisation_code: r.imd_quintile for r in banding.approx_quantile_bands(df).collect()}
    differ = [k for k in exact if exact[k] != approx[k]]
    assert len(differ) <= 4


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (6.0,), (None,)], "value double")
    assert [r.map_class for r in banding.equal_width_bins(df).collect()] == [1, 1, 2, 6, None]
    const = spark.createDataFrame([(2.0,), (2.0,)], "value double")
    assert {r.map_class for r in banding.equal_width_bins(const).collect()} == {1}


def _cohort(spark, rates):
    return spark.createDataFrame(
        [(f"P{i}", f"N{i}", r, 100 + i, 1) for i, r in enumerate(rates)],
        "practice_code string, practice_name string, items_per_1000 double, imd19 int, imd_quintile int",
    )


def test_zscore_outliers_upper_tail(spark):
    out = banding.zscore_outliers(_cohort(spark, [10.0] * 9 + [110.0])).collect()
    assert len(out) == 1 and math.isclose(out[0].z_score, 2.846, abs_tol=1e-3)
    assert banding.zscore_outliers(_cohort(spark, [110.0] * 9 + [10.0])).count() == 0
    assert banding.zscore_outliers(_cohort(spark, [5.0] * 4)).count() == 0
    kept = banding.exclude_outliers(_cohort(spark, [10.0] * 9 + [110.0]))
    assert kept.count() == 9


def test_with_fallback_all_or_nothing(spark):
    schema = "station string, pollutant string, year int, month int, mean_concentration double"
    primary = spark.createDataFrame([("S", "NO2", 2024, 1, 1.0)], schema)
    fallback = spark.createDataFrame([("F", "NO2", 2024, 1, 2.0), ("F", "PM25", 2024, 1, 3.0)], schema)
    one = linkage.with_fallback(primary, fallback).collect()
    assert [(r.station, r.is_synthetic) for r in one] == [("S", False)]
    empty = spark.createDataFrame([], schema)
    both = linkage.with_fallback(empty, fallback).collect()
    assert len(both) == 2 and all(r.is_synthetic for r in both)


def test_sensor_files_skip_unusable(spark):
    good = "a\nb\nc\nd\nDate,NO2,Status,Non-volatile PM2.5,S,PM2.5,S\n03-02-2024,10,V,1,V,2,V\n04-02-2024,15,V,1,V,4,V\n05-02-2024,No data,V,1,V,6,V\nEnd\n"
    # made-up station files for the test: a valid one, an empty one, an HTML error page, a one-column file
    files = spark.createDataFrame(
        [("S1_2024.csv", good), ("S2_2024.csv", ""), ("S3_2024.csv", "<!DOCTYPE html>\n<html></html>"), ("S4_2024.csv", "a\nb\nc\nd\nDate\n01-01-2024\n")],
        "file_name string, body string",
    )
    usable = sensors.usable_files(files)
    assert [r.file_name for r in usable.collect()] == ["S1_2024.csv"]
    chosen = {r.pollutant: r.column_name for r in sensors.resolve_measures(usable).collect()}
    assert chosen == {"NO2": "NO2", "PM25": "Non-volatile PM2.5"}
    means = {(r.pollutant, r.month): r.mean_concentration for r in sensors.station_monthly_means(files).collect()}
    assert means[("NO2", 2)] == 12.5


def test_regression_metrics(spark):
    from rxatlas.operators.ml import regression_metrics

    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert math.isclose(r.r2, 0.5) and math.isclose(r.mae_log, 1 / 3)


def test_match_report_counts(spark):
    df = spark.createDataFrame([Row(a=1, b=None), Row(a=None, b=None)], "a int, b int")
    got = {r.column_name: (r.total_rows, r.matched_rows, r.unmatched_rows) for r in aggregate.match_report(df, ["a", "b"]).collect()}
    assert got == {"a": (2, 1, 1), "b": (2, 0, 2)}


def test_lookup_key_expression(spark):
    df = spark.createDataFrame([("\tab1 2cd \n",)], "p string")
    assert df.select(lookup_key(F.col("p"))).first()[0] == "AB1 2CD"


def test_ntile_bands_fewer_rows_than_bands(spark):
    df = spark.createDataFrame([(i, f"a{i}", f"b{i}") for i in range(1, 4)], "imd19 int, lsoa11cd string, lsoa21cd string")
    got = {r.imd19: r.imd_quintile for r in banding.ntile_bands(df).collect()}
    assert [got[v] for v in (3, 2, 1)] == [1, 2, 3]


def test_band_trend_rounds_an_exact_tie_away_from_zero(spark):
    rates = [("a", 8.18), ("b", 8.19), ("c", 8.18), ("d", 8.19), ("e", None)]  # mean 8.185
    rows = spark.createDataFrame([(2025, 5, 4, p, r) for p, r in rates],
                                 "year int, month int, imd_quintile int, practice_code string, items_per_1000 double")
    for ordered in (rows, rows.orderBy(F.desc("items_per_1000"))):
        assert [tuple(r) for r in aggregate.monthly_band_trend(ordered).collect()] == [(2025, 5, 4, 5, 8.19)]


def test_rollup_shuffles_its_rows_once(spark):
    texts = ("practice_code", "practice_name", "postcode", "icb_name", "icb_code", "bnf_chemical_substance_code", "drug_category")
    schema = ", ".join(f"{c} string" for c in texts) + ", year int, month int, items long, nic double, actual_cost double"
    rest = ("ZZ1", "x", "x", "0403", "other", 2025, 1)
    rows = [("P1", "A", *rest, 1, 0.5, 1.0), ("P1", "A", *rest, 2, 0.5, 1.0), ("P1", "B", *rest, None, 0.5, 1.0), (None, None, *rest, 4, 0.5, 1.0)]
    rollup = aggregate.monthly_rollup(spark.createDataFrame(rows, schema))
    assert rollup._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r.practice_code: (r.practice_name, r["items"], r.nic, r.unique_substances) for r in rollup.collect()}
    assert got == {"P1": ("B", 3, 1.5, 1), None: (None, 4, 0.5, 1)}


def test_rollup_parts_do_not_depend_on_the_shuffle_partitions(spark):
    texts = ("practice_code", "practice_name", "postcode", "icb_name", "icb_code", "bnf_chemical_substance_code", "drug_category")
    schema = ", ".join(f"{c} string" for c in texts) + ", year int, month int, items long, nic double, actual_cost double"
    rows = [(f"P{i}", "A", "ZZ1", "x", "x", "0403", "other", 2025, 1, 1, 0.5, 1.0) for i in range(1000)]
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        parts = aggregate.monthly_rollup(spark.createDataFrame(rows, schema)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in parts) == 1000
    assert max(r["count"] for r in parts) < 50
