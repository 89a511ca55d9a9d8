"""Readers, landing and sinks round-trip through fresh folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rxatlas.plans.inputs import Inputs
from rxatlas.schemas import ATLAS_SCHEMA
from rxatlas.session import scratch_path
from rxatlas.sources import features, sinks


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def test_feature_records_empty_is_error(spark):
    folder = _local(scratch_path(spark, "test-json"))
    os.makedirs(folder)
    with open(os.path.join(folder, "d.json"), "w") as fh:
        fh.write('{"features": []}')
    with pytest.raises(ValueError):
        features.read_feature_records(spark, folder)


def test_replace_table_keeps_old_rows_on_failure(spark):
    root = scratch_path(spark, "test-replace")
    sinks.replace_table(spark, spark.range(3), "t_replace", root)
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        sinks.replace_table(spark, bad, "t_replace", root)
    assert spark.table("t_replace").count() == 3
    sinks.replace_table(spark, spark.range(7), "t_replace", root)
    assert spark.table("t_replace").count() == 7


def test_replaced_table_exists_at_every_moment(spark, monkeypatch):
    root = scratch_path(spark, "test-it's-moved")
    assert sinks.replace_table(spark, spark.range(3), "t_moved", root).count() == 3
    run, statements = spark.sql, []
    monkeypatch.setattr(spark, "sql", lambda text, *args, **kwargs: statements.append(text) or run(text, *args, **kwargs))
    assert sinks.replace_table(spark, spark.range(7), "t_moved", root).count() == 7
    wider = spark.range(2).withColumn("name", F.lit("x"))
    assert sinks.replace_table(spark, wider, "t_moved", root).columns == ["id", "name"]
    assert len(statements) == 2 and all(s.startswith("CREATE OR REPLACE VIEW") for s in statements)


def test_serving_read_of_absent_table_is_empty(spark):
    df = sinks.read_serving_table(spark, scratch_path(spark, "absent"), ATLAS_SCHEMA)
    assert df.count() == 0 and df.columns == ATLAS_SCHEMA.fieldNames()


KEYS = ["year", "month", "k"]


def merged_rows(spark, path):
    return sorted(((r.year, r.month, r.k, r.v) for r in sinks.read_merged(spark, path).collect()), key=str)


def test_merge_replaces_and_inserts(spark):
    path, schema = scratch_path(spark, "test-merge"), "year int, month int, k string, v int"
    target = spark.createDataFrame([(2024, 1, "a", 1), (2024, 1, "b", 2), (2024, 2, "a", 3), (2024, None, None, 4)], schema)
    source = spark.createDataFrame([(2024, 1, "a", 10), (2024, 3, "c", 30)], schema)
    with pytest.raises(FileNotFoundError):
        sinks.read_merged(spark, path)
    sinks.merge_into_path(spark, path, target, KEYS, ["year", "month"])
    for _ in range(2):
        sinks.merge_into_path(spark, path, source, KEYS, ["year", "month"])
        want = [(2024, 1, "a", 10), (2024, 1, "b", 2), (2024, 2, "a", 3), (2024, 3, "c", 30), (2024, None, None, 4)]
        assert merged_rows(spark, path) == sorted(want, key=str)
    sinks.merge_into_path(spark, path, source.limit(0), KEYS, ["year", "month"])
    assert len(merged_rows(spark, path)) == 5


def test_failed_merge_leaves_the_old_rows(spark, monkeypatch):
    path, schema = scratch_path(spark, "test-failed-merge"), "year int, month int, k string, v int"
    sinks.merge_into_path(spark, path, spark.createDataFrame([(2024, m, "a", m) for m in range(1, 5)], schema), KEYS, ["year", "month"])
    before = merged_rows(spark, path)
    updates = spark.createDataFrame([(2024, m, "a", -m) for m in range(1, 5)], schema)
    broken = updates.withColumn("v", F.when(F.col("month") == 3, F.raise_error(F.lit("lost"))).otherwise(F.col("v")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        sinks.merge_into_path(spark, path, broken, KEYS, ["year", "month"])
    assert merged_rows(spark, path) == before

    def stopped(*args):
        raise RuntimeError("stopped")

    for step in ("_partition_folders", "_version_path"):  # after the new partitions are written, and before the manifest is
        with monkeypatch.context() as patch:
            patch.setattr(sinks, step, stopped)
            with pytest.raises(RuntimeError, match="stopped"):
                sinks.merge_into_path(spark, path, updates, KEYS, ["year", "month"])
        assert merged_rows(spark, path) == before
    sinks.merge_into_path(spark, path, updates, KEYS, ["year", "month"])
    assert merged_rows(spark, path) == sorted(((2024, m, "a", -m) for m in range(1, 5)), key=str)


def test_sensor_directory_reads_whole_files(spark):
    from rxatlas.operators.sensors import station_monthly_means
    from rxatlas.sources.sensors import read_sensor_directory

    folder = _local(scratch_path(spark, "test-sensors"))
    os.makedirs(folder)
    # made-up station file for the test
    body = "a\nb\nc\nd\nDate,NO2,Status\n03-02-2024,10,V\n04-02-2024,15,V\nEnd\n"
    with open(os.path.join(folder, "S1_2024.csv"), "w") as fh:
        fh.write(body)
    files = read_sensor_directory(spark, folder)
    assert [(r.file_name, r.body) for r in files.collect()] == [("S1_2024.csv", body)]
    assert station_monthly_means(files).first().mean_concentration == 12.5
