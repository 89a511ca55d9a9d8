"""A stream that is stopped and started again ends with the rows of one batch run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rxatlas.operators.aggregate import monthly_rollup
from rxatlas.operators.prepare import build_fact
from rxatlas.schemas import PRESCRIPTION_SCHEMA, conform
from rxatlas.session import OPEN_PARTITIONS, partition_writer_session, scratch_path
from rxatlas.streaming import rollup, sensors
from rxatlas.streaming.extracts import land_region_rows
from tests.oracle import assert_same_rows


def _finish(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_rollup_continues_after_a_restart_with_late_rows(spark, sf001):
    source, table, checkpoint = (scratch_path(spark, f"test-rollup-{n}") for n in ("source", "table", "checkpoint"))
    rows = conform(spark.read.parquet(f"{sf001}/prescriptions.parquet"), PRESCRIPTION_SCHEMA)
    half = F.pmod(F.xxhash64("practice_code", "bnf_chemical_substance_code", "items"), F.lit(2))
    for part in (0, 1):  # every month has rows in both parts
        rows.where(half == part).coalesce(1).write.mode("append").parquet(source)
        _finish(rollup.maintain_rollup(spark, source, table, checkpoint))
    _finish(rollup.maintain_rollup(spark, source, table, checkpoint))  # nothing new

    # money sums may differ in their last digits with the order of the rows
    expected = monthly_rollup(build_fact(rows))
    got = rollup.read_rollup(spark, table).select(*expected.columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_station_means_continue_after_a_restart(spark):
    source, table, checkpoint = (scratch_path(spark, f"test-means-{n}") for n in ("source", "table", "checkpoint"))
    folder = source.removeprefix("file:")
    os.makedirs(folder)
    # made-up station files for the test
    for name, lines in (("S1_2024", "03-02-2024,10,V\n04-02-2024,15,V"), ("S1_2025", "05-02-2024,20,V\n01-03-2024,7,V")):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(f"a\nb\nc\nd\nDate,NO2,Status\n{lines}\nEnd\n")
        _finish(sensors.maintain_station_means(spark, source, table, checkpoint))
    means = {(r.station, r.month): r.mean_concentration for r in sensors.read_station_means(spark, table).collect()}
    assert means == {("S1", 2): 15.0, ("S1", 3): 7.0}


def test_station_files_that_are_there_arrive_in_one_batch(spark):
    source, table, checkpoint = (scratch_path(spark, f"test-batch-{n}") for n in ("source", "table", "checkpoint"))
    folder = source.removeprefix("file:")
    os.makedirs(folder)
    for i in range(12):  # made-up station files for the test
        with open(f"{folder}/S{i}_2024.csv", "w") as file:
            file.write("a\nb\nc\nd\nDate,NO2,Status\n03-02-2024,10,V\nEnd\n")
    query = sensors.maintain_station_means(spark, source, table, checkpoint)
    _finish(query)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [12]
    assert sensors.read_station_means(spark, table).count() == 12


def test_landing_stream_sorts_no_rows_and_leaves_settings_alone(spark):
    before = spark.conf.get(OPEN_PARTITIONS)
    own = partition_writer_session(spark)
    assert int(own.conf.get(OPEN_PARTITIONS)) > 0
    assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert spark.conf.get(OPEN_PARTITIONS) == before

    source, sink, checkpoint = (scratch_path(spark, f"test-land-{n}") for n in ("source", "sink", "checkpoint"))
    row = spark.createDataFrame([("E1", "Q9M"), ("E2", "Q9M"), ("E2", "XXX")], "extract_name string, icb_code string")
    rows = row.select(*[F.col(f.name) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PRESCRIPTION_SCHEMA])
    rows.write.parquet(source)
    query = land_region_rows(spark, source, sink, checkpoint, ["q9m"])
    _finish(query)
    assert query._jsq.sparkSession().conf().get(OPEN_PARTITIONS) == own.conf.get(OPEN_PARTITIONS)
    assert sorted(r.extract_name for r in spark.read.parquet(sink).collect()) == ["E1", "E2"]
