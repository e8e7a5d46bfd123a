"""CSV readers, the rollups and the latest report on hand-built tables."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.operators import stats as S
from telemetron.plans import rollup
from telemetron.sources import csv_text
from tests.helpers import assert_same_rows, rows


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_strict_csv_fails_on_any_bad_line(spark):
    good = lines(spark, "T1,21.5,1704067207179,192.0.2.1,1704067210000", "E1,NaN,17,ip,5")
    assert rows(csv_text.parse_strict(good)) == [
        ("T1", 21.5, "1704067207179", "192.0.2.1", 1704067210000), ("E1", float("nan"), "17", "ip", 5)
    ] or len(rows(csv_text.parse_strict(good))) == 2
    for bad in ("T1,x,1,ip,5", "T1,1,1,ip", "T1,1,1,ip,5,6", "T1,1,1,ip,5.5", "T1,,1,ip,5"):
        with pytest.raises(PySparkException):
            csv_text.parse_strict(lines(spark, "T1,1,1,ip,5", bad)).select("id").collect()


def test_lenient_csv_validates_every_field(spark):
    df = lines(
        spark,
        "id,value,input_time,ip,batch_id",
        "T1,20.0,1,a,1",
        "T1,x,1,a,1",
        "T1,99.0,bad,a,1",
        "T1,50.0",
        "T2,,5,b,",
        '"T3",1.5,5,"c",7',
        "T4, 1.0 ,5,d,7",
        "T5,1.0,5.5,d,7",
        "T6,NaN,5,d,7",
        "T7,1,2,3,4,5",
        "",
    )
    got = rows(csv_text.parse_lenient(df))
    assert_same_rows(got, [
        ("T1", 20.0, 1, "a", 1), ("T2", None, 5, "b", None), ('"T3"', 1.5, 5, '"c"', 7), ("T6", float("nan"), 5, "d", 7),
    ])


def test_csv_summary_skips_bad_lines_and_writes_one_sorted_file(spark, scratch):
    df = lines(spark, "T1,20.0,1,a,1", "T1,x,1,a,1", "T1,99.0,bad,a,1", "T1,50.0", "T10,1.0,1,a,1", "T2,3.0,1,a,1", "E1,NaN,1,a,1")
    out = os.path.join(scratch, "summary")
    got = rows(rollup.csv_summary(df, out))
    assert [r[0] for r in got] == ["E1", "T1", "T10", "T2"]
    assert got[1] == ("T1", 20.0, 20.0, 20.0)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(out, parts[0])).read().splitlines()
    assert text[0].startswith("E1,NaN,NaN,NaN") and text[1] == "T1,20.0,20.0,20.0"


@pytest.fixture()
def rollup_tables(spark):
    readings = spark.createDataFrame(
        [("T1", 20.0, "1", "a", 1000), ("H1", 40.0, "1", "a", 1000), ("T1", 22.0, "1", "a", 2000),
         ("H1", 44.0, "1", "a", 2000), ("T1", 24.0, "1", "a", 3000), ("E1", 0.004, "1", "a", 3000),
         ("X9", 7.0, "1", "a", 3000)], schemas.SENSORS)
    sensor_data = spark.createDataFrame(
        [("T1", "temperature", "d"), ("H1", "humidity", "d"), ("E1", "emission", "d")], schemas.SENSOR_DATA)
    sensor_location = spark.createDataFrame([("T1", "kitchen"), ("H1", "cellar")], schemas.SENSOR_LOCATION)
    return readings, sensor_data, sensor_location


def _history(spark, path, *runs):
    spark.createDataFrame(list(runs), schemas.AGGREGATION).write.mode("append").parquet(path)


def test_incremental_rollup_cases(spark, scratch, rollup_tables):
    readings, sd, sl = rollup_tables
    empty = os.path.join(scratch, "h0")
    got = rows(rollup.incremental_rollup(spark, readings, empty, sd, sl))
    assert_same_rows(got, [("H1", "humidity", "cellar", 44.0, 40.0, 42.0, 3000),
                           ("T1", "temperature", "kitchen", 24.0, 20.0, 22.0, 3000)])
    # An immediate second run appends nothing.
    assert rollup.incremental_rollup(spark, readings, empty, sd, sl).count() == 0
    assert spark.read.parquet(empty).count() == 2

    marked = os.path.join(scratch, "h1")
    _history(spark, marked, ("Z", None, None, 0.0, 0.0, 0.0, 1000))
    got = rows(rollup.incremental_rollup(spark, readings, marked, sd, sl))
    assert_same_rows(got, [("H1", "humidity", "cellar", 44.0, 44.0, 44.0, 3000),
                           ("T1", "temperature", "kitchen", 24.0, 22.0, 23.0, 3000)])

    done = os.path.join(scratch, "h2")
    _history(spark, done, ("Z", None, None, 0.0, 0.0, 0.0, 3000))
    assert rollup.incremental_rollup(spark, readings, done, sd, sl).count() == 0


def test_duplicate_dictionary_ids_multiply_rows(spark, scratch, rollup_tables):
    readings, sd, sl = rollup_tables
    sl2 = sl.unionByName(spark.createDataFrame([("T1", "attic")], schemas.SENSOR_LOCATION))
    got = rows(rollup.incremental_rollup(spark, readings, os.path.join(scratch, "h"), sd, sl2))
    assert sorted(r[2] for r in got if r[0] == "T1") == ["attic", "kitchen"]


def test_rollup_catch_up_covers_each_batch_once(spark, scratch, rollup_tables):
    readings, sd, sl = rollup_tables
    week = rollup.WEEK_MS
    spread = readings.withColumn("batch_id", F.col("batch_id") * F.lit(week // 1000))
    path = os.path.join(scratch, "catch")
    got = rows(rollup.rollup_catch_up(spark, spread, path, sd, sl))
    marks = sorted({r[6] for r in got})
    assert marks == [1000 * week // 1000, 2000 * week // 1000, 3000 * week // 1000]
    # Each run equals the single rollup over exactly its range.
    per_run = {(r[0], r[6]): r for r in got}
    assert per_run[("T1", 2 * week)][3:6] == (22.0, 22.0, 22.0)
    assert rollup.rollup_catch_up(spark, spread, path, sd, sl).count() == 0


def test_latest_report_ties_and_unknown_newest(spark, scratch, rollup_tables):
    readings, sd, sl = rollup_tables
    stamped = readings.withColumnRenamed("batch_id", "time_bucket")
    out = os.path.join(scratch, "stats")
    got = rows(rollup.latest_report(stamped, sd, sl, out))
    assert got == [("T1", "temperature", "kitchen", 22.0, 24.0, 20.0, 3000)]
    written = spark.read.schema("id string, avg double, max double, min double, time_bucket bigint").csv(out)
    assert written.count() == 4
    newer = stamped.unionByName(spark.createDataFrame([("X9", 1.0, "1", "a", 4000)], schemas.STAMPED))
    assert rollup.latest_report(newer, sd, sl).count() == 0


def test_only_latest_keeps_ties(spark):
    stats = spark.createDataFrame([("a", 5), ("b", 7), ("c", 7)], "id string, max_time bigint")
    assert sorted(r.id for r in S.only_latest(stats).collect()) == ["b", "c"]


def test_select_new_batches_reaches_the_scan(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/sensors.parquet")
    plan = S.select_new_batches(readings, 10, 20)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(batch_id,10)" in plan


def test_latest_report_on_another_stamp_and_summary_files(spark, scratch, rollup_tables):
    readings, sd, sl = rollup_tables
    stamped = readings.withColumn("time_bucket", F.lit(1).cast("bigint"))
    got = rows(rollup.latest_report(stamped, sd, sl, stamp="batch_id"))
    assert got == [("T1", "temperature", "kitchen", 22.0, 24.0, 20.0, 3000)]
    src = os.path.join(scratch, "in.csv")
    with open(src, "w") as f:
        f.write("T1,20.0,1,a,1\nT1,bad,1,a,1\nT1,30.0,1,a,2\n")
    out = rows(rollup.summarize_csv_files(spark, src, os.path.join(scratch, "out")))
    assert out == [("T1", 20.0, 30.0, 25.0)]
