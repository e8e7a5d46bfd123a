"""Expiry of old readings and late registrations: hand-made cases, stops and second runs."""

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.functions.timefmt import MS_PER_DAY, utc_date
from telemetron.plans import retention as R
from telemetron.plans import rollup
from tests.helpers import assert_same_rows, rows

NAN = float("nan")


@pytest.fixture()
def readings(spark, scratch):
    """A catalog table of made-up readings on days 100 to 109, partitioned by day and batch."""
    name = f"readings_{uuid.uuid4().hex[:8]}"
    data = [("T1", float(day), "1", "ip", day * MS_PER_DAY + hour * 3_600_000 + 5) for day in range(100, 110) for hour in (0, 0, 7)]
    table = spark.createDataFrame([*data, ("t1", NAN, "1", "ip", 100 * MS_PER_DAY)], schemas.SENSORS).withColumn("day", utc_date(F.col("batch_id")))
    table.write.partitionBy("day", "batch_id").option("path", os.path.join(scratch, "readings")).saveAsTable(name)
    return name


def rollups(spark, day):
    return spark.createDataFrame([(day * MS_PER_DAY + 9,)] if day else [], "batch_id bigint")


def kept_days(spark, table):
    return {r[0]: r[1] for r in spark.table(table).groupBy(F.datediff("day", F.lit("1970-01-01"))).count().collect()}


def test_expired_days_become_hourly_statistics(spark, readings, scratch):
    history = os.path.join(scratch, "history")
    assert R.expire_readings(spark, readings, rollups(spark, None), history, keep_days=3).count() == 0
    assert R.expire_readings(spark, readings, rollups(spark, 102), history, keep_days=3).count() == 5
    assert kept_days(spark, readings) == {day: 3 for day in range(102, 110)}  # days 102 on may still be rolled up
    assert R.expire_readings(spark, readings, rollups(spark, 109), history, keep_days=3).count() == 8
    assert kept_days(spark, readings) == {day: 3 for day in range(106, 110)}
    assert R.expire_readings(spark, readings, rollups(spark, 109), history, keep_days=3).count() == 0
    stored = R.read_hourly_history(spark, history)
    assert stored.agg(F.sum("n")).first()[0] == 31 - 12
    first = datetime(1970, 4, 11)
    assert_same_rows(rows(stored.where(F.col("hour") < F.lit(datetime(1970, 4, 12)))), [
        (first, "T1", 2, 100.0, 100.0, 100.0), (first, "t1", 1, NAN, NAN, NAN), (first.replace(hour=7), "T1", 1, 100.0, 100.0, 100.0)])


def test_stops_neither_lose_nor_double_readings(spark, readings, scratch, monkeypatch):
    history = os.path.join(scratch, "history")
    with monkeypatch.context() as stop:  # before anything is taken out of the table
        stop.setattr(R, "drop_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            R.expire_readings(spark, readings, rollups(spark, 109), history, keep_days=3)
    partition = next(r[0] for r in spark.sql(f"SHOW PARTITIONS {readings}").collect() if "1970-04-12" in r[0])
    day, batch = partition.split("/")  # half of a day is gone already
    spark.sql(f"ALTER TABLE {readings} DROP PARTITION (day = '{day[4:]}', batch_id = {batch[9:]})")
    run, = os.listdir(history)
    assert R.expire_readings(spark, readings, rollups(spark, 109), history, keep_days=3).count() == 0
    assert kept_days(spark, readings) == {day: 3 for day in range(106, 110)}
    assert os.listdir(history) == [run] and R.read_hourly_history(spark, history).agg(F.sum("n")).first()[0] == 19


def test_late_registrations_are_added_once(spark, scratch):
    history = os.path.join(scratch, "history")
    stamps = (5, 3 * MS_PER_DAY, 3 * MS_PER_DAY + 1, 40 * MS_PER_DAY)  # runs after the second and the third
    sensors = spark.createDataFrame([(i, v, "1", "ip", s) for i in ("T1", "T2", "t2", "T3") for v, s in zip((1.0, 2.0, NAN, 9.0), stamps, strict=True)], schemas.SENSORS)
    past = [("T1", "temperature", "hall", 2.0, 1.0, 1.5, stamps[1]), ("T3", "old", "old", 0.0, 0.0, 0.0, stamps[1]), ("T3", "old", "old", 0.0, 0.0, 0.0, stamps[2])]
    spark.createDataFrame(past, schemas.AGGREGATION).write.parquet(history)
    types = spark.createDataFrame([("T1", "temperature", ""), ("T2", "temperature", ""), ("T2", None, ""), ("T3", "x", "")], schemas.SENSOR_DATA)
    places = spark.createDataFrame([("T1", "hall"), ("T2", "attic"), ("T3", "y"), ("t2", "z")], schemas.SENSOR_LOCATION)
    added = rollup.rollup_late_registrations(spark, sensors, history, types, places)
    expected = [("T1", "temperature", "hall", NAN, NAN, NAN, stamps[2])] + [
        ("T2", kind, "attic", *stats) for kind in ("temperature", None) for stats in ((2.0, 1.0, 1.5, stamps[1]), (NAN, NAN, NAN, stamps[2]))]
    assert_same_rows(rows(added), expected)
    assert rollup.rollup_late_registrations(spark, sensors, history, types, places).count() == 0
    assert_same_rows(rows(spark.read.schema(schemas.AGGREGATION).parquet(history)), past + expected)
