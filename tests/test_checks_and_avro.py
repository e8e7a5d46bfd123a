"""Sensor kinds, seasons, ranges, routing, time buckets and Avro datums."""

import struct

import pytest
from pyspark.sql import functions as F
from telemetron.functions import sensors as SN
from telemetron.functions import timefmt as TF
from telemetron.operators import messages as M
from telemetron.plans import publishing
from tests.helpers import rows


def test_classify_ids(spark):
    df = spark.createDataFrame([(i,) for i in ["T12", "HT2", "t1", " T5 ", "X9", "", "E007", "T" + "9" * 30, "T1\n", "H3​"]], "id string")
    got = {r.id: (r.k, r.o) for r in df.select("id", SN.sensor_kind(F.col("id")).alias("k"), SN.sensor_ordinal(F.col("id")).alias("o")).collect()}
    assert got["T12"] == ("temperature", 12) and got["E007"] == ("emission", 7)
    for bad in ["HT2", "t1", " T5 ", "X9", "", "T" + "9" * 30, "T1\n", "H3​"]:
        assert got[bad] == (None, None)


def test_seasons(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12]
    df = spark.createDataFrame([(m,) for m in months], "m int")
    got = [r.s for r in df.select(TF.season_of_month(F.col("m")).alias("s")).collect()]
    assert got == ["winter", "spring", "spring", "summer", "summer", "autumn", "autumn", "winter"]


@pytest.mark.parametrize("kind,value,in_range,on_grid", [
    ("temperature", 24.0, True, True), ("temperature", 24.01, False, True), ("temperature", 16.99, False, True),
    ("humidity", 44.0, True, True), ("humidity", 45.0, False, True), ("humidity", 40.5, True, False),
    ("emission", 0.008, True, True), ("emission", 0.009, False, True), ("emission", 0.0045, True, False),
    ("temperature", float("nan"), False, False),
])
def test_winter_ranges(spark, kind, value, in_range, on_grid):
    df = spark.createDataFrame([(kind, "winter", value)], "kind string, season string, value double")
    cols = SN.ranges_columns(F.col("value"), F.col("kind"), F.col("season"))
    r = df.select(cols["in_range"].alias("i"), cols["on_grid"].alias("g")).first()
    assert (r.i, r.g) == (in_range, on_grid)


def test_unknown_kind_or_season_gives_nulls(spark):
    df = spark.createDataFrame([(None, "winter", 1.0), ("temperature", None, 1.0)], "kind string, season string, value double")
    cols = SN.ranges_columns(F.col("value"), F.col("kind"), F.col("season"))
    assert [tuple(r) for r in df.select(*cols.values()).collect()] == [(None,) * 4] * 2


def test_routes(spark):
    df = spark.createDataFrame([(i,) for i in ["T1", "HT2", "t1", "E1", "", " T5 "]], "id string")
    assert [r.route for r in M.route_readings(df).collect()] == ["temperature", "temperature", "rest", "rest", "rest", "temperature"]


def test_time_buckets(spark):
    df = spark.createDataFrame([(1704070799999,), (1704070800000,)], "time_bucket bigint")
    assert [(r.dateid, r.batchId) for r in M.assign_time_buckets(df).collect()] == [
        ("2024-01-01-00", 28401179), ("2024-01-01-01", 28401180)]


def test_event_time_padding(spark):
    df = spark.createDataFrame([("1704067207179",), ("170406720712",), ("17040672071",), ("bad",), ("",)], "t string")
    got = [r.ms for r in df.select(TF.reading_event_ms(F.col("t")).alias("ms")).collect()]
    assert got == [1704067207179, 1704067207120, 1704067207100, None, None]


GOLDEN = "045431" "0000000000803540" "1a31373034303637323037313739" "123139322e302e322e31" "a0ec90a59863"


def read_datum(b: bytes):
    """Decodes one datum of the sensor record (a reader written for the test)."""
    pos = 0

    def varint():
        nonlocal pos
        shift = result = 0
        while True:
            byte = b[pos]
            pos += 1
            result |= (byte & 0x7F) << shift
            shift += 7
            if not byte & 0x80:
                return (result >> 1) ^ -(result & 1)

    def string():
        nonlocal pos
        n = varint()
        s = b[pos:pos + n].decode("utf-8")
        pos += n
        return s

    id_ = string()
    (value,) = struct.unpack("<d", b[pos:pos + 8])
    pos += 8
    out = (id_, value, string(), string(), varint())
    assert pos == len(b)
    return out


def test_export_avro_over_table(spark, sf0001):
    out = publishing.run_export_avro(spark, sf0001)
    for r in out.collect():
        assert read_datum(bytes(r.avro)) == (r.id, r.value, r.input_time, r.ip, r.time_bucket) or r.value != r.value


def test_no_python_in_decode_plan(spark, sf0001):
    df = M.decode_gateway_messages(spark.read.parquet(f"{sf0001}/messages.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert rows(df.limit(1))


def test_ranges_table_gives_the_same_checks(spark, sf0001):
    from telemetron.plans import checks

    readings = spark.read.parquet(f"{sf0001}/sensors.parquet")
    by_expr = checks.check_ranges(readings)
    by_table = checks.check_ranges(readings, checks.comfort_ranges_table(spark))
    assert sorted(map(tuple, by_expr.collect()), key=repr) == sorted(map(tuple, by_table.collect()), key=repr)
    assert "BroadcastHashJoin" in by_table._jdf.queryExecution().executedPlan().toString()


def test_time_buckets_in_another_zone(spark):
    df = spark.createDataFrame([(1704070799999,)], "time_bucket bigint")
    r = M.assign_time_buckets(df, tz="Europe/Kyiv").first()
    assert (r.dateid, r.batchId) == ("2024-01-01-02", 28401179)
