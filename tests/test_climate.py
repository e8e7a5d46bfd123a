"""Temperature readings paired with the humidity of their room: hand-worked cases and the same result in SQL."""

from telemetron import schemas
from telemetron.plans import climate
from tests.helpers import assert_same_rows, duck, rows

HOUR = 3_600_000
START = 1_750_000_000_000 // HOUR * HOUR


def test_latest_humidity_of_the_room(spark):
    # Made-up readings: (id, milliseconds after the start of an hour, value).
    data = [("T1", 5, 20.0), ("T1", 5, 20.0), ("H2", 10, 40.0), ("H1", 10, 41.0), ("H1", 10, 43.0), ("T1", 10, 21.0),
            ("T1", 5 * HOUR, 22.0), ("H1", 5 * HOUR + 1, 50.0), ("H3", 11, 60.0), ("T9", 20, 1.0), ("H1", 12, float("nan"))]
    readings = spark.createDataFrame([(i, v, str(START + t), "ip", 1) for i, t, v in data], schemas.SENSORS)
    places = [("T1", "a"), ("T1", "a"), ("T1", "b"), ("H1", "a"), ("H2", "a"), ("H3", "b"), ("T9", None)]
    got = climate.room_climate(readings, spark.createDataFrame(places, "id string, location string"))
    assert_same_rows(rows(got), [
        ("a", "T1", START + 5, 20.0, None, None, None), ("a", "T1", START + 10, 21.0, "H1", 43.0, 0),
        ("a", "T1", START + 5 * HOUR, 22.0, "H1", 43.0, 5 * HOUR - 10),
        ("b", "T1", START + 5, 20.0, None, None, None), ("b", "T1", START + 10, 21.0, None, None, None),
        ("b", "T1", START + 5 * HOUR, 22.0, "H3", 60.0, 5 * HOUR - 11)])


def test_room_climate_equals_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same_rows(rows(climate.run_room_climate(spark, folder)), duck(folder).execute(climate.ROOM_CLIMATE_SQL).fetchall())
