"""Room climate: temperature readings paired with the humidity of the same room at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetron.functions.readings import with_event_ms, with_kind
from telemetron.operators.sequence import chunk_of
from telemetron.plans.checks import _EVENT_MS, KIND_SQL, NAN_SQL
from telemetron.sources.tables import read_table


def room_climate(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Every temperature reading with the latest humidity reading of its room that isn't later.

    Of humidity readings of one moment the smallest id's counts, then its
    greatest value.  ``age_ms`` is how much older the humidity is; without any,
    it and the humidity's columns are null.  Exact copies of a reading count
    once, and a sensor listed in several rooms counts in each.

    A room's readings are ordered hour by hour, so that a busy room is spread
    over many tasks; only each hour's last humidity is carried on to later hours.
    """
    timed = with_kind(with_event_ms(readings.dropDuplicates())).where(
        "event_ms is not null and not isnan(value) and kind in ('temperature', 'humidity')")
    rooms = locations.select("id", "location").dropna().distinct()
    placed = timed.join(rooms, "id").select("location", "id", "event_ms", "value", "kind", chunk_of(F.col("event_ms")).alias("hour"))

    moment = ("location", "hour", "event_ms")
    first = F.min(F.struct("id", (-F.col("value")).alias("negated"))).alias("first")
    humid = placed.where("kind = 'humidity'").groupBy(*moment).agg(first).select(
        *moment, F.struct(F.col("event_ms").alias("at"), F.col("first.id"), (-F.col("first.negated")).alias("value")).alias("humid"))
    warm = placed.where("kind = 'temperature'").select(*moment, "id", F.col("value").alias("temperature"))

    # Within the hour; humidity stands before the temperatures of the same moment.
    within = Window.partitionBy("location", "hour").orderBy("event_ms", F.col("humid").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = warm.unionByName(humid, allowMissingColumns=True).withColumn("latest", F.last("humid", ignorenulls=True).over(within))
    # From earlier hours: one row for each hour of a room.
    hours = warm.select("location", "hour").distinct().unionByName(
        humid.groupBy("location", "hour").agg(F.max("humid").alias("humid")), allowMissingColumns=True).groupBy("location", "hour").agg(
        F.max("humid").alias("humid"))
    earlier = Window.partitionBy("location").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("location", "hour", F.last("humid", ignorenulls=True).over(earlier).alias("carried"))
    partner = F.coalesce("latest", "carried")
    return both.where("humid is null").join(carried, ["location", "hour"]).withColumn("partner", partner).select(
        "location", "id", "event_ms", "temperature", F.col("partner.id").alias("humidity_id"), F.col("partner.value").alias("humidity"),
        (F.col("event_ms") - F.col("partner.at")).alias("age_ms"))


def run_room_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return room_climate(read_table(spark, tables_dir, "sensors"), read_table(spark, tables_dir, "sensor_location"))


# The same result in SQL, for testing.
ROOM_CLIMATE_SQL = f"""
WITH r AS (SELECT DISTINCT id, value, input_time, ip, batch_id, {_EVENT_MS} AS ms, {KIND_SQL} AS kind FROM sensors),
 p AS (SELECT location, id, ms, value, kind FROM r JOIN (SELECT DISTINCT id, location FROM sensor_location WHERE location IS NOT NULL) USING (id)
       WHERE ms IS NOT NULL AND NOT {NAN_SQL.format(v="value")}),
 h AS (SELECT location, ms, id, value FROM p WHERE kind = 'humidity' QUALIFY row_number() OVER (PARTITION BY location, ms ORDER BY id, value DESC) = 1)
SELECT t.location, t.id, t.ms AS event_ms, t.value AS temperature, h.id AS humidity_id, h.value AS humidity, t.ms - h.ms AS age_ms
FROM (SELECT * FROM p WHERE kind = 'temperature') t ASOF LEFT JOIN h ON t.location = h.location AND t.ms >= h.ms
"""
