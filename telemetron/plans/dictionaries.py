"""Consistency between the readings table and the type / location dictionaries.

Inner joins in the rollups silently drop sensors unknown to a dictionary and
multiply rows for ids a dictionary holds more than once; these reports make
both visible.  Ids are compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.functions.readings import with_event_ms
from telemetron.sources.tables import read_table

UNKNOWN_SENSORS_SQL = """
SELECT s.id, s.n, d.id IS NOT NULL AS in_sensor_data, l.id IS NOT NULL AS in_sensor_location
FROM (SELECT id, count(*) AS n FROM sensors GROUP BY id) s
LEFT JOIN (SELECT DISTINCT id FROM sensor_data) d ON s.id = d.id
LEFT JOIN (SELECT DISTINCT id FROM sensor_location) l ON s.id = l.id
WHERE d.id IS NULL OR l.id IS NULL
"""

DICTIONARY_CONFLICTS_SQL = """
SELECT 'sensor_data' AS source, id, count(*) AS variants, sum(c)::BIGINT AS rows
FROM (SELECT id, type, description, count(*) AS c FROM sensor_data GROUP BY id, type, description)
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'sensor_location' AS source, id, count(*) AS variants, sum(c)::BIGINT AS rows
FROM (SELECT id, location, count(*) AS c FROM sensor_location GROUP BY id, location)
GROUP BY id HAVING count(*) > 1
"""

ORPHAN_DICTIONARY_ENTRIES_SQL = """
SELECT id, bool_or(sd) AS in_sensor_data, bool_or(sl) AS in_sensor_location FROM (
  SELECT id, true AS sd, false AS sl FROM sensor_data UNION ALL SELECT id, false, true FROM sensor_location)
WHERE id NOT IN (SELECT id FROM sensors WHERE id IS NOT NULL)
GROUP BY id
"""

SILENT_SENSORS_SQL = """
WITH ref AS (SELECT max(batch_id) AS r FROM sensors),
     last AS (SELECT id, max(CASE WHEN regexp_full_match(input_time, '[0-9]{1,13}')
                                  THEN CAST(rpad(input_time, 13, '0') AS BIGINT) END) AS last_event_ms
              FROM sensors GROUP BY id)
SELECT d.id, l.last_event_ms, (SELECT r FROM ref) - l.last_event_ms AS silent_ms
FROM (SELECT DISTINCT id FROM sensor_data) d LEFT JOIN last l ON d.id = l.id
WHERE l.last_event_ms IS NULL OR l.last_event_ms < (SELECT r FROM ref) - 86400000
"""


def _ids(df: DataFrame, flag: str) -> DataFrame:
    return df.select("id").distinct().withColumn(flag, F.lit(True))


def unknown_sensors(readings: DataFrame, sensor_data: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Reporting sensors missing from the type or the location dictionary."""
    counts = readings.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(_ids(sensor_data, "in_sensor_data"), "id", "left").join(
        _ids(sensor_location, "in_sensor_location"), "id", "left"
    )
    sd = F.coalesce(F.col("in_sensor_data"), F.lit(False))
    sl = F.coalesce(F.col("in_sensor_location"), F.lit(False))
    return joined.select("id", "n", sd.alias("in_sensor_data"), sl.alias("in_sensor_location")).where(
        ~F.col("in_sensor_data") | ~F.col("in_sensor_location")
    )


def _conflicts(df: DataFrame, source: str) -> DataFrame:
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    per_id = variants.groupBy("id").agg(F.count(F.lit(1)).alias("variants"), F.sum("c").alias("rows"))
    return per_id.where(F.col("variants") > 1).select(F.lit(source).alias("source"), "id", "variants", "rows")


def dictionary_conflicts(sensor_data: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Dictionary ids with more than one distinct row, per dictionary."""
    return _conflicts(sensor_data.select("id", "type", "description"), "sensor_data").unionByName(
        _conflicts(sensor_location.select("id", "location"), "sensor_location")
    )


def orphan_dictionary_entries(readings: DataFrame, sensor_data: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Dictionary ids that never appear in the readings table."""
    entries = sensor_data.select("id", F.lit(True).alias("sd"), F.lit(False).alias("sl")).unionByName(
        sensor_location.select("id", F.lit(False).alias("sd"), F.lit(True).alias("sl"))
    ).groupBy("id").agg(F.bool_or("sd").alias("in_sensor_data"), F.bool_or("sl").alias("in_sensor_location"))
    seen = readings.select("id").distinct()
    return entries.join(seen, "id", "left_anti")


def silent_sensors(readings: DataFrame, sensor_data: DataFrame, day_ms: int = 86_400_000) -> DataFrame:
    """Registered sensors without a reading in the last day before the newest ingest batch."""
    ref = readings.select(F.max("batch_id")).scalar()
    last = with_event_ms(readings).groupBy("id").agg(F.max("event_ms").alias("last_event_ms"))
    registered = sensor_data.select("id").distinct()
    joined = registered.join(last, "id", "left")
    return joined.where(
        F.col("last_event_ms").isNull() | (F.col("last_event_ms") < ref - F.lit(day_ms))
    ).select("id", "last_event_ms", (ref - F.col("last_event_ms")).alias("silent_ms"))


def run_unknown_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_sensors(*(read_table(spark, tables_dir, t) for t in ("sensors", "sensor_data", "sensor_location")))


def run_dictionary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary_conflicts(read_table(spark, tables_dir, "sensor_data"), read_table(spark, tables_dir, "sensor_location"))


def run_orphan_dictionary_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_dictionary_entries(*(read_table(spark, tables_dir, t) for t in ("sensors", "sensor_data", "sensor_location")))


def run_silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silent_sensors(read_table(spark, tables_dir, "sensors"), read_table(spark, tables_dir, "sensor_data"))
