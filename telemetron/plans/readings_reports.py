"""Reports over the readings table (``sensors``): per address, per batch, per day, per group.

Every report is a single declarative plan of partial/final aggregates; hot
sensors are reduced map-side before any shuffle.  ``*_SQL`` constants state
the same results in SQL over the tables by name, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetron.functions import timefmt as TF
from telemetron.functions.readings import with_event_ms, with_kind, with_season
from telemetron.operators import stats as S
from telemetron.sources.tables import read_table

# SQL fragment: event time of a stored reading, in DuckDB.
EVENT_MS_SQL = "CASE WHEN regexp_full_match(input_time, '[0-9]{1,13}') THEN CAST(rpad(input_time, 13, '0') AS BIGINT) END"

SENSOR_STATS_SQL = "SELECT id, max(value) AS max, min(value) AS min, avg(value) AS avg FROM sensors GROUP BY id"

CLIENT_ADDRESS_STATS_SQL = """
SELECT ip, count(*) AS n, count(DISTINCT id) AS sensors, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM sensors GROUP BY ip
"""

SENSOR_ADDRESS_CHANGES_SQL = """
WITH pairs AS (SELECT id, ip, count(*) AS n, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
               FROM sensors GROUP BY id, ip),
     per_id AS (SELECT id, count(*) AS addresses FROM pairs GROUP BY id HAVING count(*) > 1)
SELECT p.id, p.ip, a.addresses, p.n, p.first_batch_id, p.last_batch_id FROM pairs p JOIN per_id a USING (id)
"""

PER_BATCH_STATS_SQL = """
SELECT batch_id, id, count(*) AS n, max(value) AS max, min(value) AS min, avg(value) AS avg
FROM sensors GROUP BY batch_id, id
"""

DAILY_SENSOR_STATS_SQL = f"""
SELECT CAST(epoch_ms(ms) AS DATE) AS day, id, count(*) AS n, max(value) AS max, min(value) AS min, avg(value) AS avg
FROM (SELECT *, {EVENT_MS_SQL} AS ms FROM sensors) WHERE ms IS NOT NULL GROUP BY 1, 2
"""

BATCH_LATENCY_SQL = f"""
SELECT batch_id, count(*) AS n, min(batch_id - ms) AS min_delay_ms, max(batch_id - ms) AS max_delay_ms,
       avg(batch_id - ms) AS avg_delay_ms, count(*) FILTER (WHERE batch_id - ms > 60000) AS late
FROM (SELECT *, {EVENT_MS_SQL} AS ms FROM sensors) WHERE ms IS NOT NULL GROUP BY batch_id
"""

REPLAYED_BATCHES_SQL = """
WITH g AS (SELECT batch_id, count(*) AS c FROM sensors GROUP BY batch_id, id, value, input_time, ip)
SELECT batch_id, sum(c)::BIGINT AS n, count(*) AS distinct_rows, (sum(c) - count(*))::BIGINT AS extra
FROM g GROUP BY batch_id HAVING max(c) > 1
"""

ROLLUP_HISTORY_AUDIT_SQL = """
WITH r AS (SELECT batch_id, sum(c)::BIGINT AS rows, count(*) AS distinct_rows
           FROM (SELECT batch_id, count(*) AS c FROM aggregation GROUP BY ALL_COLUMNS) GROUP BY batch_id),
     s AS (SELECT batch_id, count(*) AS sensors, count(*) FILTER (WHERE c > 1) AS multi
           FROM (SELECT batch_id, id, count(*) AS c FROM aggregation GROUP BY batch_id, id) GROUP BY batch_id)
SELECT batch_id, rows, sensors, multi, rows - distinct_rows AS repeated,
       lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id
FROM r JOIN s USING (batch_id)
""".replace("GROUP BY ALL_COLUMNS", "GROUP BY id, type, location, max, min, avg, batch_id")

STATS_BY_LOCATION_SQL = """
SELECT l.location, d.type, count(DISTINCT s.id) AS sensors, count(*) AS n,
       max(s.value) AS max, min(s.value) AS min, avg(s.value) AS avg
FROM sensors s JOIN sensor_data d ON s.id = d.id JOIN sensor_location l ON s.id = l.id
GROUP BY l.location, d.type
"""

_NAN = "lower(CAST(value AS VARCHAR)) IN ('nan', '-nan')"
_KIND = """CASE WHEN regexp_full_match(id, '[TEH][0-9]+') AND TRY_CAST(substr(id, 2) AS BIGINT) IS NOT NULL
  THEN CASE substr(id, 1, 1) WHEN 'T' THEN 'temperature' WHEN 'E' THEN 'emission' ELSE 'humidity' END END"""
_SEASON = """CASE WHEN m IN (3, 4, 5) THEN 'spring' WHEN m IN (6, 7, 8) THEN 'summer'
  WHEN m IN (9, 10, 11) THEN 'autumn' WHEN m IN (12, 1, 2) THEN 'winter' END"""

STATS_BY_KIND_SEASON_SQL = f"""
SELECT kind, season, count(*) AS n, count(*) FILTER (WHERE is_nan) AS nan_count,
       max(value) FILTER (WHERE NOT is_nan) AS max, min(value) FILTER (WHERE NOT is_nan) AS min,
       avg(value) FILTER (WHERE NOT is_nan) AS avg
FROM (SELECT value, {_NAN} AS is_nan, {_KIND} AS kind, {_SEASON} AS season
      FROM (SELECT *, month(epoch_ms({EVENT_MS_SQL})) AS m FROM sensors))
WHERE kind IS NOT NULL AND season IS NOT NULL GROUP BY kind, season
"""

ROOM_PEER_COMPARISON_SQL = f"""
WITH means AS (SELECT id, kind, CAST(epoch_ms(ms) AS DATE) AS day, avg(value) AS mean
               FROM (SELECT *, {EVENT_MS_SQL} AS ms, {_KIND} AS kind FROM sensors)
               WHERE ms IS NOT NULL AND kind IS NOT NULL AND NOT {_NAN} GROUP BY ALL),
     placed AS (SELECT * FROM means JOIN (SELECT DISTINCT id, location FROM sensor_location WHERE location IS NOT NULL) USING (id)),
     days AS (SELECT a.location, a.id, a.kind, a.day, any_value(a.mean) AS own, avg(b.mean) AS peers
              FROM placed a JOIN placed b ON a.location = b.location AND a.kind = b.kind AND a.day = b.day AND a.id <> b.id GROUP BY ALL)
SELECT location, id, kind, count(*) AS days, avg(own) AS own_mean, avg(peers) AS peer_mean FROM days GROUP BY ALL
"""

LATEST_READING_PER_SENSOR_SQL = f"""
SELECT id, value, input_time, ip, batch_id, ms AS event_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ms DESC, batch_id DESC, value DESC, ip ASC) AS rn
  FROM (SELECT *, {EVENT_MS_SQL} AS ms FROM sensors) WHERE ms IS NOT NULL) WHERE rn = 1
"""


# Sensors report every five seconds, so a UTC day has 17,280 reporting slots.
REPORT_PERIOD_MS = 5_000
SLOTS_PER_DAY = 86_400_000 // REPORT_PERIOD_MS

SENSOR_UPTIME_SQL = f"""
SELECT CAST(epoch_ms(ms) AS DATE) AS day, id, count(*) AS readings, count(DISTINCT ms // {REPORT_PERIOD_MS}) AS slots,
       count(DISTINCT ms // {REPORT_PERIOD_MS}) / {SLOTS_PER_DAY}.0 AS uptime
FROM (SELECT *, {EVENT_MS_SQL} AS ms FROM sensors) WHERE ms IS NOT NULL GROUP BY 1, 2
"""


def _sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensors")


def client_address_stats(readings: DataFrame) -> DataFrame:
    """Per client address: readings, distinct sensors, first and last ingest batch."""
    return readings.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("id").alias("sensors"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


def sensor_address_changes(readings: DataFrame) -> DataFrame:
    """(id, ip) pairs of sensors that reported from more than one address."""
    pairs = readings.groupBy("id", "ip").agg(
        F.count(F.lit(1)).alias("n"), F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id")
    )
    # Pairs are already aggregated, so the per-id window sees a handful of rows.
    addresses = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return pairs.withColumn("addresses", addresses).where(F.col("addresses") > 1).select(
        "id", "ip", "addresses", "n", "first_batch_id", "last_batch_id"
    )


def per_batch_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("n"), *S.value_stats())


def daily_sensor_stats(readings: DataFrame) -> DataFrame:
    """Per UTC day of the reading's own event time and sensor: n, max, min, avg."""
    timed = with_event_ms(readings).where(F.col("event_ms").isNotNull())
    return timed.groupBy(TF.utc_date(F.col("event_ms")).alias("day"), "id").agg(
        F.count(F.lit(1)).alias("n"), *S.value_stats()
    )


def batch_latency(readings: DataFrame) -> DataFrame:
    """Per ingest batch: rows and min / max / avg delay between event time and batch stamp."""
    timed = with_event_ms(readings).where(F.col("event_ms").isNotNull())
    delay = F.col("batch_id") - F.col("event_ms")
    return timed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
        F.avg(delay).alias("avg_delay_ms"),
        F.count(F.when(delay > 60000, 1)).alias("late"),
    )


def replayed_batches(readings: DataFrame) -> DataFrame:
    """Batches holding rows stored more than once (a replayed micro-batch)."""
    copies = readings.groupBy("batch_id", "id", "value", "input_time", "ip").agg(F.count(F.lit(1)).alias("c"))
    per_batch = copies.groupBy("batch_id").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct_rows"), F.max("c").alias("_most")
    )
    return per_batch.where(F.col("_most") > 1).select(
        "batch_id", "n", "distinct_rows", (F.col("n") - F.col("distinct_rows")).alias("extra")
    )


def rollup_history_audit(history: DataFrame) -> DataFrame:
    """Per rollup run: rows, sensors, sensors with several rows, exact repeats, previous run."""
    cols = history.columns
    rows = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("c")).groupBy("batch_id").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    ids = history.groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("c")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("sensors"), F.count(F.when(F.col("c") > 1, 1)).alias("multi")
    )
    runs = rows.join(ids, "batch_id")
    # One row per rollup run (weekly), so ordering all runs in one window is cheap.
    previous = F.lag("batch_id").over(Window.orderBy("batch_id"))
    return runs.select(
        "batch_id", "rows", "sensors", "multi",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        previous.alias("previous_batch_id"),
    )


def stats_by_location(readings: DataFrame, sensor_data: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Statistics per (location, type) over readings of sensors known to both dictionaries.

    Readings are first reduced to one row per sensor (count, sum, max, min),
    so the dictionary joins see sensors, not readings; duplicate dictionary
    rows then multiply those partial aggregates exactly as they would multiply
    the readings.
    """
    v = F.col("value")
    per_id = readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("c"), F.sum(v).alias("s"), F.max(v).alias("mx"), F.min(v).alias("mn")
    )
    joined = S.enrich(per_id, sensor_data, sensor_location)
    return joined.groupBy("location", "type").agg(
        F.countDistinct("id").alias("sensors"),
        F.sum("c").alias("n"),
        F.max("mx").alias("max"),
        F.min("mn").alias("min"),
        (F.sum("s") / F.sum("c")).alias("avg"),
    )


def stats_by_kind_season(readings: DataFrame) -> DataFrame:
    """Per (kind, season): rows, NaN count and max / min / avg of the non-NaN values."""
    tagged = with_season(with_kind(with_event_ms(readings))).where(
        F.col("kind").isNotNull() & F.col("season").isNotNull()
    )
    v = F.when(~F.isnan("value"), F.col("value"))
    return tagged.groupBy("kind", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.isnan("value"), 1)).alias("nan_count"),
        F.max(v).alias("max"),
        F.min(v).alias("min"),
        F.avg(v).alias("avg"),
    )


def room_peer_comparison(readings: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Each sensor's daily means beside those of the other sensors of its kind in the same room.

    One row per (location, id) with at least one day on which peers reported:
    the number of such days and, over them, the mean of the sensor's own daily
    means and of its peers' average.  Readings are reduced to one row per
    sensor and day before they meet the dictionary.
    """
    known = with_kind(with_event_ms(readings)).where("kind is not null and event_ms is not null and not isnan(value)")
    means = known.groupBy("id", "kind", TF.utc_date(F.col("event_ms")).alias("day")).agg(F.avg("value").alias("own"))
    placed = means.join(sensor_location.select("id", "location").where("location is not null").distinct(), "id")
    room = Window.partitionBy("location", "kind", "day")
    beside = placed.select("*", (F.count("own").over(room) - 1).alias("peers"), F.sum("own").over(room).alias("total")).where("peers > 0")
    return beside.groupBy("location", "id", "kind").agg(
        F.count(F.lit(1)).alias("days"), F.avg("own").alias("own_mean"),
        F.avg((F.col("total") - F.col("own")) / F.col("peers")).alias("peer_mean"))


def latest_reading_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the newest event time.

    Ties go to the larger batch, then the larger value (NaN largest), then the
    smaller address.  Expressed as one ``min`` over an ordering struct, so the
    choice is made map-side per task and merged, never by sorting a whole
    sensor's history in one task.
    """
    timed = with_event_ms(readings).where(F.col("event_ms").isNotNull())
    v = F.col("value")
    key = F.struct(
        (-F.col("event_ms")).alias("a"),
        (-F.col("batch_id")).alias("b"),
        F.when(F.isnan(v), 0).otherwise(1).alias("c"),
        F.when(F.isnan(v), F.lit(0.0)).otherwise(-v).alias("d"),
        F.col("ip").alias("e"),
        F.col("input_time").alias("f"),
        v.alias("value"),
        F.col("batch_id").alias("batch_id"),
        F.col("event_ms").alias("event_ms"),
    )
    best = timed.groupBy("id").agg(F.min(key).alias("m"))
    return best.select(
        "id", F.col("m.value").alias("value"), F.col("m.f").alias("input_time"), F.col("m.e").alias("ip"),
        F.col("m.batch_id").alias("batch_id"), F.col("m.event_ms").alias("event_ms"),
    )


def sensor_uptime(readings: DataFrame, period_ms: int = REPORT_PERIOD_MS) -> DataFrame:
    """Per UTC day and sensor: readings, reporting slots with at least one reading, and their share of the day's slots.

    Distinct slots are counted with a two-level aggregate (day, sensor, slot
    first), so a hot sensor is reduced map-side like any other.
    """
    timed = with_event_ms(readings).where(F.col("event_ms").isNotNull())
    slots = timed.groupBy(
        TF.utc_date(F.col("event_ms")).alias("day"), "id", F.floor(F.col("event_ms") / F.lit(period_ms)).alias("slot")
    ).agg(F.count(F.lit(1)).alias("c"))
    per_day = slots.groupBy("day", "id").agg(F.sum("c").alias("readings"), F.count(F.lit(1)).alias("slots"))
    return per_day.withColumn("uptime", F.col("slots") / F.lit(float(86_400_000 // period_ms)))


# Jobs over a folder of tables ------------------------------------------------

def run_client_address_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_address_stats(_sensors(spark, tables_dir))


def run_sensor_address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_address_changes(_sensors(spark, tables_dir))


def run_per_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_batch_stats(_sensors(spark, tables_dir))


def run_daily_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sensor_stats(_sensors(spark, tables_dir))


def run_batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_latency(_sensors(spark, tables_dir))


def run_replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replayed_batches(_sensors(spark, tables_dir))


def run_rollup_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_history_audit(read_table(spark, tables_dir, "aggregation"))


def run_stats_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_by_location(
        _sensors(spark, tables_dir), read_table(spark, tables_dir, "sensor_data"), read_table(spark, tables_dir, "sensor_location")
    )


def run_room_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return room_peer_comparison(_sensors(spark, tables_dir), read_table(spark, tables_dir, "sensor_location"))


def run_stats_by_kind_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_by_kind_season(_sensors(spark, tables_dir))


def run_latest_reading_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_reading_per_sensor(_sensors(spark, tables_dir))


def run_sensor_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_uptime(_sensors(spark, tables_dir))
