"""Anomaly reports over sensor histories: stuck devices, jumps, outliers, drift, silences.

Per-sensor ordered scans use ``telemetron.operators.sequence``, which splits
each sensor's history into hourly chunks so that a hot sensor is processed by
many tasks; per-sensor moments (mean, deviation, regression sums) are plain
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.functions import sensors as SN
from telemetron.functions.readings import with_event_ms
from telemetron.operators import sequence as Q
from telemetron.sources.tables import read_table

# Largest plausible jump between consecutive readings, per kind.
JUMP_LIMITS = {"temperature": 5.0, "humidity": 15.0, "emission": 0.005}
# Origin of the trend's time axis: 2025-04-01T00:00Z, in epoch ms.
TREND_ORIGIN_MS = 1_743_465_600_000
DAY_MS = 86_400_000
ORDER = ("event_ms", "batch_id", "value", "ip", "input_time")
#: Tasks that one sensor's readings are spread over when they are joined with its moments.
JOIN_PARTS = 32

ZSCORE_ANOMALIES_SQL = """
WITH v AS (SELECT * FROM sensors WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')),
     s AS (SELECT id, avg(value) AS mean, stddev_pop(value) AS std, count(*) AS n FROM v GROUP BY id)
SELECT v.id, v.batch_id, v.input_time, v.value, s.mean, s.std, (v.value - s.mean) / s.std AS z
FROM v JOIN s USING (id) WHERE s.n >= 10 AND s.std > 0 AND abs(v.value - s.mean) > 3 * s.std
"""


_EVENT_MS = "CASE WHEN regexp_full_match(input_time, '[0-9]{1,13}') THEN CAST(rpad(input_time, 13, '0') AS BIGINT) END"

SENSOR_TREND_FIT_SQL = f"""
SELECT id, count(*) AS n, regr_slope(value, t) AS slope_per_day, regr_intercept(value, t) AS intercept,
       CASE WHEN min(value) = max(value) THEN NULL ELSE regr_r2(value, t) END AS r2
FROM (SELECT id, value, ({_EVENT_MS} - {TREND_ORIGIN_MS}) / {DAY_MS}.0 AS t FROM sensors
      WHERE {_EVENT_MS} IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan'))
GROUP BY id HAVING count(DISTINCT t) >= 3
"""

SENSOR_SILENCE_SQL = f"""
WITH t AS (SELECT DISTINCT id, {_EVENT_MS} AS ms FROM sensors WHERE {_EVENT_MS} IS NOT NULL),
     g AS (SELECT id, ms, ms - lag(ms) OVER (PARTITION BY id ORDER BY ms) AS gap,
                  lag(ms) OVER (PARTITION BY id ORDER BY ms) AS start FROM t)
SELECT id, count(*) AS readings, max(gap) AS longest_gap_ms,
       min(start) FILTER (WHERE gap = (SELECT max(gap) FROM g g2 WHERE g2.id = g.id)) AS gap_start_ms
FROM g GROUP BY id
"""


_NAN = "(lower(CAST({v} AS VARCHAR)) IN ('nan', '-nan'))"
_ORDERED_SQL = f"""
WITH t AS (SELECT *, {_EVENT_MS} AS ms FROM (SELECT DISTINCT id, value, input_time, ip, batch_id FROM sensors)),
     o AS (SELECT *, lag(value) OVER (PARTITION BY id ORDER BY ms, batch_id, value) AS pv FROM t WHERE ms IS NOT NULL)
"""

STUCK_SENSORS_SQL = _ORDERED_SQL + """,
     r AS (SELECT *, sum(CASE WHEN pv IS NULL OR NOT (value = pv) THEN 1 ELSE 0 END)
                       OVER (PARTITION BY id ORDER BY ms, batch_id, value ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT id, any_value(value) AS value, count(*) AS run_length, min(ms) AS first_ms, max(ms) AS last_ms
FROM r GROUP BY id, run HAVING count(*) >= 5
"""

SPIKE_DETECTION_SQL = _ORDERED_SQL + f""",
     k AS (SELECT *, CASE WHEN regexp_full_match(id, '[TEH][0-9]+') AND TRY_CAST(substr(id, 2) AS BIGINT) IS NOT NULL
                          THEN CASE substr(id, 1, 1) WHEN 'T' THEN {JUMP_LIMITS['temperature']} WHEN 'E' THEN {JUMP_LIMITS['emission']}
                               ELSE {JUMP_LIMITS['humidity']} END END AS lim FROM o)
SELECT id, ms AS event_ms, value, pv AS previous, value - pv AS delta FROM k
WHERE lim IS NOT NULL AND pv IS NOT NULL AND NOT {_NAN.format(v="value")} AND NOT {_NAN.format(v="pv")} AND abs(value - pv) > lim
"""


def _timed_unique(readings: DataFrame) -> DataFrame:
    """Distinct readings with an event time, plus their hourly chunk."""
    timed = with_event_ms(readings.dropDuplicates()).where(F.col("event_ms").isNotNull())
    return timed.withColumn("_chunk", Q.chunk_of(F.col("event_ms")))


def stuck_sensors(readings: DataFrame, min_run: int = 5) -> DataFrame:
    """Runs of at least ``min_run`` consecutive equal readings of one sensor.

    A run starts where the value differs from the previous reading (NaN equals
    NaN here); a running count of run starts numbers the runs, and each run is
    then an ordinary group.
    """
    t = _timed_unique(readings)
    prev = Q.with_previous(t, ["id"], ORDER, "_chunk", ["value"])
    starts = F.when(F.col("prev_value").isNull() | ~(F.col("value").eqNullSafe(F.col("prev_value"))), 1).otherwise(0)
    numbered = Q.with_prefix_sum(prev, ["id"], ORDER, "_chunk", starts.cast("bigint"), "run")
    # Every reading of a run has the same value, so max picks it (NaN included).
    runs = numbered.groupBy("id", "run").agg(
        F.max("value").alias("value"),
        F.count(F.lit(1)).alias("run_length"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )
    return runs.where(F.col("run_length") >= min_run).select("id", "value", "run_length", "first_ms", "last_ms")


def spike_detection(readings: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Readings that jump from the previous reading of the same sensor by more than the kind's limit."""
    limits = dict(JUMP_LIMITS, **(limits or {}))
    t = _timed_unique(readings).withColumn("kind", SN.sensor_kind(F.col("id"))).where(F.col("kind").isNotNull())
    prev = Q.with_previous(t, ["id"], ORDER, "_chunk", ["value"])
    limit = None
    for k, lim in limits.items():
        limit = F.when(F.col("kind") == k, F.lit(lim)) if limit is None else limit.when(F.col("kind") == k, F.lit(lim))
    delta = F.col("value") - F.col("prev_value")
    flagged = prev.where(
        F.col("prev_value").isNotNull() & ~F.isnan("value") & ~F.isnan("prev_value") & (F.abs(delta) > limit)
    )
    return flagged.select("id", "event_ms", "value", F.col("prev_value").alias("previous"), delta.alias("delta"))


def rolling_anomalies(readings: DataFrame, k: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` deviations from the mean of the sensor's previous ``k`` readings."""
    t = _timed_unique(readings).where(~F.isnan("value"))
    positioned = Q.with_position(t, ["id"], ORDER, "_chunk", "pos")
    rolled = Q.with_preceding_window(
        positioned, ["id"], "pos", k, {"rolling_mean": F.avg("value"), "rolling_std": F.stddev_pop("value")}
    )
    return rolled.where(
        (F.col("_n_prev") == k) & (F.col("rolling_std") > 0)
        & (F.abs(F.col("value") - F.col("rolling_mean")) > F.lit(sigmas) * F.col("rolling_std"))
    ).select("id", "event_ms", "value", "rolling_mean", "rolling_std")


def zscore_anomalies(readings: DataFrame, sigmas: float = 3.0, min_values: int = 10) -> DataFrame:
    """Readings more than ``sigmas`` population deviations from their sensor's all-history mean."""
    v = readings.where(~F.isnan("value"))
    moments = v.groupBy("id").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.count(F.lit(1)).alias("_n")
    ).where((F.col("_n") >= min_values) & (F.col("std") > 0))
    # Where the moments are too many to broadcast, a busy sensor's readings still meet them in several tasks.
    spread = v.withColumn("_part", F.pmod(F.xxhash64("batch_id", "input_time", "value"), F.lit(JOIN_PARTS)))
    copied = moments.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(JOIN_PARTS - 1).cast("bigint"))))
    joined = spread.join(copied, ["id", "_part"])
    z = (F.col("value") - F.col("mean")) / F.col("std")
    return joined.where(F.abs(F.col("value") - F.col("mean")) > F.lit(sigmas) * F.col("std")).select(
        "id", "batch_id", "input_time", "value", "mean", "std", z.alias("z")
    )


def sensor_trend_fit(readings: DataFrame, min_points: int = 3) -> DataFrame:
    """Least-squares line of each sensor's value against event time in days."""
    t = with_event_ms(readings).where(F.col("event_ms").isNotNull() & ~F.isnan("value"))
    days = (F.col("event_ms") - F.lit(TREND_ORIGIN_MS)) / F.lit(DAY_MS)
    t = t.withColumn("t", days)
    fit = t.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("t").alias("_points"),
        F.regr_slope("value", "t").alias("slope_per_day"),
        F.regr_intercept("value", "t").alias("intercept"),
        F.regr_r2("value", "t").alias("_r2"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    r2 = F.when(F.col("_lo") == F.col("_hi"), F.lit(None).cast("double")).otherwise(F.col("_r2"))
    return fit.where(F.col("_points") >= min_points).select("id", "n", "slope_per_day", "intercept", r2.alias("r2"))


def sensor_silence(readings: DataFrame) -> DataFrame:
    """Each sensor's longest gap between consecutive distinct event times."""
    t = with_event_ms(readings).where(F.col("event_ms").isNotNull()).select("id", "event_ms").distinct()
    t = t.withColumn("_chunk", Q.chunk_of(F.col("event_ms")))
    prev = Q.with_previous(t, ["id"], ["event_ms"], "_chunk", ["event_ms"])
    gap = F.col("event_ms") - F.col("prev_event_ms")
    best = F.max(F.struct(gap.alias("g"), (-F.col("prev_event_ms")).alias("neg_start")))
    per_id = prev.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), best.alias("b"))
    return per_id.select(
        "id", "readings", F.col("b.g").alias("longest_gap_ms"), (-F.col("b.neg_start")).alias("gap_start_ms")
    )


def _sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensors")


def run_stuck_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stuck_sensors(_sensors(spark, tables_dir))


def run_spike_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spike_detection(_sensors(spark, tables_dir))


def run_rolling_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_anomalies(_sensors(spark, tables_dir))


def run_zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zscore_anomalies(_sensors(spark, tables_dir))


def run_sensor_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_trend_fit(_sensors(spark, tables_dir))


def run_sensor_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_silence(_sensors(spark, tables_dir))
