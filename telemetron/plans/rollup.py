"""Rollups of the readings table into the per-sensor history.

* :func:`incremental_rollup` — the flagship job.  It reads two high-water
  marks (newest readings batch, newest rolled-up batch), pools every batch
  strictly after the history mark and no later than the readings mark into
  one row per sensor, enriches it with type and location, stamps it with the
  readings mark and appends it to the history.  Statistics cover the increment
  only.  Because the history is also the progress record, an immediate second
  run appends nothing.
* :func:`rollup_catch_up` — repeats the rollup one week of batches at a time
  until the history has caught up.
* :func:`rollup_late_registrations` — adds the rows that earlier runs left out
  because a sensor wasn't registered yet.
* :func:`latest_report` — all-history statistics of the sensors seen at the
  newest processing stamp of the stamped CSV.
* :func:`csv_summary` — per-sensor summary of the dirty replay CSV, sorted, as
  one CSV file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.functions.timefmt import MS_PER_DAY
from telemetron.operators import stats as S
from telemetron.session import work_dir
from telemetron.sinks.files import ExclusiveLock, append_table, path_exists, write_csv
from telemetron.sources import csv_text
from telemetron.sources.tables import read_lines, read_table

HISTORY_COLUMNS = tuple(f.name for f in schemas.AGGREGATION.fields)
WEEK_MS = 7 * 86_400_000


def rollup_increment(readings: DataFrame, sensor_data: DataFrame, sensor_location: DataFrame,
                     after: int, upto: int) -> DataFrame:
    """History rows for the batches in (after, upto], stamped ``upto``."""
    increment = S.select_new_batches(readings, after, upto)
    stats = S.sensor_stats(increment)
    enriched = S.enrich(stats, sensor_data, sensor_location)
    return enriched.select("id", "type", "location", "max", "min", "avg", F.lit(upto).cast("bigint").alias("batch_id"))


def _read_history(spark: SparkSession, history_path: str) -> DataFrame:
    if path_exists(spark, history_path):
        return spark.read.schema(schemas.AGGREGATION).parquet(history_path)
    return spark.createDataFrame([], schemas.AGGREGATION)


def incremental_rollup(spark: SparkSession, readings: DataFrame, history_path: str,
                       sensor_data: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Append the rollup of new batches to the history at ``history_path``; return the appended rows.

    Both marks are read before anything is computed, and the upper bound keeps
    a batch that lands mid-run for the next run.  Nothing is written when
    there is nothing new.  A lock file next to the history admits one writer
    at a time.
    """
    with ExclusiveLock(spark, history_path.rstrip("/") + ".lock"):
        history = _read_history(spark, history_path)
        old = S.mark_value(history)
        new = S.mark_value(readings)
        if new <= old:
            return spark.createDataFrame([], schemas.AGGREGATION)
        rows = rollup_increment(readings, sensor_data, sensor_location, old, new)
        append_table(rows, history_path, HISTORY_COLUMNS)
    return spark.read.schema(schemas.AGGREGATION).parquet(history_path).where(F.col("batch_id") == F.lit(new))


def _next_bound(readings: DataFrame, old: int, new: int) -> int:
    """Largest batch id not above old + 7 days, or the next batch id after ``old`` if none."""
    s = F.col("batch_id")
    row = readings.where((s > F.lit(old)) & (s <= F.lit(new))).agg(
        F.max(F.when(s <= F.lit(old + WEEK_MS), s)).alias("within"), F.min(s).alias("next")
    ).first()
    bound = row["within"] if row["within"] is not None else row["next"]
    return min(int(bound), new)


def rollup_catch_up(spark: SparkSession, readings: DataFrame, history_path: str,
                    sensor_data: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Run the rollup one week of batches at a time until the history mark reaches the readings mark.

    Each run is appended before the next starts.  A run that produces no row
    (all its sensors unknown) leaves the mark where it is, so the loop stops
    there.  Returns all rows appended by this call.
    """
    appended_marks: list[int] = []
    with ExclusiveLock(spark, history_path.rstrip("/") + ".lock"):
        new = S.mark_value(readings)
        old = S.mark_value(_read_history(spark, history_path))
        while new > old:
            bound = _next_bound(readings, old, new)
            rows = rollup_increment(readings, sensor_data, sensor_location, old, bound)
            append_table(rows, history_path, HISTORY_COLUMNS)
            # The history's mark is now the bound if this run appended anything
            # (checked with a pushed-down filter rather than a full scan).
            stamped = spark.read.schema(schemas.AGGREGATION).parquet(history_path).where(F.col("batch_id") == F.lit(bound))
            if stamped.isEmpty():
                break
            appended_marks.append(bound)
            old = bound
    if not appended_marks:
        return spark.createDataFrame([], schemas.AGGREGATION)
    history = spark.read.schema(schemas.AGGREGATION).parquet(history_path)
    return history.where(F.col("batch_id").isin(*appended_marks))


def past_runs(history: DataFrame, first_batch: int) -> DataFrame:
    """(day, after, upto): each past run covers the batches in (after, upto]; a row for every UTC day that these touch.

    Batches are looked up by an equality of days before the bounds are compared.
    The one unpartitioned window is over the runs, not over their rows.
    """
    before = F.coalesce(F.lag("batch_id").over(Window.orderBy("batch_id")), F.least(F.lit(first_batch), "batch_id") - 1)
    runs = history.select("batch_id").distinct().select(before.alias("after"), F.col("batch_id").alias("upto"))
    return runs.select("after", "upto", F.explode(F.sequence(_day(F.col("after") + 1), _day(F.col("upto")))).alias("day"))


def _day(stamp: Column) -> Column:
    return F.floor(stamp / F.lit(MS_PER_DAY))


def rollup_late_registrations(spark: SparkSession, readings: DataFrame, history_path: str,
                              sensor_data: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Append the rows of sensors that a past run skipped and that both dictionaries know by now; return these rows.

    A run that has a row of a sensor is complete for that sensor, so existing
    rows stay as they are and a second call appends nothing.  Readings after
    the newest run are left to the next rollup.
    """
    with ExclusiveLock(spark, history_path.rstrip("/") + ".lock"):
        history = _read_history(spark, history_path)
        first = readings.agg(F.min("batch_id")).first()[0]
        if first is None:
            return spark.createDataFrame([], schemas.AGGREGATION)
        runs, batch = past_runs(history, first), F.col("batch_id")
        covered = readings.select("id", "value", "batch_id", _day(batch).alias("day")).join(runs, "day").where(
            (batch > F.col("after")) & (batch <= F.col("upto")))
        stats = covered.groupBy("id", F.col("upto").alias("batch_id")).agg(*S.value_stats())
        missing = stats.join(history.select("id", "batch_id"), ["id", "batch_id"], "left_anti")
        # Stored first: once appended, the rows are no longer missing.
        found = f"{work_dir(spark, 'late-registrations')}/rows"
        S.enrich(missing, sensor_data, sensor_location).select(*HISTORY_COLUMNS).write.parquet(found)
        rows = spark.read.schema(schemas.AGGREGATION).parquet(found)
        if not rows.isEmpty():
            append_table(rows, history_path, HISTORY_COLUMNS)
    return rows


def latest_report(stamped: DataFrame, sensor_data: DataFrame, sensor_location: DataFrame,
                  stats_out: str | None = None, stamp: str = "time_bucket") -> DataFrame:
    """All-history statistics of the sensors whose newest stamp is the newest overall, enriched.

    ``stamped`` holds parsed stamped-CSV rows; ``stamp`` names the processing
    stamp that decides which sensors are the latest (the per-record
    ``time_bucket`` by default, or for example a batch stamp).  When
    ``stats_out`` is given, the unjoined, unfiltered per-sensor statistics are
    also written there as headerless CSV ``id,avg,max,min,time_bucket``.
    """
    stats = S.sensor_stats_last_seen(stamped, stamp)
    if stats_out is not None:
        write_csv(stats.select("id", "avg", "max", "min", F.col("max_time").alias("time_bucket")), stats_out)
    latest = S.only_latest(stats, "max_time")
    return S.enrich(latest, sensor_data, sensor_location).select(
        "id", "type", "location", "avg", "max", "min", "max_time"
    )


def summarize_csv_files(spark: SparkSession, in_path: str, out_path: str) -> DataFrame:
    """:func:`csv_summary` over the replay CSV files under ``in_path``, written to ``out_path``."""
    return csv_summary(spark.read.text(in_path).withColumnRenamed("value", "line"), out_path)


def csv_summary(lines: DataFrame, out_path: str | None = None) -> DataFrame:
    """Per-sensor min, max, avg of the lenient replay CSV, sorted by id, as one CSV file."""
    parsed = csv_text.parse_lenient(lines)
    v = F.col("value")
    summary = S.order_by_sensor(
        parsed.groupBy("id").agg(F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("avg"))
    )
    if out_path is not None:
        write_csv(summary, out_path, single_file=True, overwrite=True)
    return summary


# Jobs over a folder of tables ------------------------------------------------

def run_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sensor_stats(read_table(spark, tables_dir, "sensors"))


def run_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """readings_mark, history_mark and whether a rollup has work pending."""
    readings = S.high_water_mark(read_table(spark, tables_dir, "sensors")).withColumnRenamed("mark", "readings_mark")
    history = S.high_water_mark(read_table(spark, tables_dir, "aggregation")).withColumnRenamed("mark", "history_mark")
    history_mark = history.select("history_mark").scalar()
    return readings.select(
        "readings_mark",
        history_mark.alias("history_mark"),
        (F.col("readings_mark") > history_mark).alias("pending"),
    )


def run_select_new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "sensors")
    after = S.mark_value(read_table(spark, tables_dir, "aggregation"))
    upto = S.mark_value(readings)
    return S.select_new_batches(readings, after, upto)


def run_enrich_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = S.sensor_stats(read_table(spark, tables_dir, "sensors"))
    return S.enrich(stats, read_table(spark, tables_dir, "sensor_data"), read_table(spark, tables_dir, "sensor_location")).select(
        "id", "type", "location", "max", "min", "avg"
    )


def _stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_text.parse_strict(read_lines(spark, tables_dir, "stamped_csv"))


def run_read_csv_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stamped(spark, tables_dir)


def run_read_csv_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_text.parse_lenient(read_lines(spark, tables_dir, "replay_csv"))


def run_assign_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped readings with their archive directory: UTC hour label and epoch minute."""
    from telemetron.operators.messages import assign_time_buckets
    return assign_time_buckets(_stamped(spark, tables_dir))


def run_route_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading labelled with its branch, temperature or rest."""
    from telemetron.operators.messages import route_readings
    return route_readings(read_table(spark, tables_dir, "sensors"))


def run_sensor_stats_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sensor_stats_last_seen(_stamped(spark, tables_dir))


def run_only_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.only_latest(S.sensor_stats_last_seen(_stamped(spark, tables_dir)))


def run_latest_report(spark: SparkSession, tables_dir: str, stats_out: str | None = None) -> DataFrame:
    return latest_report(
        _stamped(spark, tables_dir),
        read_table(spark, tables_dir, "sensor_data"),
        read_table(spark, tables_dir, "sensor_location"),
        stats_out or f"{work_dir(spark, 'latest_report')}/stats_csv",
    )


def run_csv_summary(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    return csv_summary(read_lines(spark, tables_dir, "replay_csv"), out_path or f"{work_dir(spark, 'csv_summary')}/summary_csv")


# SQL statements of the same results, for testing -------------------------------

HIGH_WATER_MARK_SQL = """
SELECT coalesce((SELECT max(batch_id) FROM sensors), 0) AS readings_mark,
       coalesce((SELECT max(batch_id) FROM aggregation), 0) AS history_mark,
       coalesce((SELECT max(batch_id) FROM sensors), 0) > coalesce((SELECT max(batch_id) FROM aggregation), 0) AS pending
"""

SELECT_NEW_BATCHES_SQL = """
SELECT id, value, input_time, ip, batch_id FROM sensors
WHERE batch_id > (SELECT coalesce(max(batch_id), 0) FROM aggregation)
  AND batch_id <= (SELECT max(batch_id) FROM sensors)
"""

ENRICH_STATS_SQL = """
SELECT s.id, d.type, l.location, s.max, s.min, s.avg
FROM (SELECT id, max(value) AS max, min(value) AS min, avg(value) AS avg FROM sensors GROUP BY id) s
JOIN sensor_data d ON s.id = d.id JOIN sensor_location l ON s.id = l.id
"""

# Stamped CSV parsed strictly (every line of the tables is well formed).
_STAMPED_SQL = """(SELECT f[1] AS id, CAST(f[2] AS DOUBLE) AS value, f[3] AS input_time, f[4] AS ip,
                          CAST(f[5] AS BIGINT) AS time_bucket
                   FROM (SELECT string_split(line, ',') AS f FROM stamped_csv))"""

READ_CSV_STRICT_SQL = f"SELECT * FROM {_STAMPED_SQL}"

SENSOR_STATS_LAST_SEEN_SQL = f"""
SELECT id, avg(value) AS avg, max(value) AS max, min(value) AS min, max(time_bucket) AS max_time
FROM {_STAMPED_SQL} GROUP BY id
"""

ONLY_LATEST_SQL = f"""
SELECT * FROM ({SENSOR_STATS_LAST_SEEN_SQL}) WHERE max_time = (SELECT max(time_bucket) FROM {_STAMPED_SQL})
"""

LATEST_REPORT_SQL = f"""
SELECT o.id, d.type, l.location, o.avg, o.max, o.min, o.max_time
FROM ({ONLY_LATEST_SQL}) o JOIN sensor_data d ON o.id = d.id JOIN sensor_location l ON o.id = l.id
"""

# Replay CSV parsed leniently: five fields, every numeric field a number of its type or empty.
_LENIENT_SQL = r"""(SELECT f[1] AS id, TRY_CAST(nullif(f[2], '') AS DOUBLE) AS value,
                           TRY_CAST(nullif(f[3], '') AS BIGINT) AS input_time, f[4] AS ip,
                           TRY_CAST(nullif(f[5], '') AS BIGINT) AS batch_id
                    FROM (SELECT string_split(line, ',') AS f FROM replay_csv)
                    WHERE len(f) = 5
                      AND (f[2] = '' OR regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'))
                      AND (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
                      AND (f[5] = '' OR (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)))"""

READ_CSV_LENIENT_SQL = f"SELECT * FROM {_LENIENT_SQL}"

CSV_SUMMARY_SQL = f"SELECT id, min(value) AS min, max(value) AS max, avg(value) AS avg FROM {_LENIENT_SQL} GROUP BY id"

ASSIGN_TIME_BUCKETS_SQL = f"""
SELECT *, strftime(epoch_ms(time_bucket), '%Y-%m-%d-%H') AS dateid, time_bucket // 60000 AS batchId FROM {_STAMPED_SQL}
"""

ROUTE_READINGS_SQL = """
SELECT id, value, input_time, ip, batch_id, CASE WHEN contains(id, 'T') THEN 'temperature' ELSE 'rest' END AS route
FROM sensors
"""
