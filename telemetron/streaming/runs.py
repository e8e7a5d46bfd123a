"""Run the streaming jobs over a folder of tables until the topic copy is drained.

Each ``run_<job>(spark, tables_dir)`` watches ``messages.parquet`` under
``tables_dir`` as a stream, processes everything available
(``availableNow``), stops, and returns the job's result table read back in
batch.  Outputs and checkpoints go to a new folder under the session's
checkpoint root.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.plans import archive
from telemetron.session import work_dir
from telemetron.sinks.upsert import read_upserted
from telemetron.sources.messages import read_messages_stream
from telemetron.sources.tables import read_catalog_table, read_small_partitions, read_table, table_path
from telemetron.streaming import jobs as J
from telemetron.streaming import sessions
from telemetron.streaming.quarantine import replay_quarantine

DRAIN = {"availableNow": True}


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        q.stop()
        if q.exception() is not None:
            raise q.exception()


def _source(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return read_messages_stream(spark, table_path(tables_dir, "messages"), **options)


READINGS_TABLE_SCHEMA = schemas.SENSORS


def read_readings_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(READINGS_TABLE_SCHEMA).parquet(path)


def run_ingest_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "ingest_to_table")
    table, quarantine = os.path.join(work, "sensors"), os.path.join(work, "quarantine")
    name = os.path.basename(work).replace("-", "_")
    _await(J.ingest_to_table(_source(spark, tables_dir), table, quarantine, os.path.join(work, "checkpoint"), DRAIN, table_name=name))
    return read_catalog_table(spark, name).select(*READINGS_TABLE_SCHEMA.names)


def run_quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests the topic, then stores the set-aside messages that only their semicolons kept from decoding."""
    work = work_dir(spark, "quarantine_replay")
    table, quarantine = os.path.join(work, "sensors"), os.path.join(work, "quarantine")
    name = os.path.basename(work).replace("-", "_")
    _await(J.ingest_to_table(_source(spark, tables_dir), table, quarantine, os.path.join(work, "checkpoint"), DRAIN, table_name=name))
    return replay_quarantine(spark, table, quarantine, os.path.join(work, "replays"), table_name=name)


def run_streaming_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_enrichment")
    path = os.path.join(work, "readings")
    _await(J.streaming_enrichment(
        _source(spark, tables_dir), read_table(spark, tables_dir, "sensor_data"), read_table(spark, tables_dir, "sensor_location"),
        path, os.path.join(work, "unregistered"), os.path.join(work, "checkpoint"), DRAIN))
    return spark.read.schema(J.ENRICHED_SCHEMA).parquet(path).drop("epoch")


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_small_partitions(spark, path, schemas.ARCHIVE, fmt)


def run_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "archive_stream")
    path = os.path.join(work, "archive")
    _await(J.archive_stream(_source(spark, tables_dir), path, os.path.join(work, "checkpoint"), DRAIN))
    return read_archive(spark, path)


def run_archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the topic by minutes, compacts all closed days and reads the whole archive back."""
    work = work_dir(spark, "archive_compaction")
    path, compacted = os.path.join(work, "archive"), os.path.join(work, "compacted")
    _await(J.archive_stream(_source(spark, tables_dir), path, os.path.join(work, "checkpoint"), DRAIN))
    archive.compact_archive(spark, path, compacted)
    return archive.with_hour_files(archive.read_archive_with_compaction(spark, path, compacted))


def run_split_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "split_stream")
    paths = {r: os.path.join(work, r) for r in ("temperature", "rest")}
    _await(*J.split_stream(_source(spark, tables_dir), paths, os.path.join(work, "checkpoint"), DRAIN))
    parts = [read_archive(spark, p).withColumn("route", F.lit(r)) for r, p in paths.items()]
    return parts[0].unionByName(parts[1])


def run_archive_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    from telemetron.functions.avro import with_avro

    work = work_dir(spark, "archive_and_publish")
    records, topic = os.path.join(work, "archive"), os.path.join(work, "topic")
    _await(*J.archive_and_publish(_source(spark, tables_dir), records, topic, os.path.join(work, "checkpoint"), DRAIN))
    rows = read_archive(spark, records, "json").select("id", "value", "input_time", "ip", "time_bucket")
    # The archive holds one small file per minute directory; merge the read
    # splits so the Arrow encoder runs in a bounded number of Python tasks.
    return with_avro(rows.coalesce(J.writer_tasks(rows)))


def run_replay_to_csv(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    work = work_dir(spark, "replay_to_csv")
    run_id = int(time.time() * 1000) if run_id is None else run_id
    _await(J.replay_to_csv(_source(spark, tables_dir), work, run_id, os.path.join(work, "checkpoint", str(run_id))))
    J.publish_replay(spark, work, run_id)
    return J.read_replay_csv(spark, J.current_replay(spark, work))


def _keyed(spark: SparkSession, tables_dir: str, name: str, job, columns: list[str]) -> DataFrame:
    work = work_dir(spark, name)
    path = os.path.join(work, "result")
    _await(job(_source(spark, tables_dir), path, os.path.join(work, "checkpoint"), DRAIN))
    return read_upserted(spark, path, columns)


STATS_COLUMNS = ["window_start", "id", "n", "max", "min", "avg"]


def run_hourly_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(spark, tables_dir, "hourly_sensor_stats", J.hourly_sensor_stats, STATS_COLUMNS)


def run_sliding_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(spark, tables_dir, "sliding_sensor_stats", J.sliding_sensor_stats, STATS_COLUMNS)


def run_streaming_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(spark, tables_dir, "streaming_sensor_stats", J.streaming_sensor_stats,
                  ["id", "n", "max", "min", "avg", "last_event_ms"])


def run_latest_seen_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(spark, tables_dir, "latest_seen_upsert", J.latest_seen_upsert,
                  ["id", "value", "input_time", "ip", "event_ms", "first_seen_ms", "readings"])


def run_streaming_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_dedup")
    path = os.path.join(work, "result")
    _await(*J.streaming_dedup(_source(spark, tables_dir), path, os.path.join(work, "checkpoint"), DRAIN))
    return J.read_streaming_dedup(spark, path)


def run_sensor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "sensor_sessions")
    _await(sessions.sensor_sessions(_source(spark, tables_dir), f"{work}/sessions", f"{work}/checkpoint", DRAIN))
    return sessions.read_sensor_sessions(spark, f"{work}/sessions")


def run_silence_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "silence_alarms")
    _await(sessions.watch_silences(_source(spark, tables_dir), f"{work}/reports", f"{work}/checkpoint", DRAIN))
    return sessions.read_silence_alarms(spark, f"{work}/reports")


def run_streaming_range_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_range_alerts")
    path = os.path.join(work, "alerts")
    _await(J.streaming_range_alerts(_source(spark, tables_dir), path, os.path.join(work, "checkpoint"), DRAIN))
    return spark.read.parquet(path)


# SQL statements of the final results, for testing -------------------------------

def _sql_statements():
    from telemetron.plans.checks import KIND_SQL, NAN_SQL, SEASON_SQL, _RANGES_SQL
    from telemetron.plans.topic_reports import decoded_messages_sql

    decoded = f"(SELECT * FROM ({decoded_messages_sql()}) WHERE reason IS NULL)"
    hour = "strftime(epoch_ms({ms}), '%Y-%m-%d-%H')"
    archived = f"""
SELECT id, value, input_time, ip, arrival_ms AS time_bucket, {hour.format(ms="arrival_ms")} AS dateid,
       arrival_ms // 60000 AS batchId FROM {decoded}"""
    stats = "count(*) AS n, max(value) AS max, min(value) AS min, avg(value) AS avg"
    return {
        "archive_stream": archived,
        "archive_compaction": f"""
WITH a AS ({archived}), d AS (SELECT max(dateid)[:10] AS open_day FROM a),
     minutes AS (SELECT dateid, count(DISTINCT batchId) AS files FROM a GROUP BY dateid)
SELECT a.*, a.dateid < d.open_day AS compacted, CASE WHEN a.dateid < d.open_day THEN 1 ELSE minutes.files END AS hour_files
FROM a JOIN minutes ON a.dateid = minutes.dateid, d""",
        "split_stream": f"SELECT *, CASE WHEN contains(id, 'T') THEN 'temperature' ELSE 'rest' END AS route FROM ({archived})",
        "hourly_sensor_stats": f"""
SELECT epoch_ms(event_ms // 3600000 * 3600000) AS window_start, id, {stats}
FROM {decoded} WHERE event_ms IS NOT NULL GROUP BY 1, 2""",
        "sliding_sensor_stats": f"""
SELECT epoch_ms((event_ms // 900000 - k) * 900000) AS window_start, id, {stats}
FROM (SELECT *, unnest([0, 1, 2, 3]) AS k FROM {decoded} WHERE event_ms IS NOT NULL) GROUP BY 1, 2""",
        "sensor_sessions": f"""
WITH p AS (SELECT DISTINCT id, event_ms FROM {decoded} WHERE event_ms IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS st
           FROM p WINDOW w AS (PARTITION BY id ORDER BY event_ms)),
     r AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY event_ms) AS sid FROM g)
SELECT id, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS n FROM r GROUP BY id, sid""",
        "silence_alarms": f"""
WITH r AS (SELECT id, "timestamp" AS t, lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS next FROM {decoded})
SELECT id, t AS last_seen, t + INTERVAL 24 HOURS AS raised_at, next AS resumed_at FROM r
WHERE coalesce(next, (SELECT max("timestamp") FROM messages)) > t + INTERVAL 24 HOURS""",
        "streaming_dedup": f"""
SELECT any_value(id) AS id, any_value(value) AS value, any_value(input_time) AS input_time, any_value(ip) AS ip,
       any_value(event_ms) AS event_ms, min("timestamp") AS first_timestamp, count(*) AS copies
FROM {decoded} GROUP BY raw""",
        "streaming_sensor_stats": f"SELECT id, {stats}, max(event_ms) AS last_event_ms FROM {decoded} GROUP BY id",
        "latest_seen_upsert": f"""
SELECT id, value, input_time, ip, event_ms, first_seen_ms, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ms DESC, "timestamp" DESC, partition DESC, "offset" DESC) AS rn,
         min(event_ms) OVER (PARTITION BY id) AS first_seen_ms, count(*) OVER (PARTITION BY id) AS readings
  FROM {decoded} WHERE event_ms IS NOT NULL) WHERE rn = 1""",
        "streaming_enrichment": f"""
SELECT d.partition, d."offset", d.id, d.value, d.input_time, d.ip, d.event_ms, t.type, l.location
FROM {decoded} d JOIN sensor_data t ON d.id = t.id JOIN sensor_location l ON d.id = l.id""",
        "streaming_range_alerts": f"""
WITH d AS (SELECT *, {KIND_SQL} AS kind, {SEASON_SQL} AS season
           FROM (SELECT *, month(epoch_ms(event_ms)) AS m FROM {decoded})),
     c AS (SELECT d.partition, d."offset", d.id, d.value, d.event_ms, d.kind, d.season,
                  CAST(r.lo AS DOUBLE) AS lo, CAST(r.hi AS DOUBLE) AS hi,
                  CASE WHEN {NAN_SQL.format(v="d.value")} THEN false
                       ELSE d.value >= r.lo AND (CASE WHEN r.hi_inclusive THEN d.value <= r.hi ELSE d.value < r.hi END) END AS in_range,
                  CASE WHEN {NAN_SQL.format(v="d.value")} THEN false ELSE round_even(d.value, r.decimals) = d.value END AS on_grid
           FROM d JOIN {_RANGES_SQL} ON d.kind = r.kind AND d.season = r.season)
SELECT * FROM c WHERE NOT in_range OR NOT on_grid""",
    }


_SQL = _sql_statements()
ARCHIVE_STREAM_SQL = _SQL["archive_stream"]
#: For one drained micro-batch of fewer than a million readings an hour: a file for each open minute and closed hour.
ARCHIVE_COMPACTION_SQL = _SQL["archive_compaction"]
SPLIT_STREAM_SQL = _SQL["split_stream"]
HOURLY_SENSOR_STATS_SQL = _SQL["hourly_sensor_stats"]
SLIDING_SENSOR_STATS_SQL = _SQL["sliding_sensor_stats"]
SENSOR_SESSIONS_SQL = _SQL["sensor_sessions"]
SILENCE_ALARMS_SQL = _SQL["silence_alarms"]
STREAMING_DEDUP_SQL = _SQL["streaming_dedup"]
STREAMING_SENSOR_STATS_SQL = _SQL["streaming_sensor_stats"]
LATEST_SEEN_UPSERT_SQL = _SQL["latest_seen_upsert"]
STREAMING_RANGE_ALERTS_SQL = _SQL["streaming_range_alerts"]
STREAMING_ENRICHMENT_SQL = _SQL["streaming_enrichment"]
