"""Retention of the readings table: old readings give way to hourly statistics per sensor.

The readings are a catalog table over files, partitioned by ``day``, the UTC day
of ``batch_id`` (``ingest_to_table(..., by_day=True)`` writes one).  A run first
stores the statistics of all expired days in a folder of its own::

    <history>/before=<day>,<run>/

Spark's last step marks the folder as finished, and from then on the days before
``<day>`` are never counted again.  Only then the run takes their partitions out
of the table.  So a run that stops anywhere is completed by the next one.  The
files of partitions taken out are no longer read, and the storage's own
expiry rule may delete them.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.functions.timefmt import MS_PER_DAY, MS_PER_HOUR, floor_ms
from telemetron.operators.stats import value_stats
from telemetron.sinks.files import ExclusiveLock, finished_folders

HOURLY = "hour timestamp, id string, n bigint, max double, min double, avg double"
#: Partitions named in one catalog statement.
PARTITIONS_AT_ONCE = 500


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Count, max, min and avg of each sensor's readings by the UTC hour in which they were stored."""
    hour = F.timestamp_millis(floor_ms(F.col("batch_id"), MS_PER_HOUR))
    return readings.groupBy(hour.alias("hour"), "id").agg(F.count("*").alias("n"), *value_stats())


def _stored_before(folder: str) -> date:
    return date.fromisoformat(folder.split(",")[0].removeprefix("before="))


def read_hourly_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The statistics of all expired readings."""
    folders = [f"{history_path}/{name}" for name in finished_folders(spark, history_path)]
    return spark.read.schema(HOURLY).parquet(*folders) if folders else spark.createDataFrame([], HOURLY)


def drop_days(spark: SparkSession, table: str, before: date) -> None:
    """Takes the partitions of all days before ``before`` out of the catalog table."""
    partitions = [dict(part.split("=", 1) for part in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    old = [", ".join(f"{name} = '{value}'" for name, value in part.items()) for part in partitions if date.fromisoformat(part["day"]) < before]
    for i in range(0, len(old), PARTITIONS_AT_ONCE):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({part})" for part in old[i:i + PARTITIONS_AT_ONCE]))


def expire_readings(spark: SparkSession, table: str, rollups: DataFrame, history_path: str, keep_days: int = 90) -> DataFrame:
    """Replace readings older than ``keep_days`` by hourly statistics; returns the statistics added by this call.

    Whole days expire, counted back from the newest batch, and only once a
    rollup has covered them: without ``rollups`` nothing expires.
    """
    with ExclusiveLock(spark, history_path.rstrip("/") + ".lock"):
        readings = spark.table(table)
        newest, rolled_up = readings.agg(F.max("batch_id")).first()[0], rollups.agg(F.max("batch_id")).first()[0]
        if newest is None or rolled_up is None:
            return spark.createDataFrame([], HOURLY)
        limit = min(newest - keep_days * MS_PER_DAY, rolled_up)
        cutoff = datetime.fromtimestamp(limit // MS_PER_DAY * MS_PER_DAY // 1000, timezone.utc).date()
        stored = max(map(_stored_before, finished_folders(spark, history_path)), default=date(1970, 1, 1))
        added = spark.createDataFrame([], HOURLY)
        expired = readings.where((F.col("day") < F.lit(cutoff)) & (F.col("day") >= F.lit(stored)))
        if stored < cutoff and not expired.isEmpty():
            folder = f"{history_path}/before={cutoff},{uuid.uuid4().hex}"
            hourly_stats(expired).write.parquet(folder)
            added = spark.read.schema(HOURLY).parquet(folder)
        drop_days(spark, table, max(stored, cutoff))
        return added
