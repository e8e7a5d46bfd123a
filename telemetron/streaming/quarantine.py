"""A second try for messages that the ingest set aside, after the decoder has learned to read them.

A replay first stores what now decodes under ``replays_path/<stamp>``.  That
folder decides what the replay appends and marks those messages as replayed.
Only then are the rows written to the readings table, as the partition
``batch_id=<stamp>``, and ``<stamp>.done`` notes the end.  A replay that stopped
in between is completed first by the next one, so no row is lost or doubled.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.operators import messages as M
from telemetron.sinks.files import finished_folders, list_names, register_table, replace_small_file

QUARANTINE_SCHEMA = "partition int, offset bigint, timestamp timestamp, raw binary, reason string, batch_id bigint"
REPLAYED_SCHEMA = ("partition int, offset bigint, id string, value double, input_time string, ip string, "
                   "quarantined_in bigint")


def with_semicolons_as_commas(raw: Column) -> Column:
    """Payloads of devices that separate fields by ';': text without a comma gets commas for them."""
    text = raw.cast("string")
    return F.when(F.contains(text, F.lit(";")) & ~F.contains(text, F.lit(",")),
                  F.replace(text, F.lit(";"), F.lit(",")).cast("binary")).otherwise(raw)


def _replayed(spark: SparkSession, replays_path: str, stamps: list[int]) -> DataFrame:
    return spark.read.schema(REPLAYED_SCHEMA).parquet(*[f"{replays_path}/{s}" for s in stamps])


def _append(spark: SparkSession, table_path: str, replays_path: str, stamp: int, table_name: str | None) -> None:
    rows = _replayed(spark, replays_path, [stamp]).select("id", "value", "input_time", "ip", F.lit(stamp).alias("batch_id"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_path)
    if table_name and not rows.isEmpty():
        register_table(spark, table_name, table_path, partition=("batch_id", stamp))
    replace_small_file(spark, f"{replays_path}/{stamp}.done", "")


def open_quarantine(spark: SparkSession, quarantine_path: str, replays_path: str) -> DataFrame:
    """The quarantined messages that no replay has stored yet."""
    waiting = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    stamps = _stamps(spark, replays_path)
    if not stamps:
        return waiting
    marks = _replayed(spark, replays_path, stamps).select("partition", "offset", F.col("quarantined_in").alias("batch_id"))
    return waiting.join(marks.distinct(), ["partition", "offset", "batch_id"], "left_anti")


def _stamps(spark: SparkSession, replays_path: str) -> list[int]:
    """Replays whose rows are stored completely."""
    return [int(name) for name in finished_folders(spark, replays_path) if name.isdigit()]


def replay_quarantine(spark: SparkSession, table_path: str, quarantine_path: str, replays_path: str,
                      repair=with_semicolons_as_commas, table_name: str | None = None) -> DataFrame:
    """Appends the quarantined messages that decode after ``repair`` to the readings table, and returns them.

    ``repair`` maps the raw payload column to one that the decoder reads.  All
    rows get one batch_id above any in the table, so that the next rollup takes
    them up.  ``table_name`` is the catalog table over ``table_path``, if there is
    one.  Messages that still fail stay in the quarantine.
    """
    done = set(list_names(spark, replays_path))
    for stamp in _stamps(spark, replays_path):
        if f"{stamp}.done" not in done:
            _append(spark, table_path, replays_path, stamp, table_name)
    newest = spark.read.schema(schemas.SENSORS).parquet(table_path).agg(F.max("batch_id")).first()[0]
    stamp = max(time.time_ns() // 1_000_000, (newest or 0) + 1)
    waiting = open_quarantine(spark, quarantine_path, replays_path)
    decoded = M.decode_gateway_messages(waiting.withColumn("value", repair(F.col("raw"))), keep=("partition", "offset", "batch_id"))
    decoded.select("partition", "offset", "id", "value", "input_time", "ip", F.col("batch_id").alias("quarantined_in")).write.parquet(
        f"{replays_path}/{stamp}")
    _append(spark, table_path, replays_path, stamp, table_name)
    return _replayed(spark, replays_path, [stamp]).drop("quarantined_in").withColumn("batch_id", F.lit(stamp).cast("bigint"))
