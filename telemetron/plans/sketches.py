"""Mergeable summaries of readings: quantiles of any period without the readings.

Each sensor kind and UTC day has one KLL sketch, whose size hardly depends on the
number of readings.  New batches are summarised alone and merged into the days
that they touch, late readings included.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.functions.readings import with_event_ms, with_kind
from telemetron.functions.timefmt import utc_date
from telemetron.session import work_dir
from telemetron.sinks.files import path_exists
from telemetron.sinks.upsert import read_upserted, upsert
from telemetron.sources.tables import read_table

#: Size parameter of a sketch: ranks are off by less than 0.3 % of all values, and a day takes 20 kB at most.
SKETCH_K = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def read_day_sketches(spark: SparkSession, path: str) -> DataFrame:
    """(kind, day, sketch): one row for each kind and day."""
    return read_upserted(spark, path, ["kind", "day", "sketch"])


def add_to_sketches(readings: DataFrame, path: str) -> None:
    """Summarises the batches that the sketches at ``path`` don't hold yet.

    Readings without a kind or an event time, and NaN, are skipped.  Each call
    writes one partition, named by the newest batch it holds, so a call that
    stops early leaves no trace.  One call at a time.
    """
    spark = readings.sparkSession
    known = path_exists(spark, path)
    held = spark.read.parquet(path).agg(F.max("_batch")).first()[0] if known else None
    upto = readings.agg(F.max("batch_id")).first()[0]
    if upto is None or (held is not None and upto <= held):
        return
    fresh = readings.where(F.col("batch_id").between(0 if held is None else held + 1, upto))
    values = with_kind(with_event_ms(fresh)).where("kind is not null and event_ms is not null and not isnan(value)")
    days = values.groupBy("kind", utc_date(F.col("event_ms")).alias("day")).agg(F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch"))
    if known:
        touched = read_day_sketches(spark, path).join(days.select("kind", "day"), ["kind", "day"], "left_semi")
        days = days.unionByName(touched).groupBy("kind", "day").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    upsert(days, path, ["kind", "day"], upto)


def period_quantiles(sketches: DataFrame, period: Column) -> DataFrame:
    """(kind, period, n, p05, p50, p95) from day sketches alone; ``n`` is exact, quantiles are values that occurred."""
    merged = sketches.groupBy("kind", period).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.withColumns({"n": F.kll_sketch_get_n_double("sketch")} | {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in QUANTILES.items()}).drop("sketch")


def run_value_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of every month, from sketches of all stored readings."""
    path = os.path.join(work_dir(spark, "value_sketches"), "sketches")
    add_to_sketches(read_table(spark, tables_dir, "sensors"), path)
    return period_quantiles(read_day_sketches(spark, path), F.trunc("day", "month").alias("month"))
