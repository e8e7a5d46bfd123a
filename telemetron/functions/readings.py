"""Derived columns of stored readings: event time, kind, season and range checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.functions import sensors as SN
from telemetron.functions import timefmt as TF


def with_event_ms(readings: DataFrame, column: str = "event_ms") -> DataFrame:
    """Adds the reading's own event time (epoch ms) recovered from ``input_time``."""
    return readings.withColumn(column, TF.reading_event_ms(F.col("input_time")))


def with_kind(df: DataFrame) -> DataFrame:
    return df.withColumn("kind", SN.sensor_kind(F.col("id")))


def with_season(df: DataFrame, ms: str = "event_ms") -> DataFrame:
    """Adds ``month`` (UTC, 1-12) and ``season`` of an epoch-ms column."""
    month = TF.utc_month(F.col(ms))
    return df.withColumn("month", month).withColumn("season", TF.season_of_month(F.col("month")))


def with_range_checks(df: DataFrame) -> DataFrame:
    """Adds lo, hi, in_range and on_grid from ``value``, ``kind`` and ``season``."""
    cols = SN.ranges_columns(F.col("value"), F.col("kind"), F.col("season"))
    for name, c in cols.items():
        df = df.withColumn(name, c)
    return df


def checked_readings(readings: DataFrame) -> DataFrame:
    """Readings with event_ms, kind, month, season, lo, hi, in_range and on_grid."""
    return with_range_checks(with_season(with_kind(with_event_ms(readings))))
