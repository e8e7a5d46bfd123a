"""Per-sensor statistics, high-water marks, dictionary joins and latest-seen filters.

Aggregations are declared with ``groupBy().agg()`` so Spark plans them as a
partial (map-side) and a final aggregate: a hot sensor that holds a large
share of the rows is reduced inside each input task before the shuffle.
Statistics are computed before the dictionary joins, so the joins see one row
per sensor rather than one per reading.

Dictionary joins are plain inner equi-joins; adaptive query execution turns
them into broadcast joins when the runtime size of a side is under the
broadcast threshold, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_stats(value: str = "value") -> list[Column]:
    """max, min, avg of a measurement; NaN is the largest value and makes avg NaN."""
    v = F.col(value)
    return [F.max(v).alias("max"), F.min(v).alias("min"), F.avg(v).alias("avg")]


def sensor_stats(readings: DataFrame) -> DataFrame:
    """(id, max, min, avg) per sensor over every reading; repeated rows count again."""
    return readings.groupBy("id").agg(*value_stats())


def sensor_stats_last_seen(readings: DataFrame, stamp: str = "time_bucket") -> DataFrame:
    """(id, avg, max, min, max_time): all-history statistics and each sensor's newest stamp."""
    v = F.col("value")
    return readings.groupBy("id").agg(
        F.avg(v).alias("avg"), F.max(v).alias("max"), F.min(v).alias("min"), F.max(stamp).alias("max_time")
    )


def high_water_mark(df: DataFrame, stamp: str = "batch_id") -> DataFrame:
    """One row, ``mark``: the largest stamp, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(stamp), F.lit(0)).cast("bigint").alias("mark"))


def mark_value(df: DataFrame, stamp: str = "batch_id") -> int:
    """The high-water mark as a Python int (one scalar fetched from the cluster)."""
    return int(high_water_mark(df, stamp).first()["mark"])


def select_new_batches(readings: DataFrame, after: int, upto: int, stamp: str = "batch_id") -> DataFrame:
    """Rows whose batch is strictly after ``after`` and at most ``upto``.

    Both bounds are literals, so they reach the Parquet scan as pushed filters
    and, on a table partitioned by batch, as partition filters.
    """
    s = F.col(stamp)
    return readings.where((s > F.lit(after)) & (s <= F.lit(upto)))


def with_sensor_type(stats: DataFrame, sensor_data: DataFrame) -> DataFrame:
    """Adds ``type`` by inner join on the exact id; description is not carried."""
    return stats.join(sensor_data.select("id", "type"), "id", "inner")


def with_location(stats: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Adds ``location`` by inner join on the exact id."""
    return stats.join(sensor_location.select("id", "location"), "id", "inner")


def enrich(stats: DataFrame, sensor_data: DataFrame, sensor_location: DataFrame) -> DataFrame:
    """Type and location joined onto per-sensor rows; unknown ids drop, duplicate ids multiply."""
    return with_location(with_sensor_type(stats, sensor_data), sensor_location)


def only_latest(stats: DataFrame, stamp: str = "max_time") -> DataFrame:
    """Rows whose ``stamp`` equals the largest stamp of all rows, ties included.

    The maximum is a scalar subquery over the same statistics, evaluated once
    and compared as a constant.
    """
    newest = stats.select(F.max(stamp)).scalar()
    return stats.where(F.col(stamp) == newest)


def order_by_sensor(df: DataFrame) -> DataFrame:
    """Global ascending sort by id in UTF-8 byte order (T1 < T10 < T2)."""
    return df.orderBy("id")
