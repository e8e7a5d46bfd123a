"""Table readers.

Tables live either in the catalog or as Parquet under a folder, one
``<name>.parquet`` per table.  Readers only declare the scan; Catalyst pushes
filters and column pruning into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemetron.session import settings

TABLE_NAMES = (
    "messages", "requests", "access_log", "sensor_data", "sensor_location",
    "sensors", "aggregation", "stamped_csv", "replay_csv",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table such as ``sensors`` or ``aggregation``."""
    return spark.table(name)


def read_lines(spark: SparkSession, tables_dir: str, name: str, column: str = "line") -> DataFrame:
    """A table of text lines (one column), e.g. a CSV file kept as lines."""
    return read_table(spark, tables_dir, name).select(column)


def read_small_partitions(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Reads a folder with very many small partitions, such as the minutes of an archive.

    Spark would list up to 10,000 folders with a task each, and starting a task takes longer than listing one.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    with settings(spark, spark__sql__sources__parallelPartitionDiscovery__parallelism=str(tasks)):
        return spark.read.schema(schema).format(fmt).load(path)
