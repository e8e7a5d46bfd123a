"""Keyed results of streaming jobs, stored as changes.

Each micro-batch writes the rows that it changed to a partition of its own, and a
repeated micro-batch replaces it.  Readers take the newest row of every key.  So
nothing written earlier is read or rewritten on the way, however old the key.
One stream (checkpoint) writes a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert(changes: DataFrame, path: str, keys: Sequence[str], batch: int, deleted: Column | None = None) -> None:
    """Stores the rows that micro-batch ``batch`` changed, one for each key at most.

    Rows that meet ``deleted`` remove their key.
    """
    rows = changes.select(
        "*", F.struct(*keys).alias("_key"), (F.lit(False) if deleted is None else deleted).alias("_deleted"), F.lit(batch).alias("_batch"))
    # Few changes give few files, however many partitions the state has.
    (rows.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))


def read_upserted(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The newest row of every key that isn't deleted."""
    newest = F.max_by(F.struct("_deleted", *columns), "_batch").alias("row")
    return spark.read.parquet(path).groupBy("_key").agg(newest).where("not row._deleted").select(*[f"row.{name}" for name in columns])
