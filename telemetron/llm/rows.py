"""Places of rows that lead from a small result back to the full rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.session import work_dir

#: Bytes of rows, written as JSON, up to which they are broadcast.
BROADCAST_BYTES = 80_000_000
PLACE = "struct<file:bigint,row:bigint>"


def _place() -> Column:
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def with_place(table: DataFrame) -> DataFrame:
    """Adds each row's file, as a hash of its path, and its number in that file.

    The table must be read from Parquet files.  However Spark splits the files
    among tasks, a row has the same place at every read.
    """
    return table.withColumn("place", _place())


def small(rows: DataFrame) -> DataFrame:
    """Marks measured rows for broadcast if they are small; beyond the bound Spark shuffles both sides."""
    size = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def without_places(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose place isn't among the places of ``dropped``, with the columns of ``docs``.

    ``dropped`` is stored first, as it may be costly to compute.
    """
    gone = stored(dropped.select(F.col("place").alias("_dropped_place")).distinct(), f"{work_dir(docs.sparkSession, 'dropped')}/places")
    rows = docs.withColumn("_row_place", _place())
    return rows.join(small(gone), F.col("_row_place") == F.col("_dropped_place"), "left_anti").drop("_row_place")


def stored(table: DataFrame, path: str) -> DataFrame:
    """Writes a table and reads it back, so that later steps don't compute it again."""
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, learn: Column, id_column: str = "doc_id",
                    text_column: str = "text", each_class: bool = False) -> DataFrame:
    """(text, label) of up to ``most`` labelled rows, of each class if wanted, that meet ``learn``; always the same ones.

    Null labels and ids are left out.  The bound keeps what is fitted on the driver small.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).dropna().where(learn)
    parts = [rows.where(F.col("label") == k) for k in (0, 1)] if each_class else [rows.where("label in (0, 1)")]
    chosen = [part.orderBy(F.xxhash64("id"), "label").limit(most) for part in parts]
    wanted = chosen[0] if len(chosen) == 1 else chosen[0].union(chosen[1])
    return docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).join(
        F.broadcast(wanted), "id").select("text", "label")
