"""Exact de-duplication of texts as a stateful stream.

Documents arrive as digests.  A disk-backed state store keeps one entry for each
digest and never expires it: the greatest document id so far, the place of that
row and the number of rows.  Later runs with the same checkpoint go on from that
state.  Where a digest was met again, the full texts are compared, so a digest
shared by different texts can't merge them.

Only DataFrame operations run on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.rows import small, with_place
from telemetron.session import STATE_STORE, work_dir
from telemetron.sources.tables import read_table


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remember_digests(arrivals: DataFrame, groups_path: str, checkpoint_path: str) -> None:
    """Runs a stream of (digest, id, place) through the state store until its source is drained.

    Every micro-batch writes the entries that it changed, under its own number,
    so a repeated micro-batch replaces its output.
    """
    conf = arrivals.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        changed = arrivals.groupBy("digest").agg(
            F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("group_size"))
        changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).trigger(
            availableNow=True).foreachBatch(
            lambda rows, batch: rows.write.mode("overwrite").parquet(f"{groups_path}/batch={batch}")).start().awaitTermination()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(id, keep_id, group_size, kept, digest, place) for every row of ``docs``.

    Rows are equal when their texts are, but for the case of A-Z; null counts as
    empty.  The row with the greatest id stays (null is the smallest id), and of
    rows with that same id the one with the greatest place.  ``place`` is the
    row's place by ``with_place``.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-duplicates")
    texts = with_place(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    texts.select("id", "place", digest(normalised(F.col("text"))).alias("digest")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    remember_digests(spark.readStream.schema(digests.schema).parquet(f"{folder}/digests"), f"{folder}/groups", f"{folder}/state")
    groups = spark.createDataFrame([], digests.select("digest", F.struct("id", "place").alias("keep"), F.lit(0).cast("long").alias(
        "group_size")).schema) if digests.isEmpty() else spark.read.parquet(f"{folder}/groups").groupBy("digest").agg(
        F.max("keep").alias("keep"), F.max("group_size").alias("group_size"))

    found = digests.join(groups, "digest")
    found.where("group_size > 1").select("place", "digest").write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    met = texts.join(small(hits), "place").withColumn("text", normalised(F.col("text")))
    met.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high").select(
        "digest").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    if not shared.isEmpty():  # different texts with one digest: their groups are formed by the texts themselves
        met = met.join(shared, "digest")
        apart = met.groupBy("digest", "text").agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("group_size"))
        found = found.join(shared, "digest", "left_anti").unionByName(met.join(apart, ["digest", "text"]).drop("text"))
    return found.select(
        F.col("id").alias(id_column), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"), "digest", "place")


def run_exact_duplicates(spark, tables_dir: str) -> DataFrame:
    """Exact duplicates in the whole documents table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256").drop("place")
