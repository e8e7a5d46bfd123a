"""Benchmark decontamination by spaced seeds.

A seed is a hash of words under a fixed mask that ignores some positions, so a
passage still shares seeds with its source after words were replaced.  Seeds of
the benchmark are joined with those of all documents.  Around every hit the
document is laid over the benchmark item word by word, and the item has leaked
if most words agree in some window.

Only DataFrame operations are used.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.rows import small, with_place
from telemetron.session import work_dir
from telemetron.sources.tables import read_table

#: Word positions of the masks for windows of 13 words: with up to two words replaced, one mask still fits somewhere.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 5, 6))
#: Words of the window that must agree, and the share of them that does.
WINDOW, AGREE = 13, 0.8


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def masks_for(length: int) -> list[tuple[int, ...]]:
    """Masks for an item of fewer than 13 words, one of which misses all words that may be replaced.

    The words are dealt to a few parts, and each mask leaves out as many parts as
    there may be replaced words.
    """
    replaced = length - math.ceil(AGREE * length)
    parts = 2 * replaced + 1
    return [tuple(i for i in range(length) if i % parts not in out) for out in itertools.combinations(range(parts), replaced)]


def _seeds(table: DataFrame, keep: list[str], masks: list[tuple[int | None, tuple[int, ...]]], items: bool = False) -> DataFrame:
    """(keep, seed, at): the hash of each mask at each word position of the array column ``words``.

    A mask made for one length serves only ``items`` of that length, from their first word.
    """
    def at(i):
        def fits(length, mask):
            return (i == 0) & (F.size("words") == length) if items and length else i + mask[-1] < F.size("words")
        return F.array(*[F.when(fits(length, mask), F.xxhash64(F.lit(k), *[F.get("words", i + o) for o in mask]))
                         for k, (length, mask) in enumerate(masks)])
    filled = table.where(F.size("words") > 0)
    positions = filled.select(*keep, F.posexplode(F.transform(F.sequence(F.lit(0), F.size("words") - 1), at)).alias("at", "seeds"))
    return positions.select(*keep, "at", F.explode("seeds").alias("seed")).where("seed is not null")


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(id, item, first_word, agreeing, window, place) for each document row and benchmark item that leaked into it.

    An item has leaked where at least 80 % of 13 words in a row agree with the
    document, or of all its words if it has fewer.  first_word is the place of
    that window in the document, counted in words from 0.  Items without words
    leak nowhere.  Null ids are kept as null; equal rows are reported each.
    Other columns are not read.
    """
    folder = work_dir(docs.sparkSession, "decontamination")
    items = with_place(benchmark.select(F.col(item_column).alias("item"), words(F.col(item_text_column)).alias("words"))).where(
        F.size("words") > 0).withColumnRenamed("place", "item_place")
    items.write.parquet(f"{folder}/items")
    items = docs.sparkSession.read.parquet(f"{folder}/items")
    # Items shorter than the window have masks of their own, made only for the lengths that occur.
    lengths = [r[0] for r in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW).distinct().orderBy("n").collect()]
    masks = [*[(None, mask) for mask in MASKS], *[(n, mask) for n in lengths for mask in masks_for(n)]]

    texts = with_place(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    wanted = _seeds(items, ["item_place"], masks, items=True).withColumnRenamed("at", "item_at")
    found = _seeds(texts.select("place", words(F.col("text")).alias("words")), ["place"], masks)
    found.join(small(wanted), "seed").select("place", "item_place", (F.col("at") - F.col("item_at")).alias("shift")).distinct().write.parquet(
        f"{folder}/hits")
    hits = docs.sparkSession.read.parquet(f"{folder}/hits")

    laid = texts.join(small(hits), "place").withColumn("text", words(F.col("text"))).join(small(items), "item_place")
    size = F.least(F.size("words"), F.lit(WINDOW))
    agrees = F.transform("words", lambda w, i: F.when((i + F.col("shift") >= 0) & (F.get("text", i + F.col("shift")) == w), 1).otherwise(0))
    sums = F.transform(F.sequence(F.lit(0), F.size("words") - F.col("window")), lambda i: F.struct(
        F.aggregate(F.slice("agrees", i + 1, F.col("window")), F.lit(0), lambda a, b: a + b).alias("agreeing"),
        (-i - F.col("shift")).alias("before")))
    best = laid.select("id", "place", "item", "item_place", "shift", "words", agrees.alias("agrees"), size.alias("window")).select(
        "id", "place", "item", "item_place", "window", F.array_max(sums).alias("best")).where(
        F.col("best.agreeing") >= AGREE * F.col("window"))
    return best.groupBy("place", "item_place").agg(
        F.first("id").alias(id_column), F.first("item").alias(item_column), F.first("window").alias("window"),
        F.max("best").alias("best")).select(
        id_column, item_column, F.greatest(F.lit(0), -F.col("best.before")).alias("first_word"), F.col("best.agreeing").alias("agreeing"), "window", "place")


def run_leaked_items(spark, tables_dir: str) -> DataFrame:
    """Benchmark items in the whole documents table."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("place")
