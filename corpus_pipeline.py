"""Turns the documents table into packed training sequences.

Every stage is a function of (spark, docs, tables folder) and works on what the
stage before it kept.  All but the last return rows of documents, unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.llm.decontamination import leaked_items
from telemetron.llm.exact_duplicates import exact_duplicates
from telemetron.llm.near_duplicates import near_duplicates
from telemetron.llm.packing import pack_documents, tokenizer_file
from telemetron.llm.quality import score_quality
from telemetron.llm.rows import stored, with_place, without_places
from telemetron.session import small_batches, work_dir
from telemetron.sources.tables import read_table

#: Shorter benchmark items are common phrases: a document isn't dropped for them.
LEAST_ITEM_WORDS = 5
#: The id that ends every document in the packed sequences.
END_ID = 1


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    rows = with_place(docs.select("doc_id", "text"))
    scored = score_quality(rows, read_table(spark, tables_dir, "labels"), keep_columns=("place",))
    with small_batches(spark):
        return without_places(docs, scored.where("predicted = 0"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the greatest doc_id of equal texts."""
    return without_places(docs, exact_duplicates(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_places(docs, near_duplicates(docs).where("not stays"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item of at least five words."""
    leaked = leaked_items(docs, read_table(spark, tables_dir, "benchmark"))
    return without_places(docs, leaked.where(F.col("window") >= LEAST_ITEM_WORDS))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 2048 ids; they are stored, as batches are small only until this returns."""
    with small_batches(spark):
        return stored(pack_documents(docs, tokenizer_file(), END_ID), f"{work_dir(spark, 'packed')}/pieces")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is stored before the next one reads it."""
    folder, docs = work_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
