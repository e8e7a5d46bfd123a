"""Dictionary tables held in a relational database, read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dictionary(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    """A whole JDBC table; the database supplies the schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_dictionary_query(spark: SparkSession, url: str, query: str, names: list[str], **options: str) -> DataFrame:
    """The result of ``query`` run in the database, columns renamed by position to ``names``."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().toDF(*names)
