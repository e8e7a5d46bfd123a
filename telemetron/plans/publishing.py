"""Republishing stamped readings as bare Avro datums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron.functions.avro import with_avro
from telemetron.operators.messages import to_record_layout
from telemetron.sources import csv_text
from telemetron.sources.tables import read_lines


def export_avro(stamped: DataFrame) -> DataFrame:
    """Each stamped reading with its Avro datum (fields bound by name, never by position)."""
    return with_avro(to_record_layout(stamped))


def run_export_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_avro(csv_text.parse_strict(read_lines(spark, tables_dir, "stamped_csv")))
