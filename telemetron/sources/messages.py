"""The message topic as a DataFrame, in batch or as a stream.

A topic has the columns a Kafka source delivers: ``key``, ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``.  The
same columns can come from Parquet files (a topic copy), which is how the
jobs run where no broker is reachable.
"""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession

from telemetron import schemas


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A topic copy stored as Parquet (batch)."""
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def _exact_glob(path: str) -> str:
    """A glob that matches exactly one file, so a file stream can watch a single file."""
    head, tail = os.path.split(path)
    return os.path.join(head, f"[{tail[0]}]{tail[1:]}") if tail else path


def read_messages_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_servers: str | None = None,
    topic: str | None = None,
    starting_offsets: str | None = None,
    max_files_per_trigger: int | None = None,
    **kafka_options: str,
) -> DataFrame:
    """The topic as a streaming DataFrame.

    With ``kafka_servers`` and ``topic`` it subscribes to a broker;
    ``starting_offsets`` is ``earliest`` for replays and the consumer default
    otherwise.  Without them it watches Parquet files with the topic's columns
    under ``path`` (a folder, or a single file).
    """
    if kafka_servers:
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("subscribe", topic)
        if starting_offsets:
            reader = reader.option("startingOffsets", starting_offsets)
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load()
    if path is None:
        raise ValueError("either a path or kafka_servers and topic are required")
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if os.path.isfile(local) and not _glob.has_magic(path):
        path = _exact_glob(path)
    return reader.parquet(path)
