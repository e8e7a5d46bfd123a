"""Publishing rows to a message topic (Kafka, or Parquet files with the topic's columns)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_topic_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """``key`` / ``value`` binary columns as a topic expects them; no key means unkeyed."""
    k = F.lit(None).cast("binary") if key is None else key.cast("string").cast("binary")
    return df.select(k.alias("key"), value.cast("binary").alias("value"))


def publish(records: DataFrame, *, kafka: dict | None = None, path: str | None = None) -> None:
    """Writes ``key``/``value`` records to Kafka (options such as ``kafka.bootstrap.servers``
    and ``topic``) or, without a broker, appends them as Parquet files under ``path``."""
    if kafka:
        writer = records.write.format("kafka")
        for name, value in kafka.items():
            writer = writer.option(name, value)
        writer.save()
    elif path:
        records.write.mode("append").parquet(path)
    else:
        raise ValueError("either kafka options or a path are required")


def publish_messages(messages: DataFrame, key_col: str, value_col: str, **target) -> None:
    """Publishes text messages keyed by a column (for example the sensor id)."""
    publish(as_topic_records(messages, F.encode(F.col(value_col), "UTF-8"), F.col(key_col)), **target)
