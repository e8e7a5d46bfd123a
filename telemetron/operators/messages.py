"""Row-level operators on topic messages and decoded readings.

All of them are projections and filters, so they work unchanged on batch and
streaming DataFrames and pipeline into one whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions import decode as D
from telemetron.functions import timefmt as TF

READING_COLUMNS = ("id", "value", "input_time", "ip")


def with_decoded(messages: DataFrame, forms: tuple[str, ...] = (D.POSITIONAL, D.LABELLED, D.JSON)) -> DataFrame:
    """Messages with ``_d_*`` columns holding the decode result (fields or failure reason)."""
    return D.add_decoded(messages, "value", forms, "_d_")


def _decoded(*names: str) -> list:
    return [F.col(f"_d_{n}").alias(n) for n in names]


def _keep_rows(decoded: DataFrame, keep_ok: bool, cols: list) -> DataFrame:
    """Rows that decode (or fail), projected onto ``cols``.

    A plain filter on the failure reason would be pushed below the decoding
    projections and re-evaluate the whole decoder inside the filter.  Emitting
    the kept rows through ``explode`` of a zero-or-one element array (a
    Generate node) keeps the decoder evaluated once per message.
    """
    ok = F.col("_d_reason").isNull() if keep_ok else F.col("_d_reason").isNotNull()
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return decoded.select(F.explode(F.when(ok, F.array(row))).alias("_r")).select(
        *[F.col("_r").getField(n).alias(n) for n in _field_names(decoded, cols)]
    )


def _field_names(df: DataFrame, cols: list) -> list[str]:
    return df.select(*cols).columns


def decode_readings(messages: DataFrame) -> DataFrame:
    """Positional messages decoded into typed readings; others are dropped.

    Columns: partition, offset, id, value, input_time, ip, event_ms.
    """
    d = with_decoded(messages, (D.POSITIONAL,))
    return _keep_rows(d, True, ["partition", "offset", *_decoded("id", "value", "input_time", "ip", "event_ms")])


def decode_gateway_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Messages in any gateway form (positional, labelled, JSON) decoded into readings.

    Columns: ``keep`` columns of the message, then format, id, value,
    input_time, ip, event_ms.  Messages that do not decode are dropped.
    """
    d = with_decoded(messages)
    return _keep_rows(d, True, [*keep, *_decoded("format", "id", "value", "input_time", "ip", "event_ms")])


def decode_messages(messages: DataFrame, on_error: str = "fail",
                    forms: tuple[str, ...] = (D.POSITIONAL, D.LABELLED, D.JSON)) -> DataFrame:
    """Decoded readings with a choice of what a message that does not decode does.

    ``on_error``: ``fail`` stops the job at the first such message, ``drop``
    skips it, ``keep`` keeps every message with null fields and an ``error``
    column holding the failure reason.
    """
    d = with_decoded(messages, forms)
    fields = _decoded("id", "value", "input_time", "ip", "event_ms")
    if on_error == "drop":
        return _keep_rows(d, True, ["partition", "offset", *fields])
    if on_error == "keep":
        return d.select("partition", "offset", *fields, F.col("_d_reason").alias("error"))
    if on_error == "fail":
        guard = F.when(F.col("_d_reason").isNull(), F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("message does not decode ("), F.col("_d_reason"), F.lit(") at partition "),
            F.col("partition").cast("string"), F.lit(" offset "), F.col("offset").cast("string"))))
        return d.where(guard).select("partition", "offset", *fields)
    raise ValueError(f"on_error must be fail, drop or keep, not {on_error!r}")


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages no decoder accepts, with the first failure reason and the raw bytes.

    Together with :func:`decode_gateway_messages` this partitions the input.
    """
    d = with_decoded(messages)
    return _keep_rows(d, False, ["partition", "offset", "timestamp", F.col("_d_reason").alias("reason"), F.col("value").alias("raw")])


def arrival_ms(ts: Column | None = None) -> Column:
    """The topic record's timestamp in epoch milliseconds, rounded down."""
    return TF.ms_from_instant(F.col("timestamp") if ts is None else ts)


def stamp_ingest_time(decoded: DataFrame, clock: Column | None = None) -> DataFrame:
    """Adds ``time_bucket``: the per-record processing clock in epoch ms.

    By default the clock is the topic record's own timestamp, so a replay
    stamps the same rows the same way; pass ``F.current_timestamp()`` for the
    wall clock.
    """
    clock = F.col("timestamp") if clock is None else clock
    return decoded.withColumn("time_bucket", TF.ms_from_instant(clock))


def assign_time_buckets(df: DataFrame, millis: str = "time_bucket", tz: str = "UTC") -> DataFrame:
    """Adds the archive directory columns from one ms stamp: ``dateid`` and ``batchId``.

    ``dateid`` is the hour of the stamp (``yyyy-MM-dd-HH``) in time zone
    ``tz`` (UTC by default) and ``batchId`` the epoch minute.  Both come from
    the same column, so a minute always lies within its hour directory.
    """
    ms = F.col(millis)
    local = TF.utc_ntz(ms) if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), TF.utc_ntz(ms))
    return df.withColumn("dateid", F.date_format(local, "yyyy-MM-dd-HH")).withColumn("batchId", TF.epoch_minute(ms))


def route_readings(df: DataFrame) -> DataFrame:
    """Adds ``route``: 'temperature' when the id contains an upper-case T anywhere, else 'rest'."""
    return df.withColumn("route", route_of(F.col("id")))


def route_of(sensor_id: Column) -> Column:
    return F.when(F.coalesce(sensor_id.contains("T"), F.lit(False)), F.lit("temperature")).otherwise(F.lit("rest"))


def to_record_layout(df: DataFrame) -> DataFrame:
    """Projects onto the five published record fields, bound by name."""
    return df.select(
        F.col("id").cast("string"),
        F.col("value").cast("double"),
        F.col("input_time").cast("string"),
        F.col("ip").cast("string"),
        F.col("time_bucket").cast("bigint"),
    )
