"""Streaming sessions: stretches of activity per sensor, and the silences between them.

A stretch ends where nothing follows for longer than a gap.  The state holds each
sensor's stretches, so readings may arrive in any order: a late one can lengthen,
join or start a stretch.  Points are first reduced to one short stretch for each
sensor and gap-long slot, so that a busy sensor sends little to its state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telemetron.functions import timefmt as TF
from telemetron.operators import messages as M
from telemetron.sinks.upsert import read_upserted, upsert
from telemetron.streaming.jobs import TEN_SECONDS

SESSION_GAP_MS = 1_800_000
SILENCE = timedelta(hours=24)
STRETCH = "id string, first bigint, last bigint, n bigint"
STATE = "first array<bigint>, last array<bigint>, n array<bigint>"


def merge_stretches(first: np.ndarray, last: np.ndarray, n: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins stretches, in any order, that overlap or lie at most ``gap`` apart; ``n`` adds up."""
    order = np.lexsort((last, first))
    first, last, n = first[order], last[order], n[order]
    starts = np.flatnonzero(np.append(True, first[1:] - np.maximum.accumulate(last)[:-1] > gap))
    return first[starts], np.maximum.reduceat(last, starts), np.add.reduceat(n, starts)


def _short_stretches(batches: Iterator[pd.DataFrame], gap: int) -> Iterator[pd.DataFrame]:
    for points in batches:
        slots = points["at"].groupby([points["id"], points["at"] // gap])
        yield slots.agg(first="min", last="max", n="size").reset_index(level=0)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, gap: int) -> Iterator[pd.DataFrame]:
    """Merges new stretches into the state and gives those that changed; one that was joined to another has 0 points."""
    known = state.get if state.exists else ([], [], [])
    new = pd.concat(batches)
    merged = merge_stretches(*(np.append(np.array(old, np.int64), new[name]) for old, name in zip(known, ("first", "last", "n"), strict=True)), gap)
    merged = tuple(column.tolist() for column in merged)
    state.update(merged)
    before, after = set(zip(*known, strict=True)), set(zip(*merged, strict=True))
    gone = {first for first, _, _ in before} - set(merged[0])
    changes = sorted(after - before) + [(first, first, 0) for first in sorted(gone)]
    if changes:
        yield pd.DataFrame(changes, columns=["first", "last", "n"]).assign(id=key[0])[["id", "first", "last", "n"]]


def stretches(points: DataFrame, gap: int, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Keeps the table of stretches of a stream of (id, at), without nulls, at ``path``."""
    # The functions are sent by value: Python workers need only pandas and NumPy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    short = points.mapInPandas(partial(_short_stretches, gap=gap), STRETCH)
    changed = short.groupBy("id").applyInPandasWithState(partial(_update, gap=gap), STRETCH, STATE, "update", GroupStateTimeout.NoTimeout)
    return changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(**(trigger or TEN_SECONDS)).foreachBatch(
        lambda batch, number: upsert(batch, path, ["id", "first"], number, deleted=F.col("n") == 0)).start()


def sensor_sessions(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Activity sessions per sensor (gaps of at most 30 minutes of event time); copies of a reading count once."""
    timed = M.decode_gateway_messages(messages).where(F.col("event_ms").isNotNull())
    return stretches(timed.select("id", F.col("event_ms").alias("at")).dropDuplicates(), SESSION_GAP_MS, path, checkpoint, trigger)


def read_sensor_sessions(spark: SparkSession, path: str) -> DataFrame:
    return read_upserted(spark, path, ["id", "first", "last", "n"]).withColumnsRenamed({"first": "first_ms", "last": "last_ms"})


def watch_silences(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, silence: timedelta = SILENCE) -> StreamingQuery:
    """Follows when each sensor reports, by arrival on the topic, for :func:`read_silence_alarms`.

    Messages that don't decode report no sensor but show that time has passed:
    they are kept under an empty id, and sensors with a ``=`` before theirs.
    """
    decoded = M.with_decoded(messages)
    points = decoded.select(F.when(F.col("_d_reason").isNull(), F.concat(F.lit("="), "_d_id")).otherwise("").alias("id"), F.unix_micros("timestamp").alias("at"))
    return stretches(points, silence // timedelta(microseconds=1), path, checkpoint, trigger)


def read_silence_alarms(spark: SparkSession, path: str, silence: timedelta = SILENCE) -> DataFrame:
    """(id, last_seen, raised_at, resumed_at) of every silence so far that was longer than ``silence``.

    An alarm is there as soon as any message shows that the time is over, while
    the sensor is still silent.  ``resumed_at`` is null until it reports again.
    ``silence`` is the one that the stream was started with.
    """
    active = read_upserted(spark, path, ["id", "first", "last"])
    now, length = active.select(F.max("last")).scalar(), silence // timedelta(microseconds=1)
    resumed = F.lead("first").over(Window.partitionBy("id").orderBy("first"))
    silent = active.where("id != ''").select(F.substring("id", 2, 2**31 - 1).alias("id"), "last", resumed.alias("resumed")).where(
        F.col("resumed").isNotNull() | (F.col("last") + length < now))
    return silent.select("id", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros(F.col("last") + length).alias("raised_at"),
                         F.timestamp_micros("resumed").alias("resumed_at"))
