"""Alerts on messages that the gateway accepted but that never reached the topic in time.

The gateway answers a request before its message is sent, so neither the device
nor the access log shows a loss.  Here the requests and the topic are matched as
two streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetron.plans.gateway import requests_with_message

ALERTS = "id string, value string, start_time decimal(16,3), ip string"
FIELDS = ("id", "value", "start_time", "ip")


def watch_lost_publishes(requests: DataFrame, arrivals: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                         tolerance: str = "60 seconds", disorder: str = "1 hour") -> StreamingQuery:
    """Appends one alert for each request whose message isn't on the topic within ``tolerance`` of its start.

    ``requests`` is a stream of gateway requests, and ``arrivals`` one of the
    topic's messages as (id, value, start_time, ip, timestamp).  Equal requests
    count as one.  An alert is final: it is raised when both streams have passed
    the request by ``tolerance`` and ``disorder``, by which rows of a stream may
    be out of order.  Requests that wait for that are the job's only state.
    Spark records which files belong to a finished micro-batch, so a restart
    neither loses nor repeats alerts.
    """
    started = F.timestamp_millis((F.col("start_time") * 1000).cast("long"))
    asked = requests_with_message(requests).withColumn("started", started).withWatermark("started", disorder).dropDuplicates([*FIELDS, "started"])
    arrived = arrivals.select(*[F.col(name).alias(f"sent_{name}") for name in FIELDS], "timestamp").withWatermark("timestamp", disorder)
    in_time = F.expr(f"timestamp >= started - interval {disorder} and timestamp <= started + interval {tolerance}")
    for name in FIELDS:
        in_time = in_time & (F.col(name) == F.col(f"sent_{name}"))
    lost = asked.join(arrived, in_time, "left_outer").where("sent_id is null").select(*FIELDS)
    return (lost.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_lost_publishes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(path)
