"""Gateway work over request tables and access logs.

The gateway turns ``GET /metrics/?device=<id>&metrics=<value>`` requests into
labelled (and JSON) topic messages, adding the request time and the client
address.  These jobs redo that over whole tables of requests, recover the
requests from the access log for backfills, and summarise gateway traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.functions import decode as D
from telemetron.functions import timefmt as TF
from telemetron.sources.access_log import parse_access_log
from telemetron.sources.tables import read_table

METRICS_PATH = "/metrics"


def _query_string(uri: Column) -> Column:
    pos = F.instr(uri, "?")
    return F.when(pos > 0, F.substring(uri, pos + 1, 1 << 30))


def _argument(query: Column, name: str) -> Column:
    args = F.split(query, "&", -1)
    named = F.filter(args, lambda a: a.contains("=") & (F.lower(F.substring_index(a, "=", 1)) == name))
    first = F.get(named, 0)
    return F.substring(first, len(name) + 2, 1 << 30)


def metrics_request_columns(uri: Column) -> dict[str, Column]:
    """is_metrics (path starts with /metrics), has_query, device and metrics arguments."""
    query = _query_string(uri)
    return {
        "is_metrics": F.coalesce(uri.startswith(METRICS_PATH), F.lit(False)),
        "has_query": query.isNotNull(),
        "device": _argument(query, "device"),
        "metrics": _argument(query, "metrics"),
    }


def requests_with_message(requests: DataFrame) -> DataFrame:
    """(id, value, start_time, ip) of every request that gives a message, with its arguments as received.

    A request gives a message when its path starts with ``/metrics``, its query
    holds both a ``device`` and a ``metrics`` argument and its address is known.
    """
    c = metrics_request_columns(F.col("uri"))
    ok = c["is_metrics"] & c["device"].isNotNull() & c["metrics"].isNotNull() & F.col("remote_addr").isNotNull()
    return requests.where(ok).select(
        c["device"].alias("id"), c["metrics"].alias("value"), F.col("start_time").cast("decimal(16,3)").alias("start_time"), F.col("remote_addr").alias("ip"))


def requests_to_messages(requests: DataFrame) -> DataFrame:
    """Metrics requests as the labelled and JSON messages the gateway publishes.

    ``time`` is printed with exactly three decimals.
    """
    message = F.concat(F.lit("id="), "id", F.lit(",value="), "value", F.lit(",time="), F.col("start_time").cast("string"), F.lit(",ip="), "ip")
    json_message = F.to_json(F.struct("id", "value", "ip", F.col("start_time").alias("time")))
    return requests_with_message(requests).select("id", message.alias("message"), json_message.alias("json_message"))


def metrics_request_failures(requests: DataFrame) -> DataFrame:
    """Daily counts of metrics-path requests that produce no message, by first cause."""
    c = metrics_request_columns(F.col("uri"))
    cause = (
        F.when(~c["has_query"], F.lit("no_query"))
        .when(c["device"].isNull(), F.lit("no_device"))
        .when(c["metrics"].isNull(), F.lit("no_metrics"))
        .when(F.col("remote_addr").isNull(), F.lit("no_address"))
    )
    day = TF.utc_date(F.floor(F.col("start_time") * 1000).cast("bigint"))
    failed = requests.where(c["is_metrics"]).select(day.alias("day"), cause.alias("cause")).where(F.col("cause").isNotNull())
    return failed.groupBy("day", "cause").agg(F.count(F.lit(1)).alias("n"))


def client_request_rate(requests: DataFrame) -> DataFrame:
    """Per client address: total requests and the busiest minute (earliest on ties)."""
    minute = (F.floor(F.col("start_time") / 60) * 60).cast("bigint")
    per_minute = requests.where(F.col("remote_addr").isNotNull()).groupBy("remote_addr", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("c")
    )
    best = F.max(F.struct(F.col("c"), (-F.col("minute")).alias("neg_minute")))
    per_addr = per_minute.groupBy("remote_addr").agg(F.sum("c").alias("total"), best.alias("b"))
    return per_addr.select("remote_addr", "total", F.col("b.c").alias("peak"), (-F.col("b.neg_minute")).alias("peak_minute"))


def gateway_status_summary(log_requests: DataFrame) -> DataFrame:
    """Hourly requests, bytes and metrics requests per response status."""
    hour = F.timestamp_seconds((F.floor(F.col("start_time") / 3600) * 3600).cast("bigint"))
    metrics = F.coalesce(F.col("uri").startswith(METRICS_PATH), F.lit(False))
    return log_requests.groupBy(hour.alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("body_bytes").alias("bytes"), F.count(F.when(metrics, 1)).alias("metrics")
    )


def access_log_backfill(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Readings recovered from the access log: requests -> labelled messages -> decoded readings."""
    requests = parse_access_log(lines, line_col)
    messages = requests_to_messages(requests).withColumn("payload", F.encode(F.col("message"), "UTF-8"))
    decoded = D.add_decoded(messages, "payload", (D.LABELLED,), "_d_")
    row = F.struct(*[F.col(f"_d_{n}").alias(n) for n in ("id", "value", "input_time", "ip", "event_ms")])
    return decoded.select(F.explode(F.when(F.col("_d_reason").isNull(), F.array(row))).alias("_r")).select("_r.*")


# Jobs over a folder of tables ------------------------------------------------

def run_access_log_to_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_access_log(read_table(spark, tables_dir, "access_log"))


def run_gateway_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gateway_status_summary(parse_access_log(read_table(spark, tables_dir, "access_log")))


def run_client_request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_request_rate(read_table(spark, tables_dir, "requests"))


def run_metrics_request_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_request_failures(read_table(spark, tables_dir, "requests"))


def run_gateway_to_messages(spark: SparkSession, tables_dir: str, topic_path: str | None = None,
                            kafka: dict | None = None) -> DataFrame:
    """Builds the gateway's messages and publishes the labelled ones keyed by sensor id.

    Without Kafka options the topic is a Parquet folder (a new one under the
    checkpoint root by default).
    """
    from telemetron.sinks.topic import publish_messages

    messages = requests_to_messages(read_table(spark, tables_dir, "requests"))
    if kafka is None and topic_path is None:
        import os

        from telemetron.session import work_dir
        topic_path = os.path.join(work_dir(spark, "gateway_to_messages"), "topic")
    publish_messages(messages, "id", "message", kafka=kafka, path=topic_path)
    return messages


def run_access_log_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log_backfill(read_table(spark, tables_dir, "access_log"))


def gateway_topic_reconciliation(lines: DataFrame, messages: DataFrame, line_col: str = "value") -> DataFrame:
    """Daily reconciliation of gateway metrics requests with the readings that reached the topic.

    A request and a topic reading (in any payload form) match when they carry
    the same sensor id, the same measurement value and the same UTC second.  Both sides are first
    reduced to counts per (id, second, value), so the full outer join works on
    distinct keys and a hot sensor spreads over many keys; repeated copies
    match as multisets.  Columns per UTC day (of the request or message
    second): requests, messages, matched, request_only (accepted by the
    gateway but never seen on the topic), message_only (on the topic without
    a logged request).
    """
    from telemetron.operators import messages as M

    requests = parse_access_log(lines, line_col)
    c = metrics_request_columns(F.col("uri"))
    logged = requests.where(c["is_metrics"] & c["device"].isNotNull() & c["metrics"].isNotNull() & (F.col("status") == 200))
    req_keys = logged.select(
        c["device"].alias("id"), F.floor(F.col("start_time")).cast("bigint").alias("sec"), D.number_value(c["metrics"]).alias("v")
    ).where(F.col("v").isNotNull()).groupBy("id", "sec", "v").agg(F.count(F.lit(1)).alias("r"))
    on_topic = M.decode_gateway_messages(messages, keep=()).where(F.col("event_ms").isNotNull())
    msg_keys = on_topic.select(
        "id", F.floor(F.col("event_ms") / 1000).cast("bigint").alias("sec"), F.col("value").alias("v")
    ).groupBy("id", "sec", "v").agg(F.count(F.lit(1)).alias("m"))
    both = req_keys.join(msg_keys, ["id", "sec", "v"], "full_outer").fillna(0, ["r", "m"])
    day = TF.utc_date(F.col("sec") * 1000)
    matched = F.least(F.col("r"), F.col("m"))
    return both.groupBy(day.alias("day")).agg(
        F.sum("r").alias("requests"), F.sum("m").alias("messages"), F.sum(matched).alias("matched"),
        F.sum(F.col("r") - matched).alias("request_only"), F.sum(F.col("m") - matched).alias("message_only"),
    )


def run_gateway_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gateway_topic_reconciliation(read_table(spark, tables_dir, "access_log"), read_table(spark, tables_dir, "messages"))


# SQL statements of the same results, for testing -------------------------------

# Access-log lines parsed in SQL with the same pattern (RE2 syntax is compatible).
ACCESS_LOG_REQUESTS_SQL = r"""
WITH m AS (
  SELECT regexp_extract(value, '^(\S+) - (.*?) \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] "(.*?)" ([0-9]+) ([0-9]+) "(.*?)" "(.*?)" "(.*)"$',
                        ['addr', 'usr', 'd', 'mon', 'y', 'h', 'mi', 's', 'sg', 'oh', 'om', 'req', 'st', 'b', 'ref', 'agent', 'fwd']) AS g
  FROM access_log WHERE regexp_matches(value, '^(\S+) - (.*?) \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] "(.*?)" ([0-9]+) ([0-9]+) "(.*?)" "(.*?)" "(.*)"$')),
t AS (
  SELECT g, try(make_timestamp(CAST(g.y AS BIGINT), list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], g.mon),
                               CAST(g.d AS BIGINT), CAST(g.h AS BIGINT), CAST(g.mi AS BIGINT), CAST(g.s AS DOUBLE))) AS local_ts,
         string_split(g.req, ' ') AS parts
  FROM m)
SELECT g.addr AS remote_addr,
       CAST(epoch(local_ts) - (CASE WHEN g.sg = '-' THEN -1 ELSE 1 END) * (CAST(g.oh AS INT) * 3600 + CAST(g.om AS INT) * 60) AS DECIMAL(16,3)) AS start_time,
       CASE WHEN len(parts) = 3 THEN parts[1] END AS method, CASE WHEN len(parts) = 3 THEN parts[2] END AS uri,
       CASE WHEN len(parts) = 3 THEN parts[3] END AS protocol,
       TRY_CAST(g.st AS INTEGER) AS status, TRY_CAST(g.b AS BIGINT) AS body_bytes, nullif(g.ref, '-') AS referer,
       g.agent AS user_agent, nullif(g.fwd, '-') AS forwarded_for
FROM t WHERE local_ts IS NOT NULL
"""

ACCESS_LOG_TO_REQUESTS_SQL = ACCESS_LOG_REQUESTS_SQL

GATEWAY_STATUS_SUMMARY_SQL = f"""
SELECT to_timestamp(CAST(floor(start_time / 3600) * 3600 AS BIGINT)) AS hour, status, count(*) AS requests,
       sum(body_bytes) AS bytes, count(*) FILTER (WHERE starts_with(uri, '/metrics')) AS metrics
FROM ({ACCESS_LOG_REQUESTS_SQL}) GROUP BY 1, 2
"""

CLIENT_REQUEST_RATE_SQL = """
WITH pm AS (SELECT remote_addr, CAST(floor(start_time / 60) * 60 AS BIGINT) AS minute, count(*) AS c
            FROM requests WHERE remote_addr IS NOT NULL GROUP BY 1, 2)
SELECT remote_addr, sum(c) AS total, max(c) AS peak, arg_min(minute, (-c, minute)) AS peak_minute FROM pm GROUP BY 1
"""

# Query arguments of a request uri, in SQL: the first name=value whose name matches case-insensitively.
_ARG_SQL = """list_filter(string_split(CASE WHEN instr(uri, '?') > 0 THEN substr(uri, instr(uri, '?') + 1) END, '&'),
                          lambda x: contains(x, '=') AND lower(split_part(x, '=', 1)) = '{name}')"""

METRICS_REQUEST_FAILURES_SQL = f"""
WITH r AS (SELECT *, {_ARG_SQL.format(name='device')} AS dev, {_ARG_SQL.format(name='metrics')} AS met
           FROM requests WHERE starts_with(uri, '/metrics')),
c AS (SELECT CAST(epoch_ms(CAST(floor(start_time * 1000) AS BIGINT)) AS DATE) AS day,
             CASE WHEN instr(uri, '?') = 0 THEN 'no_query' WHEN len(dev) = 0 THEN 'no_device'
                  WHEN len(met) = 0 THEN 'no_metrics' WHEN remote_addr IS NULL THEN 'no_address' END AS cause
      FROM r)
SELECT day, cause, count(*) AS n FROM c WHERE cause IS NOT NULL GROUP BY 1, 2
"""

ACCESS_LOG_BACKFILL_SQL = f"""
WITH r AS (SELECT *, {_ARG_SQL.format(name='device')} AS dev, {_ARG_SQL.format(name='metrics')} AS met
           FROM ({ACCESS_LOG_REQUESTS_SQL}) WHERE starts_with(uri, '/metrics')),
msg AS (SELECT 'id=' || substr(dev[1], 8) || ',value=' || substr(met[1], 9) || ',time=' || CAST(start_time AS VARCHAR)
               || ',ip=' || remote_addr AS message
        FROM r WHERE len(dev) > 0 AND len(met) > 0 AND remote_addr IS NOT NULL),
f AS (SELECT string_split(regexp_replace(message, ',+$', ''), ',') AS f FROM msg),
l AS (SELECT substr(f[1], 4) AS id, substr(f[2], 7) AS value_t, substr(f[3], 6) AS time_t, substr(f[4], 4) AS ip
      FROM f WHERE len(f) >= 4 AND starts_with(f[1], 'id=') AND starts_with(f[2], 'value=')
        AND starts_with(f[3], 'time=') AND starts_with(f[4], 'ip='))
SELECT id, CAST(regexp_replace(value_t, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS value, replace(time_t, '.', '') AS input_time, ip,
       CASE WHEN regexp_full_match(time_t, '[0-9]+(\\.[0-9]+)?')
            THEN CAST(split_part(time_t, '.', 1) AS BIGINT) * 1000 + CAST(rpad(substr(split_part(time_t, '.', 2), 1, 3), 3, '0') AS BIGINT) END AS event_ms
FROM l WHERE regexp_full_match(value_t, '\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\\s*')
"""

GATEWAY_TO_MESSAGES_SQL = f"""
WITH r AS (SELECT *, {_ARG_SQL.format(name='device')} AS dev, {_ARG_SQL.format(name='metrics')} AS met FROM requests
           WHERE starts_with(uri, '/metrics')),
a AS (SELECT substr(dev[1], 8) AS device, substr(met[1], 9) AS metrics, CAST(start_time AS VARCHAR) AS t, remote_addr
      FROM r WHERE len(dev) > 0 AND len(met) > 0 AND remote_addr IS NOT NULL)
SELECT device AS id, 'id=' || device || ',value=' || metrics || ',time=' || t || ',ip=' || remote_addr AS message,
       '{{"id":' || to_json(device) || ',"value":' || to_json(metrics) || ',"ip":' || to_json(remote_addr)
       || ',"time":' || t || '}}' AS json_message
FROM a
"""


def _reconciliation_sql() -> str:
    from telemetron.plans.topic_reports import decoded_messages_sql

    number = r"\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*"
    return f"""
WITH r AS (SELECT *, {_ARG_SQL.format(name='device')} AS dev, {_ARG_SQL.format(name='metrics')} AS met
           FROM ({ACCESS_LOG_REQUESTS_SQL}) WHERE starts_with(uri, '/metrics') AND status = 200),
req AS (SELECT substr(dev[1], 8) AS id, CAST(floor(start_time) AS BIGINT) AS sec,
               CAST(regexp_replace(substr(met[1], 9), '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS v
        FROM r WHERE len(dev) > 0 AND len(met) > 0 AND regexp_full_match(substr(met[1], 9), '{number}')),
rk AS (SELECT id, sec, v, count(*) AS r FROM req GROUP BY id, sec, v),
mk AS (SELECT id, event_ms // 1000 AS sec, value AS v, count(*) AS m
       FROM ({decoded_messages_sql()}) WHERE reason IS NULL AND event_ms IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT coalesce(rk.sec, mk.sec) AS sec, coalesce(rk.r, 0) AS r, coalesce(mk.m, 0) AS m
      FROM rk FULL OUTER JOIN mk ON rk.id = mk.id AND rk.sec = mk.sec AND rk.v = mk.v)
SELECT CAST(epoch_ms(sec * 1000) AS DATE) AS day, sum(r) AS requests, sum(m) AS messages, sum(least(r, m)) AS matched,
       sum(r - least(r, m)) AS request_only, sum(m - least(r, m)) AS message_only
FROM b GROUP BY 1
"""


GATEWAY_TOPIC_RECONCILIATION_SQL = _reconciliation_sql()
