"""Access-log parsing, gateway summaries and approximate reports."""

import numpy as np
from pyspark.sql import functions as F

from telemetron.plans import checks, gateway
from telemetron.sources.access_log import parse_access_log
from tests.helpers import rows

# Made-up access-log lines.
LOG = [
    '192.0.2.1 - - [01/Jan/2024:02:00:07 +0200] "GET /metrics/?device=T1&metrics=21.50 HTTP/1.1" 200 32 "-" "probe" "-"',
    '192.0.2.2 - - [01/Jan/2024:02:00:08 +0200] "GET /index.html HTTP/1.1" 200 612 "-" "probe" "-"',
    '192.0.2.3 - - [01/Jan/2024:02:00:09 +0200] "GET /metrics/?device=T1 HTTP/1.1" 500 0 "-" "probe" "-"',
    '192.0.2.4 - - [01/Jan/2024:02:00:09 +0200] "\\x16\\x03" 400 0 "-" "-" "-"',
    '192.0.2.5 - - [01/Jan/2024:02:00',
]


def test_access_log_lines(spark):
    df = spark.createDataFrame([(line,) for line in LOG], "value string")
    got = rows(parse_access_log(df))
    assert len(got) == 4
    first = got[0]
    assert (first[0], str(first[1]), first[2], first[3], first[4], first[5], first[6], first[7], first[8], first[9]) == (
        "192.0.2.1", "1704067207.000", "GET", "/metrics/?device=T1&metrics=21.50", "HTTP/1.1", 200, 32, None, "probe", None)
    assert got[3][2:5] == (None, None, None)
    backfill = rows(gateway.access_log_backfill(df))
    assert backfill == [("T1", 21.5, "1704067207000", "192.0.2.1", 1704067207000)]


def test_client_request_rate_peak_is_earliest_minute(spark):
    df = spark.createDataFrame([("/", "a", "60.5"), ("/", "a", "61"), ("/", "a", "125"), ("/", "a", "126"), ("/", None, "1")],
                               "uri string, remote_addr string, start_time string").withColumn("start_time", F.col("start_time").cast("decimal(16,3)"))
    assert rows(gateway.client_request_rate(df)) == [("a", 4, 2, 60)]


def test_metrics_failures_by_cause(spark):
    df = spark.createDataFrame([("/metrics/", "a"), ("/metrics/?metrics=1", "a"), ("/metrics/?device=T1", "a"),
                                ("/metrics/?device=T1&metrics=1", None), ("/metrics/?device=T1&metrics=1", "a"), ("/x", "a")],
                               "uri string, remote_addr string").withColumn("start_time", F.lit(86400.5).cast("decimal(16,3)"))
    got = sorted((str(d), c, n) for d, c, n in rows(gateway.metrics_request_failures(df)))
    assert got == [("1970-01-02", c, 1) for c in sorted(["no_query", "no_device", "no_metrics", "no_address"])]


def _rank_ok(values, q, got, tol):
    v = np.sort(np.asarray(values))
    n = len(v)
    ranks = np.nonzero(v == got)[0] + 1
    return any(abs(r - q * n) <= tol * n + 1 for r in ranks)


def test_value_quantiles_within_rank_bounds(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/sensors.parquet")
    base = checks._kind_season_values(readings).select("kind", "season", "value").toPandas()
    for r in checks.approx_value_quantiles(readings).collect():
        vals = base[(base.kind == r.kind) & (base.season == r.season)]["value"].to_numpy()
        assert r.n == len(vals)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vals, q, got, 0.01)


def test_reconciliation_matches_as_multisets(spark):
    from telemetron import schemas

    # Made-up log lines and topic messages: one matched, one lost on the way, one unlogged, one repeated.
    log = spark.createDataFrame([(line,) for line in [
        '10.0.0.1 - - [01/Jan/2024:02:00:07 +0200] "GET /metrics/?device=T1&metrics=21.50 HTTP/1.1" 200 32 "-" "a" "-"',
        '10.0.0.1 - - [01/Jan/2024:02:00:17 +0200] "GET /metrics/?device=T1&metrics=21.60 HTTP/1.1" 200 32 "-" "a" "-"',
        '10.0.0.2 - - [01/Jan/2024:02:00:20 +0200] "GET /metrics/?device=H1&metrics=40 HTTP/1.1" 200 32 "-" "a" "-"',
        '10.0.0.2 - - [01/Jan/2024:02:00:20 +0200] "GET /metrics/?device=H1&metrics=40 HTTP/1.1" 200 32 "-" "a" "-"',
    ]], "value string")
    payloads = [b"id=T1,value=21.50,time=1704067207.412,ip=10.0.0.1", b"id=H1,value=40,time=1704067220.001,ip=10.0.0.2",
                b"id=E1,value=0.001,time=1704067230.5,ip=10.0.0.3", b"T9,1,1704067230.5,ip", b"T1;1;1;ip"]
    msgs = spark.createDataFrame([(None, p, "t", 0, i, None, 0) for i, p in enumerate(payloads)], schemas.MESSAGES)
    [r] = gateway.gateway_topic_reconciliation(log, msgs).collect()
    assert (r.requests, r.messages, r.matched, r.request_only, r.message_only) == (4, 4, 2, 2, 2)
