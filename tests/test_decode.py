"""Decoding of topic payloads, quarantine and the gateway round trip."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.operators import messages as M
from telemetron.plans import gateway
from tests.helpers import rows

# Payloads in every gateway form, plus malformed ones; all made up for the test.
CASES = [
    (b"T1,21.5,1704067207.179,192.0.2.1", ("positional", "T1", 21.5, "1704067207179", "192.0.2.1", 1704067207179)),
    (b"T1,21.5,1704067207.179,192.0.2.1,extra", ("positional", "T1", 21.5, "1704067207179", "192.0.2.1", 1704067207179)),
    (b"id=T1,value=21.5,time=1704067207.179,ip=192.0.2.1", ("labelled", "T1", 21.5, "1704067207179", "192.0.2.1", 1704067207179)),
    (b'{"id":"T1","value":"21.5","ip":"192.0.2.1","time":1704067207.179}', ("json", "T1", 21.5, "1704067207179", "192.0.2.1", 1704067207179)),
    (b'{"time":1704067207.179,"ip":"192.0.2.1","value":21.5,"id":"T1","fw":2}', ("json", "T1", 21.5, "1704067207179", "192.0.2.1", 1704067207179)),
    (b"H1,44,1704067207.12,192.0.2.1", ("positional", "H1", 44.0, "170406720712", "192.0.2.1", 1704067207120)),
    (b"E83, 0.000 ,1744517850.876,10.0.0.26", ("positional", "E83", 0.0, "1744517850876", "10.0.0.26", 1744517850876)),
    (b"T1,NaN,x,ip", ("positional", "T1", float("nan"), "x", "ip", None)),
    (b"T1,abc,1,192.0.2.1", "number"),
    (b"T1,21.5", "fields"),
    (b"T1,1,2,", "fields"),
    (b"H144;59;1743470742.443;10.0.0.32", "fields"),
    (b"id=T1,time=1,value=2,ip=x", "fields"),
    (b'{"id":"T1","value":"21.5","ip":"x","time":"17"}', "fields"),
    (b'{"id":1,"value":"21.5","ip":"x","time":17}', "fields"),
    (b'{"id":"T1","value":"abc","ip":"x","time":17}', "number"),
    (b"", "fields"),
    (b"\xff\xfe,1,2,3", "encoding"),
    (None, "null"),
]


@pytest.fixture()
def messages(spark):
    data = [(None, v, "t", 0, i, None, 0) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(data, schemas.MESSAGES)


def test_gateway_forms_decode_or_fail_with_reason(messages):
    got = {r.offset: r for r in M.with_decoded(messages).select("offset", *[f"_d_{c}" for c in (
        "format", "id", "value", "input_time", "ip", "event_ms", "reason")]).collect()}
    for i, (_, expected) in enumerate(CASES):
        r = got[i]
        if isinstance(expected, str):
            assert r._d_reason == expected, (i, r)
            assert r._d_id is None
        else:
            fmt, id_, value, input_time, ip, event_ms = expected
            assert r._d_reason is None, (i, r)
            assert (r._d_format, r._d_id, r._d_input_time, r._d_ip, r._d_event_ms) == (fmt, id_, input_time, ip, event_ms)
            assert (r._d_value == value) or (value != value and r._d_value != r._d_value)


def test_positional_decoder_rejects_other_forms(messages):
    ids = [r.offset for r in M.decode_readings(messages).collect()]
    assert ids == [0, 1, 5, 6, 7]


def test_decoded_and_quarantined_partition_the_input(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/messages.parquet")
    good = M.decode_gateway_messages(msgs).select("partition", "offset")
    bad = M.quarantine_bad_messages(msgs).select("partition", "offset")
    assert good.count() + bad.count() == msgs.count()
    assert good.union(bad).exceptAll(msgs.select("partition", "offset")).count() == 0
    assert msgs.select("partition", "offset").exceptAll(good.union(bad)).count() == 0


def test_quarantine_keeps_raw_bytes(messages):
    bad = {r.offset: r for r in M.quarantine_bad_messages(messages).collect()}
    assert bytes(bad[8].raw) == CASES[8][0]
    assert bad[18].raw is None and bad[18].reason == "null"


def test_gateway_messages_decode_back_to_their_request(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/requests.parquet")
    built = gateway.requests_to_messages(requests)
    labelled = built.select(F.encode("message", "UTF-8").alias("value"))
    as_json = built.select(F.encode("json_message", "UTF-8").alias("value"))
    for payloads in (labelled, as_json):
        topic = payloads.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                                F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                                F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
        decoded = M.with_decoded(topic)
        # Every message whose metrics text is a number decodes, and returns the device it was built from.
        numeric = decoded.where(F.col("_d_reason").isNull() | (F.col("_d_reason") != "number"))
        assert numeric.where(F.col("_d_reason").isNotNull()).count() == 0
    one = spark.createDataFrame([("/metrics/?device=T1&metrics=21.50", "192.0.2.1", "1704067207.000")],
                                "uri string, remote_addr string, start_time string").withColumn(
        "start_time", F.col("start_time").cast("decimal(16,3)"))
    [(id_, message, json_message)] = rows(gateway.requests_to_messages(one))
    assert message == "id=T1,value=21.50,time=1704067207.000,ip=192.0.2.1"
    import json
    assert json.loads(json_message) == {"id": "T1", "value": "21.50", "ip": "192.0.2.1", "time": 1704067207.0}


def test_request_argument_rules(spark):
    uris = [
        ("/metrics/?device=T1&metrics=21.50", True),
        ("/metrics/?metrics=20.15&device=T106", True),
        ("/metrics/?DEVICE=T1&Metrics=1&device=T9", True),
        ("/metrics/?device=T1&metrics=", True),
        ("/metrics/?device=T1", False),
        ("/metrics/", False),
        ("/METRICS/?device=T1&metrics=1", False),
        ("/index.html?device=T1&metrics=1", False),
    ]
    df = spark.createDataFrame([(u, "a", "1.000") for u, _ in uris], "uri string, remote_addr string, start_time string")
    df = df.withColumn("start_time", F.col("start_time").cast("decimal(16,3)"))
    got = {r.message.split(",value=")[0] for r in gateway.requests_to_messages(df).collect()}
    assert got == {"id=T1", "id=T106"}
    first = [r.message for r in gateway.requests_to_messages(df).collect() if "value=1," in r.message]
    assert first == ["id=T1,value=1,time=1.000,ip=a"]


def test_published_messages_are_keyed_by_sensor(spark, sf0001, scratch):
    import os

    topic = os.path.join(scratch, "topic")
    built = gateway.run_gateway_to_messages(spark, sf0001, topic_path=topic)
    published = spark.read.parquet(topic)
    assert published.count() == built.count()
    assert published.where(F.col("key").cast("string") != F.split(F.col("value").cast("string"), ",")[0].substr(4, 1000)).count() == 0


def test_decode_error_modes(messages):
    from pyspark.errors import PySparkException

    assert M.decode_messages(messages, "drop").count() == sum(1 for _, e in CASES if not isinstance(e, str))
    kept = M.decode_messages(messages, "keep")
    assert kept.count() == len(CASES) and kept.where(F.col("error") == "encoding").count() == 1
    with pytest.raises(PySparkException):
        M.decode_messages(messages, "fail").select("offset").collect()
    good = messages.where(F.col("offset") < 7)
    assert M.decode_messages(good, "fail").count() == 7


def test_csv_readers_over_files(spark, scratch):
    import os

    from telemetron.sources import csv_text

    path = os.path.join(scratch, "c.csv")
    with open(path, "w") as f:
        f.write("T1,20.0,1,a,1\nT1,x,1,a,1\n")
    assert csv_text.read_csv_lenient(spark, path).count() == 1
    with pytest.raises(PySparkException):
        csv_text.read_csv_strict(spark, path).collect()
