"""Fields that must survive byte for byte: CSV ids, JSON times and log lines with control characters."""

import os

from telemetron.operators.messages import decode_gateway_messages
from telemetron.plans import rollup
from telemetron.sources.access_log import parse_access_log
from tests.helpers import rows


def test_csv_summary_writes_its_file(spark, sf0001, scratch):
    out = os.path.join(scratch, "summary")
    summary = rollup.run_csv_summary(spark, sf0001, out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert [line.rsplit(",", 3)[0] for line in lines] == [r.id for r in summary.collect()]


def test_both_message_forms_give_one_time(spark):
    # Messages made up for the test; the JSON time ends with a zero.
    texts = ["id=H1,value=44,time=1704067207.120,ip=192.0.2.1", '{"id":"H1","value":"44","time":1704067207.120,"ip":"192.0.2.1"}']
    df = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "value binary")
    decoded = rows(decode_gateway_messages(df, keep=()).select("input_time"))
    assert decoded == [("1704067207120",)] * 2


def test_log_line_with_a_nul_in_its_agent(spark):
    # A log line made up for the test.
    line = '10.0.0.1 - - [01/Jan/2026:00:00:00 +0200] "GET /metrics/ HTTP/1.1" 200 5 "-" "a\x00b" "-"'
    assert rows(parse_access_log(spark.createDataFrame([(line,)], "value string")).select("status", "user_agent")) == [(200, "a\x00b")]
