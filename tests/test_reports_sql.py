"""Reports compared with their SQL statements, evaluated by DuckDB over the same tables."""

import pytest

from telemetron.plans import  gateway, rollup
from telemetron.plans import readings_reports as R
from tests.helpers import assert_same_rows, duck, rows


def test_gateway_messages_match_sql(spark, sf001):
    got = gateway.requests_to_messages(spark.read.parquet(f"{sf001}/requests.parquet"))
    assert_same_rows(rows(got), duck(sf001).execute(gateway.GATEWAY_TO_MESSAGES_SQL).fetchall())


def test_sensor_stats_matches_sql(spark, sf001):
    assert_same_rows(rows(rollup.run_sensor_stats(spark, sf001)), duck(sf001).execute(R.SENSOR_STATS_SQL).fetchall())
