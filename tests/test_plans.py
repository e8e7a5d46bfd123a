"""Physical-plan properties that keep the jobs scalable."""

from telemetron.operators import messages as M
from telemetron.plans import anomalies, checks, readings_reports, rollup
from telemetron.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rollup_bounds_reach_the_scan_and_prune_columns(spark, sf001):
    rows = rollup.rollup_increment(read_table(spark, sf001, "sensors"), read_table(spark, sf001, "sensor_data"),
                                   read_table(spark, sf001, "sensor_location"), 100, 200)
    p = plan(rows)
    assert "GreaterThan(batch_id,100)" in p and "LessThanOrEqual(batch_id,200)" in p
    assert "ReadSchema: struct<id:string,value:double,batch_id:bigint>" in p


def test_statistics_are_aggregated_before_the_dictionary_joins(spark, sf001):
    df = readings_reports.run_stats_by_location(spark, sf001)
    text = optimized(df)
    # The first aggregate over readings sits below both joins.
    assert text.rfind("Aggregate") > text.rfind("Join")


def test_partial_aggregation_for_hot_sensors(spark, sf001):
    p = plan(rollup.run_sensor_stats(spark, sf001))
    assert p.count("HashAggregate") >= 2


def test_ordered_scans_partition_by_sensor_and_chunk(spark, sf001):
    text = optimized(anomalies.run_stuck_sensors(spark, sf001))
    assert "windowspecdefinition(id#" in text.replace(" ", "") or "Window" in text
    assert "_chunk" in text


def test_no_python_outside_arrow_operators(spark, sf001):
    for df in (M.decode_gateway_messages(read_table(spark, sf001, "messages")),
               checks.run_check_ranges(spark, sf001), anomalies.run_rolling_anomalies(spark, sf001),
               readings_reports.run_latest_reading_per_sensor(spark, sf001)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "MapInArrow" not in p


def test_no_cartesian_products(spark, sf001):
    for df in (rollup.run_only_latest(spark, sf001), rollup.run_high_water_mark(spark, sf001),
               anomalies.run_zscore_anomalies(spark, sf001)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
