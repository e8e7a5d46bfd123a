"""Daily series, lasting shifts, common failures and value sketches: planted cases and brute force."""

import itertools
import os
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.plans import series, sketches
from tests.helpers import assert_same_rows, duck, rows

START = datetime(2025, 6, 1, tzinfo=timezone.utc)


def readings(spark, data):
    """(id, hours after 1 June 2025, value[, batch]) as stored readings."""
    stamp = lambda hours: str(int((START + timedelta(hours=hours)).timestamp() * 1000))
    return spark.createDataFrame([(r[0], r[2], stamp(r[1]), "ip", r[3] if len(r) > 3 else 1) for r in data], schemas.SENSORS)


def test_days_are_weighted_by_time_and_filled(spark):
    got = series.gap_filled_days(readings(spark, [
        ("T1", 12, 20.0), ("T1", 60, 24.0), ("T1", 60, 24.0),
        ("T2", 6, 10.0), ("T2", 6, 20.0), ("T2", 24, 33.0), ("T3", 5, 7.0), ("T3", 6, float("nan")), ("T3", 7, float("inf"))]))
    june = lambda day: date(2025, 6, day)
    assert_same_rows(rows(got), [("T1", june(1), 20.5, 1, False), ("T1", june(2), 22.0, 0, True), ("T1", june(3), 23.5, 1, False),
                                 ("T2", june(1), 24.0, 1, False), ("T2", june(2), 33.0, 1, False), ("T3", june(1), 7.0, 1, False)])


def test_filled_days_are_not_held_for_grouping(spark):
    """A sensor may be silent for years: its filled days go out as they arise, and only readings are grouped."""
    plan = series.gap_filled_days(readings(spark, [("T1", 0, 1.0), ("T1", 24 * 4000, 4001.0)]))
    assert plan.count() == 4001 and plan.where("mean = 2.5 and interpolated").count() == 1
    above, below = plan._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")
    assert "Aggregate" not in above and "Aggregate" in below


def test_planted_shifts_are_found_and_steady_sensors_are_not(spark):
    rng = random.Random(7)
    data = [(f"T{i}", 24 * day + hour, round(rng.gauss(24 + (5 if i < 5 and day >= 28 + i else 0), 1), 2))
            for i in range(10) for day in range(60) for hour in (1, 9, 17)]
    got = {r.id: r for r in series.level_shifts(readings(spark, [*data, ("T99", 0, 20.0)])).collect()}
    assert "T99" not in got and {i for i, r in got.items() if r.shifted} == {f"T{i}" for i in range(5)}
    for i in range(5):
        assert abs((got[f"T{i}"].shift_day - date(2025, 6, 29)).days - i) <= 1 and got[f"T{i}"].level_after - got[f"T{i}"].level_before > 4


def test_sensors_that_fail_together_equal_brute_force(spark):
    rng = random.Random(8)
    failures = {(f"T{i}", hour) for i in range(9) for hour in range(40) if rng.random() < 0.15} | {(f"T{i}", hour) for i in (2, 5, 7) for hour in range(3, 12)}
    data = [(i, hour + 0.1, 99.0) for i, hour in failures] * 2 + [(f"T{i}", hour, 24.0) for i in range(9) for hour in range(40)]
    data += [("T1", 1, float("nan")), ("X1", 1, 99.0)]
    failures.add(("T1", 1))  # NaN is outside every range
    hours = {i: {h for j, h in failures if j == i} for i in {i for i, _ in failures}}
    total, expected = len(set().union(*hours.values())), []
    for size in range(2, 10):
        for group in itertools.combinations(sorted(hours), size):
            common = len(set.intersection(*(hours[i] for i in group)))
            if common >= 3:
                lift = common / total
                for i in group:
                    lift /= len(hours[i]) / total
                expected.append((str(list(group)), common, lift))
    got = [(str(r.ids), r.hours, r.lift) for r in series.co_failing_sensors(readings(spark, data)).collect()]
    assert "['T2', 'T5', 'T7']" in {g[0] for g in got}
    assert_same_rows(got, expected)
    assert series.co_failing_sensors(readings(spark, data).limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 4])
def test_sketches_built_batch_by_batch_keep_the_bound(spark, scratch, parts):
    rng = random.Random(9)
    data = [("T1" if rng.random() < 0.9 else "H1", rng.randrange(24 * 50), round(rng.gauss(20, 5), 1), 1 + i * parts // 30_000) for i in range(30_000)]
    table, path = readings(spark, [*data, ("T1", 1, float("nan")), ("?", 1, 1.0)]).persist(), os.path.join(scratch, "sketches")
    for batch in range(1, parts + 1):
        for _ in range(2):  # the second call has nothing new
            sketches.add_to_sketches(table.where(F.col("batch_id") <= batch), path)
    stored = sketches.read_day_sketches(spark, path)
    assert stored.count() == 100
    seen = 0
    for r in sketches.period_quantiles(stored, F.trunc("day", "month").alias("month")).collect():
        month = lambda hours: (START + timedelta(hours=hours)).date().replace(day=1)
        values = sorted(d[2] for d in data if (d[0][0] == "T") == (r.kind == "temperature") and month(d[1]) == r.month)
        assert r.n == len(values)
        seen += r.n
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low, high = values.index(value) + 1, len(values) - values[::-1].index(value)
            assert low <= q * r.n + 0.01 * r.n + 1 and high >= q * r.n - 0.01 * r.n - 1
    assert seen == len(data)


def test_series_match_sql(spark, sf001):
    for run, sql in ((series.run_gap_filled_days, series.GAP_FILLED_DAYS_SQL), (series.run_level_shifts, series.LEVEL_SHIFTS_SQL)):
        assert_same_rows(rows(run(spark, sf001)), duck(sf001).execute(sql).fetchall())
