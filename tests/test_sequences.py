"""Ordered per-sensor operators and address groups against brute-force pandas versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.operators import sequence as Q
from telemetron.plans import addresses, anomalies
from tests.helpers import assert_same_rows, rows


def event_ms(s: pd.Series) -> pd.Series:
    ok = s.str.fullmatch(r"[0-9]{1,13}")
    return s.where(ok).str.ljust(13, "0").astype("float").astype("Int64")


@pytest.fixture(scope="module")
def readings(spark, request):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "sensors.parquet")
    return spark.read.parquet(path)


def ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.drop_duplicates().copy()
    pdf["event_ms"] = event_ms(pdf["input_time"])
    pdf = pdf[pdf["event_ms"].notna()]
    return pdf.sort_values(["id", "event_ms", "batch_id", "value"], kind="mergesort")


def same_value(a, b):
    return (a == b) or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def brute_runs(pdf, min_run=5):
    out = []
    for sid, g in ordered(pdf).groupby("id", sort=False):
        vals, times = list(g["value"]), list(g["event_ms"])
        start = 0
        for i in range(1, len(vals) + 1):
            if i == len(vals) or not same_value(vals[i], vals[start]):
                if i - start >= min_run:
                    out.append((sid, vals[start], i - start, int(times[start]), int(times[i - 1])))
                start = i
    return out


def test_stuck_sensors(readings):
    assert_same_rows(rows(anomalies.stuck_sensors(readings)), brute_runs(readings.toPandas()))


def test_stuck_sensors_across_many_chunks(spark):
    # Made-up readings of one sensor, one per 40 minutes, so runs span chunk edges.
    data = [("T1", v, str(1700000000000 + i * 2_400_000), "a", i) for i, v in enumerate([1.0] * 7 + [2.0] * 3 + [3.0] * 12)]
    df = spark.createDataFrame(data, schemas.SENSORS)
    got = rows(anomalies.stuck_sensors(df))
    assert_same_rows(got, brute_runs(df.toPandas()))
    assert sorted(r[2] for r in got) == [7, 12]


def brute_spikes(pdf):
    limits = anomalies.JUMP_LIMITS
    kinds = {"T": "temperature", "E": "emission", "H": "humidity"}
    out = []
    for sid, g in ordered(pdf).groupby("id", sort=False):
        import re
        if not re.fullmatch(r"[TEH][0-9]+", sid) or len(sid) > 19:
            continue
        lim = limits[kinds[sid[0]]]
        vals, times = list(g["value"]), list(g["event_ms"])
        for i in range(1, len(vals)):
            a, b = vals[i - 1], vals[i]
            if not (math.isnan(a) or math.isnan(b)) and abs(b - a) > lim:
                out.append((sid, int(times[i]), b, a, b - a))
    return out


def test_spike_detection(readings):
    assert_same_rows(rows(anomalies.spike_detection(readings)), brute_spikes(readings.toPandas()))


def brute_rolling(pdf, k=10):
    """(flagged, borderline): rows over the threshold, and rows within rounding of it."""
    out, near = [], set()
    pdf = ordered(pdf)
    pdf = pdf[~pdf["value"].isna()]
    for sid, g in pdf.groupby("id", sort=False):
        vals, times = np.array(g["value"], dtype=float), list(g["event_ms"])
        for i in range(k, len(vals)):
            prev = vals[i - k:i]
            m, s = prev.mean(), prev.std()
            if s > 0 and abs(abs(vals[i] - m) - 3 * s) < 1e-12:
                near.add((sid, int(times[i])))
            elif s > 0 and abs(vals[i] - m) > 3 * s:
                out.append((sid, int(times[i]), vals[i], m, s))
    return out, near


def test_rolling_anomalies(readings):
    got = {(r[0], r[1]): r for r in rows(anomalies.rolling_anomalies(readings))}
    expected, near = brute_rolling(readings.toPandas())
    want = {(r[0], r[1]): r for r in expected}
    assert set(want) <= set(got) and set(got) - set(want) <= near
    for key, (_, _, v, m, s) in want.items():
        g = got[key]
        assert g[2] == v and abs(g[3] - m) <= 1e-9 * max(1, abs(m)) and abs(g[4] - s) <= 1e-9 * max(1, abs(s))


def test_preceding_window_across_blocks(spark):
    df = spark.range(0, 1000).select(F.lit("k").alias("id"), F.col("id").alias("pos"), (F.col("id") % 7).cast("double").alias("value"))
    got = Q.with_preceding_window(df, ["id"], "pos", 10, {"m": F.avg("value")}, block_rows=64)
    vals = np.arange(1000) % 7
    expected = {p: vals[max(0, p - 10):p].mean() if p else None for p in range(1000)}
    for r in got.collect():
        if r.pos == 0:
            assert r.m is None
        else:
            assert abs(r.m - expected[r.pos]) < 1e-9 and r._n_prev == min(10, r.pos)


def brute_silence(pdf):
    pdf = pdf.copy()
    pdf["event_ms"] = event_ms(pdf["input_time"])
    out = []
    for sid, g in pdf[pdf["event_ms"].notna()].groupby("id"):
        t = np.unique(np.array(g["event_ms"], dtype=np.int64))
        if len(t) == 1:
            out.append((sid, 1, None, None))
            continue
        gaps = np.diff(t)
        i = int(np.argmax(gaps))
        out.append((sid, len(t), int(gaps[i]), int(t[i])))
    return out


def test_sensor_silence(readings):
    assert_same_rows(rows(anomalies.sensor_silence(readings)), brute_silence(readings.toPandas()))


def brute_groups(pdf):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sid, ip in pdf[["id", "ip"]].drop_duplicates().itertuples(index=False):
        a, b = find(("i", sid)), find(("a", ip))
        if a != b:
            parent[a] = b
    comp = {}
    for sid, ip in pdf[["id", "ip"]].drop_duplicates().itertuples(index=False):
        comp.setdefault(find(("i", sid)), (set(), set()))
        comp[find(("i", sid))][0].add(sid)
        comp[find(("i", sid))][1].add(ip)
    out = []
    for ids, ips in comp.values():
        first = min(ids, key=lambda s: s.encode("utf-8"))
        out += [(s, first, len(ids), len(ips)) for s in ids]
    return out


def test_shared_address_groups(readings):
    assert_same_rows(rows(addresses.shared_address_groups(readings)), brute_groups(readings.toPandas()))


def test_shared_address_groups_long_chain(spark):
    # A chain a1 - ip1 - a2 - ip2 - ... that needs many propagation rounds.
    data = [(f"S{i:02d}", 1.0, "1", f"ip{i // 2}", 1) for i in range(40)]
    df = spark.createDataFrame(data, schemas.SENSORS)
    got = rows(addresses.shared_address_groups(df))
    assert_same_rows(got, brute_groups(df.toPandas()))


def test_shared_address_groups_connect_a_chain_of_300_sensors(spark):
    # Sensor i shares one address with i - 1 and another one with i + 1.
    data = [(f"S{i:03d}", 1.0, "1", f"ip{k}", 1) for i in range(300) for k in (i, i + 1)]
    got = rows(addresses.shared_address_groups(spark.createDataFrame(data, schemas.SENSORS)))
    assert {r[1:] for r in got} == {("S000", 300, 301)} and len(got) == 300


def test_outlier_join_spreads_a_busy_sensor(spark):
    from pyspark.sql import functions as F

    from telemetron.plans.anomalies import zscore_anomalies

    # Made-up readings of one sensor: 5,000 around 20 and one far off.
    readings = spark.range(5001).select(
        F.lit("T1").alias("id"), F.when(F.col("id") == 5000, 90.0).otherwise(20.0 + F.col("id") % 3).alias("value"),
        F.col("id").cast("string").alias("input_time"), F.lit("ip").alias("ip"), F.lit(1).cast("bigint").alias("batch_id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # With no limit on the deviation, every reading comes back from the task that joined it.
        tasks = zscore_anomalies(readings, sigmas=0.0).groupBy(F.spark_partition_id()).count().collect()
        found = zscore_anomalies(readings).select("value").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) > 2 and max(row["count"] for row in tasks) < 2500
    assert [row.value for row in found] == [90.0]
