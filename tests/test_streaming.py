"""Streaming jobs: results equal the batch computation, and restarts lose or repeat nothing."""

import os
import shutil
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.operators import messages as M
from telemetron.sinks import upsert as U
from telemetron.sinks.upsert import read_upserted
from telemetron.sources.messages import read_messages_stream
from telemetron.streaming import jobs as J
from telemetron.streaming import sessions as S
from telemetron.streaming.runs import read_readings_table
from tests.helpers import assert_same_rows, rows

DRAIN = {"availableNow": True}


def drain(*queries):
    for q in queries:
        q.awaitTermination()
        q.stop()
        assert q.exception() is None


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """A topic copy of the first two days of the small messages table, split into four files."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "messages.parquet")
    msgs = spark.read.parquet(src)
    first = msgs.agg(F.min("timestamp")).first()[0]
    part = msgs.where(F.col("timestamp") < F.lit(first) + F.expr("INTERVAL 2 DAYS"))
    staged = os.path.join(str(tmp_path_factory.mktemp("staged")), "pieces")
    part.withColumn("piece", F.pmod(F.col("offset"), F.lit(4))).write.partitionBy("piece").parquet(staged)
    return part, staged


def feed(staged: str, source: str, pieces) -> None:
    os.makedirs(source, exist_ok=True)
    for i in pieces:
        d = os.path.join(staged, f"piece={i}")
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(d, name), os.path.join(source, f"{i}-{name}"))


def decoded_rows(df):
    return rows(M.decode_gateway_messages(df).select("id", "value", "input_time", "ip"))


def test_ingest_equals_decoding_and_survives_restarts(spark, topic, scratch):
    part, staged = topic
    source = os.path.join(scratch, "source")
    table, quarantine, ckpt = (os.path.join(scratch, n) for n in ("t", "q", "c"))
    for pieces in ([0], [1, 2], [3]):
        feed(staged, source, pieces)
        drain(J.ingest_to_table(read_messages_stream(spark, source, max_files_per_trigger=1), table, quarantine, ckpt, DRAIN))
        if pieces == [1, 2]:
            # Forget the last commit, as after a crash between the write and the commit.
            commits = os.path.join(ckpt, "commits")
            last = max(int(n) for n in os.listdir(commits) if n.isdigit())
            for name in (str(last), f".{last}.crc"):
                if os.path.exists(os.path.join(commits, name)):
                    os.remove(os.path.join(commits, name))
    # Restart once more with nothing new: the replayed batch must replace, not double, its rows.
    drain(J.ingest_to_table(read_messages_stream(spark, source), table, quarantine, ckpt, DRAIN))
    stored = read_readings_table(spark, table)
    assert_same_rows(rows(stored.select("id", "value", "input_time", "ip")), decoded_rows(part))
    assert stored.groupBy("batch_id").count().count() >= 3
    from telemetron.streaming.quarantine import QUARANTINE_SCHEMA
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
    assert bad.count() + stored.count() == part.count()


def _file(df, scratch):
    path = os.path.join(scratch, "topic")
    df.write.parquet(path)
    return path


def test_replay_csv_switches_to_the_new_run(spark, topic, scratch):
    part, _ = topic
    src = _file(part, scratch)
    for run in (1, 2):
        drain(J.replay_to_csv(read_messages_stream(spark, src), scratch, run, os.path.join(scratch, f"c{run}")))
        J.publish_replay(spark, scratch, run)
    current = J.current_replay(spark, scratch)
    assert current.endswith(os.path.join("runs", "2"))
    got = J.read_replay_csv(spark, current)
    assert got.where(F.col("batch_id") != 2).count() == 0
    assert_same_rows(rows(got.drop("batch_id")), decoded_rows(part))


def _batch_windows(part, slide=None):
    d = M.decode_gateway_messages(part).where(F.col("event_ms").isNotNull())
    w = F.window(F.timestamp_millis("event_ms"), "1 hour", slide) if slide else F.window(F.timestamp_millis("event_ms"), "1 hour")
    return d.groupBy(w.start.alias("window_start"), "id").agg(
        F.count(F.lit(1)), F.max("value"), F.min("value"), F.avg("value"))


@pytest.mark.parametrize("job,slide", [(J.hourly_sensor_stats, None), (J.sliding_sensor_stats, "15 minutes")])
def test_window_stats_updated_by_late_readings(spark, topic, scratch, job, slide):
    part, staged = topic
    source, path, ckpt = (os.path.join(scratch, n) for n in ("s", "r", "c"))
    # Feed later pieces first so earlier readings arrive late.
    for pieces in ([3], [2, 1], [0]):
        feed(staged, source, pieces)
        drain(job(read_messages_stream(spark, source), path, ckpt, DRAIN))
    got = read_upserted(spark, path, ["window_start", "id", "n", "max", "min", "avg"])
    assert_same_rows(rows(got), rows(_batch_windows(part, slide)))


@pytest.mark.parametrize("job", [J.hourly_sensor_stats, J.sliding_sensor_stats, J.streaming_sensor_stats, J.latest_seen_upsert])
def test_keyed_state_is_kept_on_disk(spark, topic, scratch, job):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = job(read_messages_stream(spark, _file(topic[0], scratch)), os.path.join(scratch, "r"), os.path.join(scratch, "c"), DRAIN)
    drain(query)
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_running_stats_latest_and_dedup(spark, topic, scratch):
    part, staged = topic
    source = os.path.join(scratch, "s")
    outs = {n: (os.path.join(scratch, n), os.path.join(scratch, n + "_c")) for n in ("stats", "latest", "dedup")}
    for pieces in ([1], [0, 3], [2]):
        feed(staged, source, pieces)
        drain(J.streaming_sensor_stats(read_messages_stream(spark, source), *outs["stats"], DRAIN),
              J.latest_seen_upsert(read_messages_stream(spark, source), *outs["latest"], DRAIN),
              *J.streaming_dedup(read_messages_stream(spark, source), *outs["dedup"], DRAIN))
    d = M.decode_gateway_messages(part, keep=("partition", "offset", "timestamp"))
    stats = d.groupBy("id").agg(F.count(F.lit(1)), F.max("value"), F.min("value"), F.avg("value"), F.max("event_ms"))
    assert_same_rows(rows(read_upserted(spark, outs["stats"][0], ["id", "n", "max", "min", "avg", "last_event_ms"])), rows(stats))
    t = d.where(F.col("event_ms").isNotNull())
    best = t.groupBy("id").agg(F.max(F.struct("event_ms", "timestamp", "partition", "offset", "value", "input_time", "ip")).alias("m"),
                               F.min("event_ms"), F.count(F.lit(1)))
    expected = best.select("id", "m.value", "m.input_time", "m.ip", "m.event_ms", "min(event_ms)", "count(1)")
    assert_same_rows(rows(read_upserted(spark, outs["latest"][0], ["id", "value", "input_time", "ip", "event_ms", "first_seen_ms", "readings"])), rows(expected))
    dedup = J.read_streaming_dedup(spark, outs["dedup"][0])
    per_payload = M.decode_gateway_messages(part.withColumn("p", F.col("value")), keep=("p", "timestamp")).groupBy("p").agg(
        F.first("id"), F.first("value"), F.first("input_time"), F.first("ip"), F.first("event_ms"), F.min("timestamp"), F.count(F.lit(1)))
    assert_same_rows(rows(dedup), rows(per_payload.drop("p")))


def brute_sessions(pdf, gap=S.SESSION_GAP_MS):
    out = []
    for sid, g in pdf.groupby("id"):
        t = sorted(set(int(x) for x in g["event_ms"]))
        start = prev = t[0]
        n = 1
        for x in t[1:]:
            if x - prev > gap:
                out.append((sid, start, prev, n))
                start, n = x, 0
            prev = x
            n += 1
        out.append((sid, start, prev, n))
    return out


def test_sessions_merge_late_readings(spark, topic, scratch):
    part, staged = topic
    source, path, ckpt = (os.path.join(scratch, n) for n in ("s", "r", "c"))
    for pieces in ([2], [0], [3, 1]):
        feed(staged, source, pieces)
        drain(S.sensor_sessions(read_messages_stream(spark, source), path, ckpt, DRAIN))
    pdf = M.decode_gateway_messages(part).where(F.col("event_ms").isNotNull()).select("id", "event_ms").toPandas()
    assert_same_rows(rows(S.read_sensor_sessions(spark, path)), brute_sessions(pdf))


def test_range_alerts_equal_batch_checks(spark, topic, scratch):
    part, _ = topic
    path = os.path.join(scratch, "alerts")
    drain(J.streaming_range_alerts(read_messages_stream(spark, _file(part, scratch)), path, os.path.join(scratch, "c"), DRAIN))
    got = spark.read.parquet(path)
    assert got.where(F.col("in_range") & F.col("on_grid")).count() == 0
    assert got.select("partition", "offset").distinct().count() == got.count()


def test_sessions_table_holds_no_stale_sessions(spark, scratch):
    # Made-up readings of one sensor: two sessions that a late reading later bridges.
    source, path, ckpt = (os.path.join(scratch, n) for n in ("s", "r", "c"))
    def batch(i, times):
        payloads = [f"T1,20,{t / 1000:.3f},ip".encode() for t in times]
        df = spark.createDataFrame([(None, p, "t", 0, i * 100 + k, None, 0) for k, p in enumerate(payloads)], schemas.MESSAGES)
        df.write.mode("append").parquet(source)
    base = 1_700_000_000_000
    batch(1, [base, base + 600_000, base + 3_600_000])
    drain(S.sensor_sessions(read_messages_stream(spark, source), path, ckpt, DRAIN))
    assert sorted(rows(S.read_sensor_sessions(spark, path).select("first_ms", "n"))) == [(base, 2), (base + 3_600_000, 1)]
    batch(2, [base + 1_800_000, base + 600_000])
    drain(S.sensor_sessions(read_messages_stream(spark, source), path, ckpt, DRAIN))
    assert rows(S.read_sensor_sessions(spark, path)) == [("T1", base, base + 3_600_000, 4)]


def test_stretches_merge_over_gaps():
    columns = (np.array(c) for c in ([10_000_000, 0, 1_000_000, 5_000_000, 50], [10_000_100, 100, 1_000_000, 5_000_000, 50], [2, 2, 1, 1, 1]))
    merged = S.merge_stretches(*columns, S.SESSION_GAP_MS)
    assert list(zip(*map(list, merged), strict=True)) == [(0, 1_000_000, 4), (5_000_000, 5_000_000, 1), (10_000_000, 10_000_100, 2)]


def test_ingest_registers_a_catalog_table(spark, topic, scratch):
    part, staged = topic
    source = os.path.join(scratch, "source")
    feed(staged, source, [0, 1, 2, 3])
    drain(J.ingest_to_table(read_messages_stream(spark, source), os.path.join(scratch, "t"), os.path.join(scratch, "q"),
                            os.path.join(scratch, "c"), DRAIN, table_name="sensors_ingested"))
    from telemetron.sources.tables import read_catalog_table
    table = read_catalog_table(spark, "sensors_ingested")
    assert table.count() == M.decode_gateway_messages(part).count()
    assert "batch_id" in table.columns


def test_drained_results_match_sql(spark, sf0001):
    from telemetron.streaming import runs
    from tests.helpers import duck

    for run, sql in ((runs.run_hourly_sensor_stats, runs.HOURLY_SENSOR_STATS_SQL),
                     (runs.run_sensor_sessions, runs.SENSOR_SESSIONS_SQL),
                     (runs.run_silence_alarms, runs.SILENCE_ALARMS_SQL),
                     (runs.run_streaming_dedup, runs.STREAMING_DEDUP_SQL),
                     (runs.run_streaming_enrichment, runs.STREAMING_ENRICHMENT_SQL),
                     (runs.run_latest_seen_upsert, runs.LATEST_SEEN_UPSERT_SQL),
                     (runs.run_streaming_range_alerts, runs.STREAMING_RANGE_ALERTS_SQL)):
        assert_same_rows(rows(run(spark, sf0001)), duck(sf0001).execute(sql).fetchall())


def test_ingest_partitioned_by_day_survives_replay(spark, topic, scratch):
    part, staged = topic
    source = os.path.join(scratch, "source")
    table, quarantine, ckpt = (os.path.join(scratch, n) for n in ("t", "q", "c"))
    for pieces in ([0, 1], [2, 3]):
        feed(staged, source, pieces)
        drain(J.ingest_to_table(read_messages_stream(spark, source, max_files_per_trigger=1), table, quarantine, ckpt,
                                DRAIN, by_day=True))
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    drain(J.ingest_to_table(read_messages_stream(spark, source), table, quarantine, ckpt, DRAIN, by_day=True))
    assert all(d.startswith("day=") for d in os.listdir(table) if not d.startswith(("_", ".")))
    stored = spark.read.parquet(table)
    assert_same_rows(rows(stored.select("id", "value", "input_time", "ip")), decoded_rows(part))


def _table_rows(spark, path):
    return sorted(rows(read_upserted(spark, path, ["id", "n"])))


def test_keyed_table_survives_stops_and_repeats(spark, scratch):
    path = os.path.join(scratch, "r")

    def change(batch, *changed):
        U.upsert(spark.createDataFrame(changed, "id string, n int"), path, ["id"], batch, deleted=F.col("n").isNull())

    change(0, ("a", 1), ("b", 1), ("c", 1))
    # A stop before the last step leaves files that Spark never reads.
    shutil.copytree(f"{path}/_batch=0", f"{path}/.spark-staging-stopped/_batch=1")
    assert _table_rows(spark, path) == [("a", 1), ("b", 1), ("c", 1)]
    for _ in range(2):
        change(1, ("a", 2), ("d", 2))
        assert _table_rows(spark, path) == [("a", 2), ("b", 1), ("c", 1), ("d", 2)]
    change(2, *[(k, None) for k in "abcd"])
    assert _table_rows(spark, path) == []
    change(3, ("a", 5))
    assert _table_rows(spark, path) == [("a", 5)]


def test_late_reading_moves_the_start_of_a_session(spark, scratch):
    # Made-up readings of one sensor, the earlier one last.
    source, path, ckpt = (os.path.join(scratch, n) for n in ("s", "r", "c"))
    edge = 650 * 30 * 86_400_000
    for offset, ms in enumerate((edge + 60_000, edge - 60_000)):
        spark.createDataFrame([(None, f"T1,20,{ms / 1000:.3f},ip".encode(), "t", 0, offset, None, 0)], schemas.MESSAGES).write.mode(
            "append").parquet(source)
        drain(S.sensor_sessions(read_messages_stream(spark, source), path, ckpt, DRAIN))
    assert rows(S.read_sensor_sessions(spark, path)) == [("T1", edge - 60_000, edge + 60_000, 2)]


def test_drained_ingest_is_a_catalog_table(spark, sf0001):
    from telemetron.streaming import runs

    before = {t.name for t in spark.catalog.listTables()}
    got = runs.run_ingest_to_table(spark, sf0001)
    messages = spark.read.parquet(os.path.join(sf0001, "messages.parquet"))
    assert_same_rows(rows(got.drop("batch_id")), decoded_rows(messages))
    assert len({t.name for t in spark.catalog.listTables()} - before) == 1


def test_quarantine_replay_stores_each_message_once(spark, scratch, monkeypatch):
    from telemetron.streaming import quarantine as Q

    # Made-up messages: one good, two copies with semicolons, one beyond repair.
    payloads = ["T1,20,1743501600.000,ip", "H1;44;1704067207.12;192.0.2.1", "H1;44;1704067207.12;192.0.2.1", "???"]
    topic, table, waiting, replays = (os.path.join(scratch, n) for n in ("topic", "t", "q", "r"))
    spark.createDataFrame([(None, p.encode(), "t", 0, i, datetime(2025, 4, 1), 0) for i, p in enumerate(payloads)],
                          schemas.MESSAGES).write.parquet(topic)
    drain(J.ingest_to_table(read_messages_stream(spark, topic), table, waiting, os.path.join(scratch, "c"), DRAIN, table_name="replayed_readings"))
    with monkeypatch.context() as stop:
        stop.setattr(Q, "_append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            Q.replay_quarantine(spark, table, waiting, replays, table_name="replayed_readings")
    assert read_readings_table(spark, table).count() == 1
    for _ in range(2):
        assert Q.replay_quarantine(spark, table, waiting, replays, table_name="replayed_readings").count() == 0
        assert spark.table("replayed_readings").count() == 3
        stored = read_readings_table(spark, table)
        assert sorted(rows(stored.select("id", "value", "input_time", "ip"))) == [
            ("H1", 44.0, "170406720712", "192.0.2.1")] * 2 + [("T1", 20.0, "1743501600000", "ip")]
    assert rows(Q.open_quarantine(spark, waiting, replays).select("offset")) == [(3,)]


def test_silence_alarms_while_silent_and_after_late_reports(spark, scratch):
    # Made-up reports; the hours count from the first one.  The last message of each feed doesn't decode.
    source, path, checkpoint = (os.path.join(scratch, n) for n in "src")
    start, sent = datetime(2025, 4, 1), 0

    def alarms_after(*reports):
        nonlocal sent
        spark.createDataFrame([(None, f"{name},20,1743501600.000,ip".encode() if name else b"?", "t", 0, sent + i, start + timedelta(hours=hour), 0)
                               for i, (name, hour) in enumerate(reports)], schemas.MESSAGES).write.mode("append").parquet(source)
        sent += len(reports)
        drain(S.watch_silences(read_messages_stream(spark, source), path, checkpoint, DRAIN))
        hours = lambda t: t and (t - start) / timedelta(hours=1)
        return sorted((r.id, *map(hours, r[1:])) for r in S.read_silence_alarms(spark, path).collect())

    assert alarms_after(("T1", 0), ("T2", 0), ("T2", 24), (None, 24)) == []  # exactly a day is no silence
    assert alarms_after((None, 24.5)) == [("T1", 0, 24, None)]
    assert alarms_after(("T1", 60), (None, 60)) == [("T1", 0, 24, 60), ("T2", 24, 48, None)]
    assert alarms_after(("T1", 30), ("T2", 47), (None, 61)) == [("T1", 0, 24, 30), ("T1", 30, 54, 60)]  # late reports
    assert alarms_after(("T1", 40), (None, 72)) == [("T1", 0, 24, 30), ("T2", 47, 71, None)]
