"""Streaming jobs: ingest, archives, routing, republishing, replay, windows, state.

Every job takes a streaming DataFrame of topic messages (see
``telemetron.sources.messages.read_messages_stream``), output locations and a
checkpoint location, and returns the started ``StreamingQuery`` (or several).
``trigger`` is a keyword dict for ``DataStreamWriter.trigger``, for example
``{"processingTime": "10 seconds"}`` in production or ``{"availableNow": True}``
to drain what is there and stop.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetron.functions import sensors as SN
from telemetron.functions import timefmt as TF
from telemetron.functions.avro import with_avro
from telemetron.operators import messages as M
from telemetron.sinks import upsert as U
from telemetron.session import STATE_STORE, settings
from telemetron.sinks.files import (
    PLAIN_LOCAL_FILES,
    WRITTEN_THROUGH,
    csv_line,
    local_folder,
    path_exists,
    read_small_file,
    register_table,
    replace_small_file,
    write_partitions,
)

TEN_SECONDS = {"processingTime": "10 seconds"}


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or TEN_SECONDS))


def batch_stamp() -> Column:
    """The micro-batch's stamp in epoch ms.

    ``current_timestamp()`` in a streaming plan is the micro-batch's timestamp,
    recorded in the offset log: constant within a batch and the same when the
    batch is replayed.
    """
    return TF.ms_from_instant(F.current_timestamp())


# Table ingest ---------------------------------------------------------------

def ingest_to_table(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                    trigger: dict | None = None, table_name: str | None = None, by_day: bool = False) -> StreamingQuery:
    """Decode each micro-batch, stamp it with one batch_id and append it to the readings table.

    Messages that do not decode go to the quarantine table with their
    partition, offset, raw bytes and reason.  Both tables are partitioned by
    batch_id and written with dynamic partition overwrite, so a micro-batch
    replayed after a failure replaces its own partition as a whole.  With
    ``by_day`` the batch partitions are nested under ``day=yyyy-MM-dd`` (UTC
    day of the batch stamp), so readers prune whole days while a replay still
    replaces exactly its own batch.  With ``table_name`` the readings folder is
    also registered as that catalog table.
    """
    decoded = M.with_decoded(messages).withColumn("batch_id", batch_stamp())
    parts = ["batch_id"]
    if by_day:
        decoded = decoded.withColumn("day", TF.utc_date(F.col("batch_id")))
        parts = ["day", "batch_id"]

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(F.col("_d_reason").isNull()).select(
                F.col("_d_id").alias("id"), F.col("_d_value").alias("value"),
                F.col("_d_input_time").alias("input_time"), F.col("_d_ip").alias("ip"), *parts,
            )
            bad = batch.where(F.col("_d_reason").isNotNull()).select(
                "partition", "offset", "timestamp", F.col("value").alias("raw"), F.col("_d_reason").alias("reason"), *parts
            )
            for df, path in ((good, table_path), (bad, quarantine_path)):
                (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*parts).parquet(path))
            if table_name:
                stamp = batch.select("batch_id").first()
                if stamp is not None and not by_day:
                    register_table(batch.sparkSession, table_name, table_path, partition=("batch_id", stamp[0]))
                elif stamp is not None:
                    register_table(batch.sparkSession, table_name, table_path)
                    batch.sparkSession.catalog.recoverPartitions(table_name)
        finally:
            batch.unpersist()

    return _writer(decoded, checkpoint, trigger).foreachBatch(write).start()


def resume_ingest(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None, table_name: str | None = None) -> StreamingQuery:
    """Restart a stopped ingest from its checkpoint.

    The checkpoint holds the source offsets and the committed micro-batches;
    restarting on it continues after the last committed batch, and a batch
    that was written but not committed is replayed with the same stamp, so
    its partition is replaced rather than doubled.
    """
    return ingest_to_table(messages, table_path, quarantine_path, checkpoint, trigger, table_name)


# Archives -------------------------------------------------------------------

def archived_stream(messages: DataFrame) -> DataFrame:
    """Decoded readings stamped with the topic timestamp and assigned their hour / minute directory."""
    d = M.decode_gateway_messages(messages, keep=("timestamp",))
    stamped = M.stamp_ingest_time(d)
    return M.assign_time_buckets(stamped).select("id", "value", "input_time", "ip", "time_bucket", "dateid", "batchId", "event_ms")


def writer_tasks(df: DataFrame) -> int:
    """Number of write tasks: the session's shuffle partitions, sized for the cluster."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _archive_writer(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None, fmt: str = "parquet",
                    tasks: int | None = None):
    spark, tasks = rows.sparkSession, tasks or writer_tasks(rows)
    folder = local_folder(spark, path)
    # Readers of an archive with Spark's own list of files see no others, so Spark has to continue it.
    if folder and not path_exists(spark, f"{path}/_spark_metadata"):
        os.makedirs(folder, exist_ok=True)  # an archive without rows can be read, too

        def write(batch: DataFrame, epoch_id: int) -> None:
            # The stream's id is kept in its checkpoint, so a repeated micro-batch replaces its own files only.
            stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            size = _file_bytes(batch.sparkSession, f"{checkpoint}/file_bytes", epoch_id)
            write_partitions(batch, folder, ["dateid", "batchId"], f"part-{stream}-{epoch_id}", size, tasks, fmt)
            if "written_ms" in batch.columns and (newest := batch.select("written_ms").first()):
                replace_small_file(batch.sparkSession, f"{path}/{WRITTEN_THROUGH}", str(newest[0]))

        return _writer(rows, checkpoint, trigger).foreachBatch(write).start()
    # One task writes a minute's rows of a micro-batch into one file, unless they exceed the size that adaptive
    # execution advises: then it splits them.  It must not fold the minutes of a backlog into few tasks, however
    # few bytes they have, as each is a folder to write.
    clustered = rows.hint("rebalance", tasks, F.col("dateid"), F.col("batchId"))
    with settings(spark, spark__sql__adaptive__coalescePartitions__enabled="false", **PLAIN_LOCAL_FILES):
        return (_writer(clustered, checkpoint, trigger).format(fmt).partitionBy("dateid", "batchId")
                .option("path", path).start())


def _file_bytes(spark: SparkSession, path: str, epoch_id: int) -> int:
    """The size that adaptive execution advises; a repeated micro-batch keeps that of its first try, and so its files."""
    epoch, _, size = (read_small_file(spark, path) or "").partition(" ")
    if epoch != str(epoch_id):
        name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        size = spark.sparkContext._jvm.org.apache.spark.SparkConf(False).set(name, spark.conf.get(name)).getSizeAsBytes(name)
        replace_small_file(spark, path, f"{epoch_id} {size}")
    return int(size)


def archive_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive decoded readings under ``dateid=…/batchId=…`` by arrival time (Parquet, exactly once).

    ``written_ms``, the stamp of the micro-batch, lets ``telemetron.plans.archive`` compact a living archive.
    """
    rows = archived_stream(messages).drop("event_ms").withColumn("written_ms", batch_stamp())
    return _archive_writer(rows, path, checkpoint, trigger)


def split_stream(messages: DataFrame, paths: dict[str, str], checkpoint: str,
                 trigger: dict | None = None, parallelism: dict[str, int] | None = None) -> list[StreamingQuery]:
    """Route stamped readings to the temperature or rest archive, each laid out by hour and minute.

    ``paths`` maps the route names 'temperature' and 'rest' to archive roots;
    each branch is its own exactly-once file sink with its own checkpoint.
    ``parallelism`` optionally sets each branch's number of writer tasks (for
    example more for the busier temperature branch); by default both use the
    session's shuffle partitions.
    """
    rows = M.route_readings(archived_stream(messages).drop("event_ms"))
    queries = []
    for route in ("temperature", "rest"):
        branch = rows.where(F.col("route") == route).drop("route")
        tasks = (parallelism or {}).get(route)
        queries.append(_archive_writer(branch, paths[route], os.path.join(checkpoint, route), trigger, tasks=tasks))
    return queries


def archive_and_publish(messages: DataFrame, archive_path: str, topic_path: str, checkpoint: str,
                        trigger: dict | None = None, kafka: dict | None = None) -> list[StreamingQuery]:
    """Send every reading to a JSON-lines record archive and, as a bare Avro datum, to an output topic.

    The datum is published unkeyed (``value`` only).  With ``kafka`` options
    (``kafka.bootstrap.servers``, ``topic``) it goes to a broker, otherwise to
    Parquet files with the topic's ``value`` column.
    """
    records = M.to_record_layout(archived_stream(messages).drop("event_ms"))
    archive_rows = M.assign_time_buckets(records)
    archive = _archive_writer(archive_rows, archive_path, os.path.join(checkpoint, "archive"), trigger, fmt="json")
    datums = with_avro(records).select(F.col("avro").alias("value"))
    writer = _writer(datums, os.path.join(checkpoint, "topic"), trigger)
    if kafka:
        writer = writer.format("kafka")
        for key, value in kafka.items():
            writer = writer.option(key, value)
        topic = writer.start()
    else:
        topic = writer.format("parquet").option("path", topic_path).start()
    return [archive, topic]


def replay_to_csv(messages: DataFrame, root: str, run_id: int, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Replay the topic into headerless CSV under ``root/runs/<run_id>``, every row stamped ``run_id``.

    ``messages`` should start from the earliest offset.  Once the query has
    finished, :func:`publish_replay` marks the run, and readers switch to it.
    """
    d = M.decode_gateway_messages(messages, keep=())
    rows = d.select("id", "value", "input_time", "ip", F.lit(run_id).cast("bigint").alias("batch_id"))
    out = os.path.join(root, "runs", str(run_id))
    return (_writer(rows.select(csv_line(*rows.columns)), checkpoint, trigger or {"availableNow": True})
            .format("text").option("path", out).start())


def read_replay_csv(spark, path: str) -> DataFrame:
    """A replay CSV read back as (id, value, input_time, ip, batch_id), splitting each line on commas."""
    fields = F.split(F.col("value"), ",", -1)
    return spark.read.text(path).select(
        F.get(fields, 0).alias("id"), F.get(fields, 1).try_cast("double").alias("value"),
        F.get(fields, 2).alias("input_time"), F.get(fields, 3).alias("ip"), F.get(fields, 4).try_cast("bigint").alias("batch_id"),
    )


PUBLISHED_MARKER = "_PUBLISHED"


def publish_replay(spark, root: str, run_id: int) -> str:
    """Mark a finished replay run as published; readers then switch to it.

    Nothing is deleted or overwritten: each run gets a marker file, and
    :func:`current_replay` picks the newest published run.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = os.path.join(root, "runs", str(run_id))
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(target, PUBLISHED_MARKER))
    marker.getFileSystem(conf).create(marker, True).close()
    return target


def current_replay(spark, root: str) -> str:
    """The newest published run folder under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    runs = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "runs"))
    fs = runs.getFileSystem(conf)
    published = []
    for status in fs.listStatus(runs):
        name = status.getPath().getName()
        if name.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), PUBLISHED_MARKER)):
            published.append(int(name))
    if not published:
        raise FileNotFoundError(f"no published replay under {root}")
    return os.path.join(root, "runs", str(max(published)))


# Keyed results --------------------------------------------------------------

def _upsert_sink(df: DataFrame, path: str, keys: list[str], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, epoch_id: int) -> None:
        U.upsert(batch, path, keys, epoch_id)

    # The state has a row for every key ever seen. Counting them would look up each key once more.
    with settings(df.sparkSession, **STATE_STORE, spark__sql__streaming__stateStore__rocksdb__trackTotalNumberOfRows="false"):
        return _writer(df, checkpoint, trigger, mode="update").foreachBatch(write).start()


def _timed(messages: DataFrame) -> DataFrame:
    d = M.decode_gateway_messages(messages, keep=("partition", "offset", "timestamp"))
    return d.where(F.col("event_ms").isNotNull()).withColumn("event_ts", TF.instant_from_ms(F.col("event_ms")))


def _window_stats(messages: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    t = _timed(messages)
    w = F.window("event_ts", duration, slide) if slide else F.window("event_ts", duration)
    v = F.col("value")
    return t.groupBy(w.alias("w"), "id").agg(
        F.count(F.lit(1)).alias("n"), F.max(v).alias("max"), F.min(v).alias("min"), F.avg(v).alias("avg")
    ).select(F.col("w.start").alias("window_start"), "id", "n", "max", "min", "avg")


def hourly_sensor_stats(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-sensor statistics in tumbling one-hour event-time windows, upserted as they change.

    No reading is ever too late: every window stays in the state store.
    """
    return _upsert_sink(_window_stats(messages, "1 hour"), path, ["window_start", "id"], checkpoint, trigger)


def sliding_sensor_stats(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-sensor statistics over one-hour event-time windows sliding every fifteen minutes."""
    return _upsert_sink(_window_stats(messages, "1 hour", "15 minutes"), path, ["window_start", "id"], checkpoint, trigger)


def streaming_sensor_stats(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running per-sensor count, max, min, avg and newest event time over the whole stream."""
    d = M.decode_gateway_messages(messages, keep=())
    v = F.col("value")
    stats = d.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.max(v).alias("max"), F.min(v).alias("min"), F.avg(v).alias("avg"),
        F.max("event_ms").alias("last_event_ms"),
    )
    return _upsert_sink(stats, path, ["id"], checkpoint, trigger)


def latest_seen_upsert(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """A table of each sensor's newest reading (by event time, then topic timestamp, partition, offset)."""
    t = _timed(messages)
    newest = F.max(F.struct("event_ms", "timestamp", "partition", "offset", "value", "input_time", "ip"))
    latest = t.groupBy("id").agg(
        newest.alias("m"), F.min("event_ms").alias("first_seen_ms"), F.count(F.lit(1)).alias("readings")
    ).select(
        "id", F.col("m.value").alias("value"), F.col("m.input_time").alias("input_time"), F.col("m.ip").alias("ip"),
        F.col("m.event_ms").alias("event_ms"), "first_seen_ms", "readings",
    )
    return _upsert_sink(latest, path, ["id"], checkpoint, trigger)


def streaming_dedup(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Each distinct decodable payload emitted once, with its first topic timestamp and number of copies.

    Two append-only outputs under ``path``:

    * ``first`` — the first copy of each payload to arrive, through streaming
      de-duplication on the payload bytes (the state remembers every payload,
      so a copy arriving much later still produces no second row);
    * ``copies`` — per micro-batch, each payload's copy count and smallest
      timestamp, written to the micro-batch's own partition (idempotent on
      replay).

    :func:`read_streaming_dedup` merges the two on read, so no write ever
    rewrites earlier output.
    """
    d = M.decode_gateway_messages(messages.withColumn("payload", F.col("value")), keep=("payload", "timestamp"))
    first = d.dropDuplicates(["payload"])
    first_q = (_writer(first.drop("format"), os.path.join(checkpoint, "first"), trigger)
               .format("parquet").option("path", os.path.join(path, "first")).start())
    copies_path = os.path.join(path, "copies")

    def write_copies(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.groupBy("payload").agg(
            F.min("timestamp").alias("first_timestamp"), F.count(F.lit(1)).alias("copies")
        ).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(copies_path))

    copies_q = _writer(d.select("payload", "timestamp"), os.path.join(checkpoint, "copies"), trigger).foreachBatch(
        write_copies).start()
    return [first_q, copies_q]


DEDUP_COLUMNS = ["id", "value", "input_time", "ip", "event_ms", "first_timestamp", "copies"]


def read_streaming_dedup(spark, path: str) -> DataFrame:
    """The de-duplicated readings: one row per payload with its first timestamp and copy count."""
    first = spark.read.parquet(os.path.join(path, "first"))
    copies = spark.read.parquet(os.path.join(path, "copies")).groupBy("payload").agg(
        F.min("first_timestamp").alias("first_timestamp"), F.sum("copies").alias("copies")
    )
    return first.join(copies, "payload").select(*DEDUP_COLUMNS)


def streaming_range_alerts(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append an alert for each reading outside its seasonal range or off its decimal grid."""
    d = M.decode_gateway_messages(messages)
    kind = SN.sensor_kind(F.col("id"))
    season = TF.season_of_month(TF.utc_month(F.col("event_ms")))
    checked = d.withColumn("kind", kind).withColumn("season", season)
    for name, c in SN.ranges_columns(F.col("value"), F.col("kind"), F.col("season")).items():
        checked = checked.withColumn(name, c)
    alerts = checked.where(
        F.col("kind").isNotNull() & F.col("season").isNotNull() & (~F.col("in_range") | ~F.col("on_grid"))
    ).select("partition", "offset", "id", "value", "event_ms", "kind", "season", "lo", "hi", "in_range", "on_grid")
    return _writer(alerts, checkpoint, trigger).format("parquet").option("path", path).start()


ENRICHED_SCHEMA = ("partition int, offset bigint, id string, value double, input_time string, ip string, event_ms bigint, "
                   "type string, location string")


def streaming_enrichment(messages: DataFrame, types: DataFrame, locations: DataFrame, path: str, unregistered_path: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Attach each reading's sensor type and location as it arrives.

    A sensor that a dictionary lists several times gives a row for each entry.
    Readings of sensors that either dictionary lacks go to ``unregistered_path``
    once.  Every micro-batch has a folder of its own in both tables and writes
    both, so a repeated batch replaces its rows even if a dictionary has
    changed since.
    """
    readings = M.decode_gateway_messages(messages).drop("format")
    types, locations = types.select("id", "type"), locations.select("id", "location")
    registered = types.select("id").join(locations.select("id"), "id", "left_semi").distinct()

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.join(types, "id").join(locations, "id").write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch_id}"))
            batch.join(registered, "id", "left_anti").write.mode("overwrite").parquet(
                os.path.join(unregistered_path, f"epoch={epoch_id}"))
        finally:
            batch.unpersist()

    return _writer(readings, checkpoint, trigger).foreachBatch(write).start()
