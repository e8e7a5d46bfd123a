"""Minute archives: files follow the rows, restarts are safe, and compaction neither loses nor doubles a row."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.session import settings
from telemetron.sources.messages import read_messages_stream
from telemetron.streaming import jobs as J
from telemetron.streaming import runs
from telemetron.streaming.runs import read_archive
from tests.helpers import assert_same_rows, duck, rows
from tests.test_streaming import DRAIN, drain

START = datetime(2025, 4, 1, 22, 0, 30)


def send(spark, topic, n, minutes, first=0):
    """Made-up readings that arrive in one minute, ``minutes`` after the start."""
    spark.createDataFrame([(None, f"T{i},20,1743501600.000,ip".encode(), "t", 0, first + i, START + timedelta(minutes=minutes), 0)
                           for i in range(n)], schemas.MESSAGES).repartition(4).write.mode("append").parquet(topic)


def files_per_minute(spark, path):
    rows_of = read_archive(spark, path).select("batchId", F.col("_metadata.file_path").alias("file"))
    return [r.files for r in rows_of.groupBy("batchId").agg(F.countDistinct("file").alias("files")).orderBy("batchId").collect()]


def test_files_of_a_minute_follow_its_rows(spark, scratch):
    topic, path, checkpoint = (os.path.join(scratch, n) for n in "tac")
    send(spark, topic, 200, 0)
    drain(J.archive_stream(read_messages_stream(spark, topic), path, checkpoint, DRAIN))
    assert files_per_minute(spark, path) == [1]
    send(spark, topic, 4000, 1)
    with settings(spark, spark__sql__adaptive__advisoryPartitionSizeInBytes="10k"):  # a busy minute, at a smaller scale
        drain(J.archive_stream(read_messages_stream(spark, topic), path, checkpoint, DRAIN))
    one, several = files_per_minute(spark, path)
    assert one == 1 and several > 2


def archive(messages, path, checkpoint):
    return [J.archive_stream(messages, path, checkpoint, DRAIN)]


def split(messages, path, checkpoint):
    return J.split_stream(messages, {r: f"{path}/{r}" for r in ("temperature", "rest")}, checkpoint, DRAIN)


def publish(messages, path, checkpoint):
    return J.archive_and_publish(messages, f"{path}/records", f"{path}/topic", checkpoint, DRAIN)


def test_drained_compaction_matches_sql(spark, sf0001):
    assert_same_rows(rows(runs.run_archive_compaction(spark, sf0001)), duck(sf0001).execute(runs.ARCHIVE_COMPACTION_SQL).fetchall())


def test_minutes_get_a_folder_and_one_file_without_checksum(spark, scratch):
    topic, path, checkpoint = (os.path.join(scratch, n) for n in "tac")
    for minute in range(3):
        send(spark, topic, 5, minute, first=10 * minute)
    drain(J.archive_stream(read_messages_stream(spark, topic), f"file:{path}", checkpoint, DRAIN))
    minutes = {folder: names for folder, _, names in os.walk(path) if "batchId=" in folder}
    assert len(minutes) == 3 and all(len(names) == 1 for names in minutes.values())
    assert read_archive(spark, path).count() == 15
