"""Session construction and shared working storage.

Jobs that write intermediate state (checkpoints, streaming sinks, appended
tables) place it under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a fresh folder of its own (as in tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoints cut lineage in loops and upserts; remove their files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Settings for streams whose state outgrows the memory of the executors: it is kept on their disks.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All state stores of an executor share this much memory outside its heap, and keep it until they are unloaded.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
    # Preallocated log files would take 4 MB of disk for every partition, however few rows it has.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Bytes that a Python worker gets at once.
ARROW_BYTES = 8_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "telemetron", **conf) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, dynamic overwrite)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings (dots as ``__``) for a while; a streaming query keeps those it was started with."""
    values = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_batches(spark: SparkSession):
    """For what runs meanwhile, Python workers get up to ARROW_BYTES at once; executors and workers hold a few batches each."""
    return settings(spark, spark__sql__execution__arrow__maxBytesPerBatch=str(ARROW_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local-mode session
    gets a new private folder (and the setting is filled in); any other
    session must be configured with a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="telemetron-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one job run; Spark's writers create it."""
    return os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")
