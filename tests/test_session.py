"""Working storage comes from the session's checkpoint folder."""

import os

from telemetron.session import checkpoint_root, work_dir


def test_work_folders_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(os.path.join(root, "work"))
    # Spark's writer creates the folder, on whatever file system holds it.
    assert not os.path.exists(a)
    spark.range(3).write.parquet(os.path.join(a, "rows"))
    assert os.path.isdir(a) and spark.read.parquet(os.path.join(a, "rows")).count() == 3
