"""Alerts on requests whose message is lost or late, over two streams that stop and go on."""

from decimal import Decimal

from pyspark.sql import functions as F

from telemetron.streaming.losses import read_lost_publishes, watch_lost_publishes

DAY = 86_400


def test_each_loss_raises_one_alert_also_after_a_restart(spark, scratch):
    # Made-up requests: (device, start in seconds, seconds until the message arrives or None).
    runs = [[("in-time", 1000, 60), ("late", 1001, 61), ("lost", 1002, None), ("lost", 1002, None), ("early", 1003, -1), ("clock", DAY, 0)],
            [("lost-later", 2 * DAY, None), ("fine", 2 * DAY, 5), ("clock", 3 * DAY, 0)], [("clock", 4 * DAY, 0)]]
    requests, topic = "uri string, remote_addr string, start_time decimal(16,3)", "id string, value string, start_time decimal(16,3), ip string, at double"
    found = []
    for part in runs:
        spark.createDataFrame([(f"/metrics/?device={d}&metrics=1", "ip", Decimal(t)) for d, t, _ in part], requests).write.mode("append").parquet(f"{scratch}/requests")
        spark.createDataFrame([(d, "1", Decimal(t), "ip", float(t + s)) for d, t, s in part if s is not None], topic).withColumn(
            "timestamp", F.timestamp_seconds("at")).drop("at").write.mode("append").parquet(f"{scratch}/topic")
        streams = [spark.readStream.schema(spark.read.parquet(f"{scratch}/{name}").schema).parquet(f"{scratch}/{name}") for name in ("requests", "topic")]
        watch_lost_publishes(*streams, f"{scratch}/alerts", f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
        found.append(sorted(r.id for r in read_lost_publishes(spark, f"{scratch}/alerts").collect()))
    assert found == [["late", "lost"], ["late", "lost", "lost-later"], ["late", "lost", "lost-later"]]
