"""Client-address structure of the fleet: which sensors share gateway addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.operators.graph import connected_components
from telemetron.sources.tables import read_table


# Reachability between sensors through shared addresses, as a recursive SQL statement (for testing).
SHARED_ADDRESS_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT id, ip FROM sensors WHERE id IS NOT NULL AND ip IS NOT NULL),
     pairs AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM e a JOIN e b ON a.ip = b.ip),
     reach(src, dst) AS (SELECT src, dst FROM pairs UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src)
SELECT r.src AS id, min(r.dst) AS group_id, count(DISTINCT r.dst) AS group_size, count(DISTINCT e.ip) AS addresses
FROM reach r JOIN e ON e.id = r.dst GROUP BY r.src
"""


def shared_address_groups(readings: DataFrame) -> DataFrame:
    """Groups of sensors linked through shared client addresses (connected components).

    group_id is the smallest id of the group (UTF-8 byte order); group_size
    counts its ids and addresses its distinct client addresses.
    """
    edges = readings.select("id", "ip").where(F.col("id").isNotNull() & F.col("ip").isNotNull()).distinct()
    # Ids and addresses are nodes of one graph; the first letter keeps them apart and puts ids first.
    nodes = connected_components(edges.select(F.concat(F.lit("i"), "id").alias("src"), F.concat(F.lit("n"), "ip").alias("dst")))
    labels = nodes.where(F.col("node").startswith("i")).select(
        F.col("node").substr(F.lit(2), F.length("node")).alias("id"),
        F.col("component").substr(F.lit(2), F.length("component")).alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    addresses = edges.join(labels, "id").select("group_id", "ip").distinct().groupBy("group_id").agg(
        F.count(F.lit(1)).alias("addresses")
    )
    return labels.join(sizes, "group_id").join(addresses, "group_id").select("id", "group_id", "group_size", "addresses")


def run_shared_address_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_address_groups(read_table(spark, tables_dir, "sensors"))
