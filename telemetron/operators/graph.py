"""Connected components of an undirected graph given as an edge DataFrame.

Alternates two contractions until the edges stop changing: every node hands
its larger neighbours to its smallest neighbour, then its smaller neighbours
(and itself) to the smallest of them.  Edges turn into stars around each
component's smallest node.  The number of rounds grows with the logarithm of
the longest path, and no step adds edges.  A node with very many neighbours is
reduced by a partial aggregate, and its rows in the joins can be split by
adaptive execution.  Each round is checkpointed to the session's checkpoint
folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): every node of an edge with the smallest node that edges lead to.

    Edges with a null end are ignored; an edge from a node to itself makes the
    node known.  The loop has no round limit: it ends when nothing changes.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna().distinct().checkpoint()
    e, before = given.where("a != b"), None
    while True:
        both = e.union(e.select("b", "a")).toDF("a", "b")
        nearest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.where("b > a").join(nearest, "a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).where("a != b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        e = larger.join(smallest, "a").select("b", "m").where("b != m").union(smallest).toDF("a", "b").distinct().checkpoint()
        now = e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))).first()
        if now == before:
            break
        before = now
    alone = given.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
        e.select(F.col("a").alias("node")), "node", "left_anti")
    return e.toDF("node", "component").union(alone.select("node", "node"))
