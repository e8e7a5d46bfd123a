"""Ordered operations within a key (a sensor), split so that a hot key spreads over many tasks.

A window ``partitionBy(id).orderBy(time)`` sends all readings of one sensor
to one task; if one sensor holds a third of all rows, that task holds a third
of the data.  These helpers instead partition by (key, chunk), where the
chunk is a coarse function of the ordering column (an hour of event time by
default), and stitch the chunks together through small per-chunk summaries:

* :func:`with_previous` — the previous row's columns (lag 1) across chunk edges;
* :func:`with_prefix_sum` — a running sum over the whole key;
* :func:`with_position` — the 0-based position of each row within its key;
* :func:`with_preceding_window` — exact statistics over the ``k`` rows before
  each row, computed in blocks of positions with ``k`` rows of overlap.

Summaries hold one row per (key, chunk), so their windows are partitioned by
key over a number of rows bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
# Rows per block when windows run over positions.
BLOCK_ROWS = 100_000


def chunk_of(ms: Column, chunk_ms: int = HOUR_MS) -> Column:
    """The chunk of an epoch-ms ordering column (monotone in it)."""
    return F.floor(ms / F.lit(chunk_ms)).cast("bigint")


def _order_struct(order: Sequence[str], extra: Sequence[str] = ()) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in extra])


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], chunk: str,
                  cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` holding column ``c`` of the previous row of the same key.

    ``order`` must be a total order within a key and ``chunk`` non-decreasing
    along it.  The first row of a key gets nulls.
    """
    key, order, cols = list(key), list(order), list(cols)
    w = Window.partitionBy(*key, chunk).orderBy(*order)
    inner = df.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        inner = inner.withColumn(f"_lag_{c}", F.lag(c).over(w))
    # Last row of each chunk, then the last row of the previous non-empty chunk.
    last = df.groupBy(*key, chunk).agg(F.max(_order_struct(order, cols)).alias("_last"))
    edge = last.select(*key, chunk, F.lag("_last").over(Window.partitionBy(*key).orderBy(chunk)).alias("_edge"))
    joined = inner.join(edge, [*key, chunk], "left")
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col("_edge").getField(c)).otherwise(F.col(f"_lag_{c}"))
        )
    return joined.drop("_rn", "_edge", *[f"_lag_{c}" for c in cols])


def with_prefix_sum(df: DataFrame, key: Sequence[str], order: Sequence[str], chunk: str,
                    value: Column, out: str) -> DataFrame:
    """Adds ``out``: the running sum of ``value`` over the key, up to and including the row."""
    key, order = list(key), list(order)
    df = df.withColumn("_v", value)
    w = Window.partitionBy(*key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.sum("_v").over(w))
    totals = df.groupBy(*key, chunk).agg(F.sum("_v").alias("_tot"))
    before = Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, chunk, F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    return local.join(offsets, [*key, chunk]).withColumn(out, F.col("_off") + F.col("_local")).drop("_v", "_local", "_off")


def with_position(df: DataFrame, key: Sequence[str], order: Sequence[str], chunk: str, out: str = "pos") -> DataFrame:
    """Adds ``out``: the 0-based position of the row within its key."""
    return with_prefix_sum(df, key, order, chunk, F.lit(1).cast("bigint"), out).withColumn(out, F.col(out) - 1)


def with_preceding_window(df: DataFrame, key: Sequence[str], pos: str, k: int,
                          aggregates: dict[str, Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds window aggregates over the ``k`` rows immediately before each row of its key.

    Rows are grouped in blocks of ``block_rows`` positions; the last ``k`` rows
    of every block are copied into the next block as context, so a
    ``rowsBetween(-k, -1)`` window inside a block sees exactly the ``k``
    preceding rows of the key.  ``aggregates`` maps output names to window
    aggregate columns (for example ``F.avg("value")``); ``_n_prev`` holds the
    number of rows the window saw.
    """
    key = list(key)
    block = F.floor(F.col(pos) / F.lit(block_rows)).cast("bigint")
    own = df.withColumn("_blk", block).withColumn("_ctx", F.lit(False))
    tail = df.where(F.col(pos) % F.lit(block_rows) >= F.lit(block_rows - k)).withColumn(
        "_blk", block + 1
    ).withColumn("_ctx", F.lit(True))
    both = own.unionByName(tail)
    w = Window.partitionBy(*key, "_blk").orderBy(pos).rowsBetween(-k, -1)
    out = both
    for name, agg in aggregates.items():
        out = out.withColumn(name, agg.over(w))
    out = out.withColumn("_n_prev", F.count(F.lit(1)).over(w))
    return out.where(~F.col("_ctx")).drop("_blk", "_ctx")
