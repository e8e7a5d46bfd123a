"""Near-duplicate documents: a similarity join of word-shingle sets by parity sketches.

Two documents are linked when the Jaccard similarity of their sets of distinct
five-word shingles is at least 0.8.  Comparing all pairs is avoided like this:

1. Sizes are put into bands.  In a band every shingle hash is XORed into one of
   the sketch's words.  A shingle that only one of two documents has changes
   one word at most, so the number of differing words is a lower bound of the
   symmetric difference, and linked documents of sizes a and b differ in at most
   (a + b) / 9 words.
2. By the pigeonhole principle the first (bound + 1) non-empty words of both
   documents, in any order that is the same for all, have one in common.  These
   words are the join keys.  The order puts words with common shingles last; a
   sample finds those, and it affects speed only, never results.
3. Documents that share keys are compared: first each with the best connected
   documents it meets, then, for what is not yet in one group, all others that
   pass a bit sketch's bound.  Every comparison that counts is made on whole
   shingle sets.

Documents with equal shingle sets are one node, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.llm.rows import PLACE, small, with_place
from telemetron.llm.words import WHITE_SPACE, Lookup, mix, split_words, text_slices
from telemetron.operators.graph import connected_components
from telemetron.session import small_batches, work_dir
from telemetron.sources.tables import read_table

SHINGLE_WORDS = 5
#: Documents of the sample that finds common shingles, and in how many of them a shingle is common.
ORDER_SAMPLE, COMMON_IN = 10_000, 5
SKETCH_LONGS = 16
#: Shingles of whole sets that a task hands on at once.
PORTION = 250_000

_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    for _, _, data, offsets in text_slices(column):
        words = split_words(data, offsets, WHITE_SPACE)
        h, n = words.hashes, len(words.hashes)
        runs = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            runs += h[k:k + len(runs)] * _FACTORS[k]
        runs = mix(runs)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                found = np.sort(runs[a:b - SHINGLE_WORDS + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                yield mix((h[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield h[:0]


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a set; equal sets have equal values."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def join_keys(shingles: np.ndarray, common: Lookup) -> np.ndarray:
    """The sketch words by which a document meets every document that it can be linked with."""
    n, out = len(shingles), []
    own = n.bit_length() - 1
    hot = common(shingles).astype(np.uint64)
    for band in {own, (5 * n // 4).bit_length() - 1}:  # of the larger document of a pair
        largest = min(5 * n // 4, 2 ** (band + 1) - 1)
        differ = (n + largest) // 9
        # 2^(band + 1) words; in small bands every shingle is a word of its own.
        slot = shingles >> np.uint64(63 - band if band > 5 else 0)
        starts = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
        word = mix(np.bitwise_xor.reduceat(shingles, starts)) >> np.uint64(1)
        word |= np.bitwise_or.reduceat(hot, starts) << np.uint64(63)
        # A document has at least twice as many words as the bound, but for odds below 1 in 10^15.
        last = min(differ, len(word) - 1)
        out.append(mix(np.partition(word, last)[:last + 1] + np.uint64(band)))
    return np.concatenate(out)


def _scan(texts: DataFrame, schema: str, rows_of) -> DataFrame:
    """Applies ``rows_of(ids, sets)`` to the shingle sets of each Arrow batch of (id, text)."""
    def run(batches):
        for batch in batches:
            yield from rows_of(batch.column(0), shingle_sets(batch.column(1)))
    return texts.mapInArrow(run, schema)


def _batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      names=[c.split()[0] for c in schema.split(", ")])


def _members(texts: DataFrame) -> DataFrame:
    """(id, place, node, n): the hash and size of each document's shingle set; node is null for an empty one."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, place {PLACE}, node long, n long"

    def run(batches):
        for batch in batches:
            yield from rows_of(batch.column(0), batch.column(2), shingle_sets(batch.column(1)))

    def rows_of(ids, places, sets):
        sizes, nodes = [], []
        for s in sets:
            sizes.append(len(s))
            nodes.append(set_hash(s) if len(s) else None)
        yield _batch(schema, ids, places, pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()))
    return texts.mapInArrow(run, schema)


def _common_shingles(texts: DataFrame, documents: int) -> Lookup:
    """Shingles that several documents of a bounded sample hold."""
    def rows_of(_, sets):
        found = [s for s in sets if len(s)]
        if found:
            shingles, n = np.unique(np.concatenate(found), return_counts=True)
            yield _batch("shingle long, n long", shingles.view(np.int64), n)
    sample = texts.sample(min(1.0, ORDER_SAMPLE / max(1, documents)), seed=7)
    found = _scan(sample, "shingle long, n long", rows_of).groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_IN)
    keys = np.array([r[0] for r in found.select("shingle").collect()], np.int64).view(np.uint64)
    return Lookup(keys, np.ones(len(keys), np.uint8))


def _meetings(texts: DataFrame, common: Lookup) -> DataFrame:
    """(meeting, node): nodes that share a join key; keys with the same nodes are one meeting."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def rows_of(_, sets):
        keys, nodes, seen, waiting = [], [], set(), 0
        for s in sets:
            node = set_hash(s) if len(s) else None
            if node is None or node in seen:
                continue
            seen.add(node)
            keys.append(join_keys(s, shared.value))
            nodes.append(np.full(len(keys[-1]), node))
            waiting += len(keys[-1])
            if waiting > 200_000:
                yield _batch("key long, node long", np.concatenate(keys).view(np.int64), np.concatenate(nodes))
                keys, nodes, waiting = [], [], 0
        if keys:
            yield _batch("key long, node long", np.concatenate(keys).view(np.int64), np.concatenate(nodes))
    by_key = Window.partitionBy("key")
    return _scan(texts, "key long, node long", rows_of).select(
        "node", F.min("node").over(by_key).alias("lo"), F.max("node").over(by_key).alias("hi"),
        F.bit_xor("node").over(by_key).alias("all"),
    ).where("lo < hi").select(F.xxhash64("lo", "hi", "all").alias("meeting"), "node").distinct()


def _whole_sets(texts: DataFrame) -> DataFrame:
    """(node, shingles): whole sets, as bytes."""
    schema = "node long, shingles binary"

    def rows_of(_, sets):
        for some in _portions(sets):
            yield _batch(schema, [set_hash(s) for s in some], pa.array([s.tobytes() for s in some], pa.binary()))
    return _scan(texts, schema, rows_of)


def _sketches(texts: DataFrame) -> DataFrame:
    """(node, n, parity, s0 ... s15): the size of each set and its parity, in at least twice as many bits and in 1024 bits."""
    schema = "node long, n long, parity binary, " + ", ".join(f"s{i} long" for i in range(SKETCH_LONGS))

    def rows_of(_, sets):
        for some in _portions(sets):
            bits = [np.bincount((mix(s) >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1 for s in some]
            longs = np.packbits(np.array(bits, np.uint8), axis=1).view(np.int64)
            yield _batch(schema, [set_hash(s) for s in some], [len(s) for s in some],
                         pa.array([_parity(s) for s in some], pa.binary()), *np.ascontiguousarray(longs.T))
    return _scan(texts, schema, rows_of)


def _parity(shingles: np.ndarray) -> bytes:
    """Parity bits, four times the largest power of two within the set's size; its halves XORed are the next smaller sketch."""
    bits = max(64, 4 << len(shingles).bit_length() - 1)
    places = (mix(shingles) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).tobytes()


def _possible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that their size-proportional sketches don't rule out."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y, sizes in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist(), strict=True):
                x, y = sorted((np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y)), key=len)
                while len(y) > len(x):
                    y = y[:len(y) // 2] ^ y[len(y) // 2:]
                keep.append(9 * int(np.bitwise_count(x ^ y).sum()) <= sizes)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    one, other = (sketches.select(F.col("node").alias(x), F.col("n").alias(f"{x}_n"), F.col("parity").alias(f"{x}_parity")) for x in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "a_parity", "b_parity", F.col("a_n") + F.col("b_n")).mapInArrow(
        run, "a long, b long")


def _portions(sets: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Non-empty sets in lists of about PORTION shingles."""
    some, size = [], 0
    for s in sets:
        if len(s):
            some.append(s)
            size += len(s)
        if size > PORTION:
            yield some
            some, size = [], 0
    if some:
        yield some


def _bounded(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that their sketches don't rule out, with the sketch bound ``differ``."""
    longs = [f"s{i}" for i in range(SKETCH_LONGS)]
    one, other = (sketches.select(F.col("node").alias(x), F.col("n").alias(f"{x}_n"), *[F.col(c).alias(f"{x}_{c}") for c in longs])
                  for x in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", _differing("a_", "b_").alias("differ"), "a_n", "b_n").where(
        "9 * differ <= a_n + b_n and 5 * least(a_n, b_n) >= 4 * greatest(a_n, b_n)").select("a", "b", "differ")


def _differing(one: str, other: str):
    """A lower bound of the symmetric difference: the sketch bits that differ."""
    return sum((F.bit_count(F.col(f"{one}s{i}").bitwiseXOR(F.col(f"{other}s{i}"))) for i in range(SKETCH_LONGS)), F.lit(0))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose whole shingle sets have a Jaccard similarity of 0.8 or more."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= 80 * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    one, other = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    return pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "a_set", "b_set").mapInArrow(
        run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, stays, place) for every row of ``docs``.

    n_shingles is the number of distinct shingles.  component_id is the smallest
    id that links lead to, the row's own included.  Null and empty texts have no
    shingles and no links.  Rows with equal ids stay separate rows.  A null id is
    never the smallest, and a null-id row without links has a null component.
    ``stays`` marks one row of each group: that with the smallest id, and of rows
    with that same id the one with the smallest place.  ``place`` is the row's
    place by ``with_place``.  Other columns are not read.
    """
    with small_batches(docs.sparkSession):
        return _near_duplicates(docs, id_column, text_column)


def _near_duplicates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")
    members = stored(_members(with_place(texts)), "members")
    meetings = stored(_meetings(texts, _common_shingles(texts, members.count())), "meetings")

    met = meetings.groupBy("node").agg(F.count("*").alias("times"))
    places = members.groupBy("node").agg(F.min("place").alias("place"))

    def texts_of(nodes: DataFrame, name: str) -> DataFrame:
        """One text for each node, read again."""
        chosen = stored(places.join(nodes, "node", "left_semi").select("place"), name)
        return with_place(texts).join(small(chosen), "place", "left_semi").select("id", "text")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(_possible(pairs.select("a", "b"), sketches), f"{name}_pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return stored(_linked(pairs, stored(_whole_sets(texts_of(nodes, f"{name}_places")), f"{name}_sets")), name)
    sketches = stored(_sketches(texts_of(met, "met")), "sketches")

    centres = meetings.join(met, "node").groupBy("meeting").agg(F.max(F.struct("times", "node"))["node"].alias("b"))
    near = _bounded(meetings.join(centres, "meeting").where("node != b").select(F.col("node").alias("a"), "b").distinct(), sketches)
    closest = near.groupBy("a").agg(F.min(F.struct("differ", "b"))["b"].alias("b"))
    links = linked(closest, "links")

    groups = stored(connected_components(links, "a", "b"), "groups")
    placed = meetings.join(groups, "node", "left").select("meeting", "node", F.coalesce("component", "node").alias("part"))
    parts = placed.groupBy("meeting", "part").count().groupBy("meeting").agg(
        F.max(F.struct("count", "part"))["part"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_ = placed.join(parts.select("meeting", "main"), "meeting").join(sketches.drop("parity"), "node")
    one, other = (open_.select("meeting", *[F.col(c).alias(f"{x}_{c}") for c in open_.columns if c != "meeting"]) for x in "ab")
    rest = one.where("a_part != a_main").join(other, "meeting").where(
        "a_part != b_part and (b_part = b_main or a_part < b_part) and "
        "5 * least(a_n, b_n) >= 4 * greatest(a_n, b_n)").where(
        9 * _differing("a_", "b_") <= F.col("a_n") + F.col("b_n")).select(
        F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()
    more = linked(rest, "more_links")
    if not more.isEmpty():
        groups = connected_components(links.union(more), "a", "b")

    placed = members.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node"))
    order = F.struct(F.col("id").isNull().alias("none"), "id", "place")
    smallest = placed.where("part is not null").groupBy("part").agg(F.min(order).alias("smallest"))
    return placed.join(smallest, "part", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("part").isNull(), F.col("id")).otherwise(F.col("smallest.id")).alias("component_id"),
        F.coalesce(F.col("place") == F.col("smallest.place"), F.lit(True)).alias("stays"), "place")


def run_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("stays", "place")
