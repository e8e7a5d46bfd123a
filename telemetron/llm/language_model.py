"""Scores texts with a log-bilinear language model over the corpus's own words.

Words are counted over all training documents.  The most frequent ones, the
start and the end are slots of their own; all others share slots by their ending.
The model predicts a word's slot from the two slots before it: a linear map of
their vectors is compared with every slot's vector.  It is trained by
noise-contrastive estimation on all training documents: in each round every task
starts from the same weights and updates them on its own partition, and the means
of all tasks' weights start the next round.

For any pair of slots the exact normaliser is a product of two matrices, so it
is computed once for all pairs, and log-probabilities are table look-ups.  Every
word inside a shared slot has a vector of its own, compared with the slot before;
its weight is normalised over all words of its slot, so the probabilities of all
words, one unknown word for each shared slot included, sum to 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.word_vectors import WORD_DIMENSIONS, ending_norms, fit_words, slot_features, vector_rows
from telemetron.llm.words import WHITE_SPACE, Lookup, mix, split_words, text_slices
from telemetron.session import work_dir
from telemetron.sources.tables import read_table

SLOTS, ENDINGS = 1024, 64
#: Slots of the place before a text and of its end.
START, END = 0, 1
#: Frequent words that every task holds (100 bytes each); all others are joined.
HELD_WORDS = 200_000
DIMENSIONS, NOISE, BATCH, ROUNDS, RATE = 32, 64, 1024, 2, 0.3
#: Words that a task shuffles or counts at once.
SHUFFLED = 1_000_000

END_WORD = np.uint64(0x656E64)


class Tables(NamedTuple):
    """log10 parts: p(slot | one before, two before) = one[before, slot] + two[before2, slot] - norm[before, before2]."""

    one: np.ndarray
    two: np.ndarray
    norm: np.ndarray


def _tokens(column: pa.Array):
    """(hashes, endings, first) of slices of texts; every text is followed by the end."""
    for _, _, data, offsets in text_slices(column):
        words = split_words(data, offsets, WHITE_SPACE)
        last = WHITE_SPACE.value[data[words.end - 1]] if len(words.end) else words.hashes
        before = np.where(words.end - words.start > 1, WHITE_SPACE.value[data[words.end - 2]], 0) if len(words.end) else words.hashes
        endings = (mix(last + before * np.uint64(3)) % np.uint64(ENDINGS)).astype(np.int16)
        places = words.first[1:]
        first = words.first + np.arange(len(words.first))
        yield np.insert(words.hashes, places, END_WORD), np.insert(endings, places, 0), first


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all rows of (text), with the end counted as a word."""
    def run(batches):
        for batch in batches:
            for hashes, endings, _ in _tokens(batch.column(0)):
                found, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(endings[at]), pa.array(n)],
                                                 names=["word", "ending", "n"])
    return texts.mapInArrow(run, "word long, ending short, n long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n"))


class Words(NamedTuple):
    """The held words' places, and the count and slot at each place; place 0 stands for all other words."""

    place: Lookup
    count: np.ndarray
    slot: np.ndarray
    total: int
    distinct: int
    slot_counts: np.ndarray
    least: int  # all words of at least this count are held

    def slots(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        own = self.slot[self.place(hashes)]
        return np.where(own > 0, own, SLOTS - ENDINGS + endings)


def known_words(counts: DataFrame) -> Words:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words are held from the least count on that few enough words reach, in steps of a fifth.
    step = F.floor(4 * F.log2("n"))
    kinds = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    held = [r.least for r, reached in zip(kinds, np.cumsum([r.words for r in kinds]), strict=True) if reached <= HELD_WORDS]
    least = min(held, default=2**62)
    top = counts.where(F.col("n") >= least).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    slot = np.zeros(len(words) + 1, np.int16)
    own = np.flatnonzero(words != END_WORD)[:SLOTS - ENDINGS - 2]
    slot[own + 1] = np.arange(2, len(own) + 2)
    slot[1:][words == END_WORD] = END
    count = np.append(0, n)
    slot_counts = np.bincount(slot, count, SLOTS)
    slot_counts[START] = 0
    for ending, times in counts.where(F.col("word") != int(END_WORD)).groupBy("ending").agg(F.sum("n")).collect():
        slot_counts[SLOTS - ENDINGS + ending] = times
    slot_counts[SLOTS - ENDINGS:] -= np.bincount(top["ending"].to_numpy(np.int64)[own], n[own], ENDINGS)
    return Words(Lookup(words, np.arange(1, len(words) + 1, dtype=np.int32)), count, slot, total, distinct, slot_counts, least)


def neighbours(texts: DataFrame, words: Words) -> DataFrame:
    """(word, ending, before, times): how often each word of a shared slot follows a slot, in parts that may repeat."""
    def run(batches):
        parts, size = [], 0
        for batch in batches:
            for hashes, endings, first in _tokens(batch.column(0)):
                slots = words.slots(hashes, endings)
                at = np.flatnonzero(slots >= SLOTS - ENDINGS)
                parts.append((hashes[at], endings[at], _before(slots, first[:-1])[at].astype(np.int16)))
                size += len(at)
                if size >= SHUFFLED:
                    yield _counted(parts)
                    parts, size = [], 0
        if size:
            yield _counted(parts)
    return texts.mapInArrow(run, "word long, ending short, before short, times long")


def _counted(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Each distinct word and slot before it once, with their count."""
    hashes, endings, before = map(np.concatenate, zip(*parts, strict=True))
    _, at, times = np.unique(mix(hashes) + before.astype(np.uint64), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(endings[at]), pa.array(before[at]), pa.array(times)],
                                      names=["word", "ending", "before", "times"])


def _before(slots: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The slot before each one; ``first`` are the places where texts begin."""
    before = np.roll(slots, 1)
    before[first] = START
    return before


def _added(index: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct indices, and for each one the sum of its rows of ``values``."""
    order = np.argsort(index.astype(np.int16), kind="stable")
    index = index[order]
    first = np.flatnonzero(np.concatenate(([True], index[1:] != index[:-1])))
    return index[first], np.add.reduceat(values.take(order, 0), first)


class Weights(NamedTuple):
    """``given`` has a slot's vector as context; ``wanted`` its vector as the next slot, and its bias in the last column."""

    given: np.ndarray
    wanted: np.ndarray
    maps: np.ndarray  # of the slot before, and of the one before that


def starting_weights(frequency: np.ndarray, seed: int = 11) -> Weights:
    rng = np.random.default_rng(seed)
    given, wanted = (rng.normal(0, 0.1, (len(frequency), DIMENSIONS)).astype(np.float32) for _ in range(2))
    maps = np.stack([np.eye(DIMENSIONS, dtype=np.float32) * w for w in (1.0, 0.5)])
    return Weights(given, np.column_stack((wanted, np.log(frequency).astype(np.float32))), maps)


def update(weights: Weights, squares: Weights, line: np.ndarray, frequency: np.ndarray, rate: float, rng: np.random.Generator) -> None:
    """Contrastive updates, in place, on a line of slots in which two starts stand before every text."""
    given, wanted, maps = weights
    noise_log = np.log(NOISE * frequency).astype(np.float32)
    reach = np.cumsum(frequency)
    target = np.flatnonzero(line != START)
    rng.shuffle(target)
    for at in range(0, len(target), BATCH):
        t = target[at:at + BATCH]
        word, before = line[t], np.stack((line[t - 1], line[t - 2]), 1).ravel()
        noise = np.minimum(np.searchsorted(reach, rng.random(NOISE), "right"), len(reach) - 1)
        # The vectors of both slots before a word stand side by side, as do their maps.
        vectors, joined = given.take(before, 0).reshape(len(t), -1), maps.reshape(-1, maps.shape[2])
        state = np.ones((len(t), wanted.shape[1]), np.float32)
        state[:, :-1] = vectors @ joined
        real, drawn = wanted.take(word, 0), wanted.take(noise, 0)
        hit = 1 - 1 / (1 + np.exp(noise_log[word] - np.einsum("ij,ij->i", state, real)))
        miss = -1 / (1 + np.exp(noise_log[noise] - state @ drawn.T))
        back = np.ascontiguousarray((hit[:, None] * real + miss @ drawn)[:, :-1])
        # Only slots of this batch move.
        steps = [_added(before, (back @ joined.T).reshape(len(before), -1)),
                 _added(np.concatenate((word, noise)), np.concatenate((hit[:, None] * state, miss.T @ state))),
                 (slice(None), (vectors.T @ back).reshape(maps.shape))]
        for p, square, (rows, step) in zip(weights, squares, steps, strict=True):
            step /= len(t) ** 0.5
            sums = square[rows] + step * step
            square[rows] = sums
            p[rows] += rate * step / np.sqrt(sums)


def train(texts: DataFrame, slot_counts: np.ndarray) -> Weights:
    """Fits the slot model on all rows of (slots), the slots of a text as 16-bit numbers."""
    counts = slot_counts + 1.0
    counts[START] = 1e-9
    frequency = counts / counts.sum()
    weights = starting_weights(frequency)
    columns = [f"w{i}" for i in range(DIMENSIONS + 1)]
    schema = "place int, share double, " + ", ".join(f"{c} float" for c in columns)
    for number in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(weights)

        def run(batches, shared=shared, number=number):
            own = Weights(*[w.copy() for w in shared.value])
            squares = Weights(*[np.full(w.shape, 0.1, np.float32) for w in own])
            rng = np.random.default_rng((number, TaskContext.get().partitionId()))
            seen = np.zeros(len(frequency))
            for line in _lines(batches):
                update(own, squares, line, frequency, RATE * (1 - number / ROUNDS), rng)
                seen += np.bincount(line, minlength=len(seen))
            if seen.any():
                # A slot's vectors count by how often the task met the slot.
                rows = np.concatenate([np.pad(w, ((0, 0), (0, len(columns) - w.shape[1]))) for w in (own.given, own.wanted, *own.maps)])
                share = np.concatenate((seen + 1e-3, seen + 1e-3, np.full(2 * DIMENSIONS, seen.sum())))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), pa.array(share), *map(pa.array, rows.T.copy())],
                                                 names=["place", "share", *columns])
        means = texts.mapInArrow(run, schema).groupBy("place").agg(
            *[(F.sum(F.col(c) * F.col("share")) / F.sum("share")).cast("float").alias(c) for c in columns]).toPandas()
        shared.unpersist()
        if len(means):
            rows, n = means.sort_values("place")[columns].to_numpy(np.float32), len(frequency)
            weights = Weights(rows[:n, :-1].copy(), rows[n:2 * n].copy(), rows[2 * n:, :-1].reshape(2, DIMENSIONS, DIMENSIONS).copy())
    return weights


def _lines(batches):
    """Lines of about SHUFFLED slots, with two starts before every text and at the end."""
    gap, parts, size = np.full(2, START, np.int16), [], 0
    for batch in batches:
        for slots in batch.column(0):
            parts += [gap, np.frombuffer(slots.as_buffer(), np.int16)]
            size += len(parts[-1])
            if size >= SHUFFLED:
                yield np.concatenate((*parts, gap)).astype(np.int64)
                parts, size = [], 0
    if parts:
        yield np.concatenate((*parts, gap)).astype(np.int64)


def normalised(weights: Weights) -> Tables:
    """The model's probabilities for every pair of slots."""
    given, wanted, maps = weights
    one = (given @ maps[0] @ wanted[:, :-1].T + wanted[:, -1]).astype(np.float64)
    two = (given @ maps[1] @ wanted[:, :-1].T).astype(np.float64)
    one[:, START] = -np.inf  # nothing is followed by the place before a text
    top = one.max(1, keepdims=True), two.max(1, keepdims=True)
    norm = np.log(np.exp(one - top[0]) @ np.exp(two - top[1]).T) + top[0] + top[1].T
    return Tables(*[(x / np.log(10)).astype(np.float32) for x in (one, two, norm)])


def slot_scores(tables: Tables, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each slot after the two before it; ``first`` are the places where texts begin."""
    before = np.concatenate(([START, START], slots))[:-1]
    one, two = before[1:].copy(), before[:-1].copy()
    one[first], two[first] = START, START
    two[first[first + 1 < len(slots)] + 1] = START
    return tables.one[one, slots] + tables.two[two, slots] - tables.norm[one, two]


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows where ``held_out`` is false.  Tokens are the
    words between ASCII white space, with A-Z in lower case, and one end.  Both
    scores are log10 probabilities of the whole text: base_score by add-one
    counts of words alone, score by the model.  Null texts are empty and consist
    of the end.  Rows with null or equal ids are scored each.  If no row is left to
    learn from, every word is unknown.  Other columns are not read.
    """
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    folder = work_dir(spark, "language-model")
    texts = docs.select(F.col(id_column).alias("id"), held_out.alias("held_out"), F.col(text_column).alias("text"))
    learned = texts.where("not held_out").select("text")
    count_words(learned).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    words = known_words(counts)

    def as_slots(batches):
        for batch in batches:
            found = []
            for hashes, endings, first in _tokens(batch.column(0)):
                slots = words.slots(hashes, endings).astype(np.int16)
                found += [slots[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["slots"])
    learned.mapInArrow(as_slots, "slots binary").write.parquet(f"{folder}/slots")
    weights = train(spark.read.parquet(f"{folder}/slots"), words.slot_counts)
    # The start stands before as many words as there are ends, and nothing follows an end.
    before_counts = words.slot_counts.copy()
    before_counts[START], before_counts[END] = before_counts[END], 0
    features = slot_features(weights.given @ weights.maps[0], before_counts)
    fit_words(neighbours(learned, words), features, before_counts).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    norms = ending_norms(vectors, features, ENDINGS)
    held = vectors.where(F.col("n") >= words.least).select("word", "vector").toArrow().combine_chunks()
    own_vectors = np.zeros((len(words.count), WORD_DIMENSIONS), np.float32)
    if len(held):
        own_vectors[words.place(held["word"].to_numpy().view(np.uint64))] = vector_rows(held["vector"].combine_chunks(), WORD_DIMENSIONS)
    shared = spark.sparkContext.broadcast((words, normalised(weights), own_vectors, features, norms))
    schema = f"row long, word long, before int, id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        known, model, vector, feature, norm = shared.value
        whole = np.log10(known.total + known.distinct + 1)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for hashes, endings, first in _tokens(batch.column(2)):
                docs_here = len(first) - 1
                place, slots = known.place(hashes), known.slots(hashes, endings)
                n, before = known.count[place], _before(slots, first[:-1])
                log_n = np.log10(n + 1.0)
                score = slot_scores(model, slots, first[:-1]).astype(np.float64)
                inside = np.flatnonzero(slots >= SLOTS - ENDINGS)  # of a shared slot
                fits = np.einsum("ij,ij->i", vector[place[inside]], feature[before[inside]]) / np.log(10)
                score[inside] += log_n[inside] + fits - norm[endings[inside], before[inside]]
                sums = [np.add.reduceat(x, first[:-1]) for x in (n > 0, log_n - whole, score)]
                ids = row + np.arange(docs_here)
                # A text's own row has a word that spreads the join and no slot before it, so it counts nothing.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(mix(ids.astype(np.uint64)).view(np.int64)), pa.nulls(docs_here, pa.int32()),
                     batch.column(0).slice(at, docs_here), batch.column(1).slice(at, docs_here), pa.array(np.diff(first)),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], names=names)
                rare = np.flatnonzero(n == 0)
                owner = ids[np.searchsorted(first, rare, "right") - 1]
                empty = [pa.nulls(len(rare), f.type) for f in (batch.schema.field(0), batch.schema.field(1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), pa.array(hashes[rare].view(np.int64)), pa.array(before[rare].astype(np.int32)), *empty,
                     *[pa.nulls(len(rare), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]], names=names)
                row, at = row + docs_here, at + docs_here
    after = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(features)], "before int, feature array<float>")
    rare_words = vectors.where(F.col("n") < words.least).select("word", F.col("n").alias("seen"), "vector")
    found = texts.mapInArrow(run, schema).join(rare_words, "word", "left").join(F.broadcast(after), "before", "left")
    seen = F.col("seen").isNotNull() & F.col("before").isNotNull()
    more = F.sum(F.when(seen, F.log10(F.col("seen") + 1)).otherwise(0.0))
    fits = sum(((F.get("vector", F.lit(i)) * F.get("feature", F.lit(i))).cast("double") for i in range(WORD_DIMENSIONS)), F.lit(0.0))
    return found.groupBy("row").agg(
        F.max("id").alias(id_column), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(seen.cast("long"))).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.max("base") + more).alias("base_score"),
        (F.max("score") + more + F.sum(F.when(seen, fits).otherwise(0.0)) / float(np.log(10))).alias("score")).drop("row")


def run_score_texts(spark, tables_dir: str) -> DataFrame:
    """Scores of the whole documents table by a model that learns from six sevenths of it."""
    return score_texts(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
