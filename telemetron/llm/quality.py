"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Features of the line and of its neighbours (length,
shares of capitals, digits, marks and so on, in steps) give its score, and
transition weights tie neighbouring lines together.  Forward-backward gives the
probability that a line is good; weighted by line length these make the
document's score.  The field learns from documents of known quality, whose lines
all count as good or as bad.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.rows import labelled_sample
from telemetron.llm.words import EXACT, WHITE_SPACE, mix, span_hashes, split_words, text_slices
from telemetron.sources.tables import read_table

#: Labelled documents that the field is fitted on.
FIT_DOCUMENTS = 4000
THRESHOLD = 0.3
#: Steps in which a share or a length counts, and gradient steps of the fit.
STEPS, ROUNDS, RATE, PENALTY = np.array([0.01, 0.03, 0.1, 0.2, 0.35, 0.6]), 150, 0.1, 1e-3

_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:?", b"!", b"|", b"*$&%#@^~=+<>_{}[]\\/", b"'\"()-"]
_KINDS = np.zeros((256, len(_GROUPS) + 1), np.float32)
for _k, _group in enumerate(_GROUPS):
    _KINDS[list(_group), _k] = 1
_KINDS[128:, -1] = 1
FEATURES = 1 + (_KINDS.shape[1] + 4) * len(STEPS)


class Lines(NamedTuple):
    features: np.ndarray
    size: np.ndarray
    first: np.ndarray  # line at which each document begins


def line_features(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Features of the lines of several texts; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10) + 1
    # A line ends behind its line break, or where its text ends; the text is known by how many have ended before.
    text = np.searchsorted(offsets, breaks - 1, "right") - 1
    rest = np.arange(len(offsets) - 1)
    rest = rest[(offsets[1:] == offsets[:-1]) | (data[np.maximum(offsets[1:] - 1, 0)] != 10) if len(data) else slice(None)]
    text, end = np.concatenate((text, rest)), np.concatenate((breaks, offsets[1:][rest]))
    order = np.lexsort((end, text))
    text, end = text[order], end[order]
    start = np.concatenate(([0], end[:-1]))
    first = np.searchsorted(text, np.arange(len(offsets) - 1))
    size = (end - start).astype(np.float32)
    sums = np.zeros((len(end), _KINDS.shape[1]), np.float32)
    for k in range(_KINDS.shape[1]):
        total = np.concatenate(([0], np.cumsum(_KINDS[data, k], dtype=np.float64)))
        sums[:, k] = total[end] - total[start]
    same = mix(span_hashes(data, start, end, EXACT) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, group, times = np.unique(same, return_inverse=True, return_counts=True)
    words = split_words(data, offsets, WHITE_SPACE)
    again = np.concatenate(([0], np.cumsum(words.hashes[1:] == words.hashes[:-1]), [0]))  # words like the one before them
    from_word, to_word = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    n = to_word - from_word
    repeated = np.where(n > 1, again[np.maximum(to_word - 1, 0)] - again[np.minimum(from_word, len(again) - 2)], 0) / np.maximum(n, 1)
    values = np.column_stack((sums / np.maximum(size, 1)[:, None], size / 1000, size / np.maximum(n, 1) / 25, (times[group] - 1) / 5, repeated))
    steps = (values[:, :, None] >= STEPS).reshape(len(end), -1)
    return Lines(np.column_stack((np.ones(len(end), np.float32), steps.astype(np.float32))), size + 1, first)


class Field(NamedTuple):
    """Weights of a good line by its own, the previous and the next line's features, and of (previous, next) labels."""

    own: np.ndarray
    previous: np.ndarray
    next: np.ndarray
    follow: np.ndarray


def _neighbours(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    before, after = np.zeros_like(lines.features), np.zeros_like(lines.features)
    before[1:], after[:-1] = lines.features[:-1], lines.features[1:]
    before[lines.first] = 0
    after[lines.first[1:] - 1] = 0
    after[-1:] = 0
    return before, after


def marginals(scores: np.ndarray, first: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each (label, next label).

    The chains of all documents advance together, one line at a time.
    """
    size = np.diff(np.append(first, len(scores)))
    order = np.argsort(-size, kind="stable")
    begin, size = first[order], size[order]
    going = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right") if len(size) else []  # documents with so many lines
    emit = np.stack((np.zeros_like(scores), scores), 1)
    weight = np.exp(follow)
    emit = np.exp(emit - emit.max(1, keepdims=True))
    forward, backward = emit.copy(), np.ones_like(emit)
    for k in range(1, len(going)):
        at = begin[:going[k]] + k
        forward[at] *= forward[at - 1] @ weight
        forward[at] /= forward[at].sum(1, keepdims=True)
    for k in range(len(going) - 1, 0, -1):
        at = begin[:going[k]] + k
        backward[at - 1] = (emit[at] * backward[at]) @ weight.T
        backward[at - 1] /= backward[at - 1].sum(1, keepdims=True)
    both = forward * backward
    inner = np.setdiff1d(np.arange(len(scores)), first, assume_unique=True)
    pairs = forward[inner - 1][:, :, None] * weight * (emit[inner] * backward[inner])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def line_scores(field: Field, lines: Lines) -> np.ndarray:
    before, after = _neighbours(lines)
    return lines.features @ field.own + before @ field.previous + after @ field.next


def document_scores(field: Field, lines: Lines) -> np.ndarray:
    """Length-weighted probability of good lines in each document."""
    good, _ = marginals(line_scores(field, lines), lines.first, field.follow)
    return np.clip(np.add.reduceat(good * lines.size, lines.first) / np.add.reduceat(lines.size, lines.first), 0, 1)


def fit(texts: list[str], good: np.ndarray) -> Field:
    """The most likely field for documents of known quality, found by adaptive gradient steps."""
    column, parts, at = pa.array(texts, pa.string()), [], 0
    for _, _, data, offsets in text_slices(column):
        part = line_features(data, offsets)
        parts.append(part._replace(first=part.first + at))
        at += len(part.size)
    lines = Lines(*[np.concatenate(x) for x in zip(*parts, strict=True)])
    before, after = _neighbours(lines)
    every = np.concatenate((lines.features, before, after), 1)
    size = np.diff(np.append(lines.first, len(lines.size)))
    label = np.repeat(good, size).astype(np.float32)
    share = np.repeat(1 / size, size).astype(np.float32)  # documents weigh the same, however many lines they have
    inner = np.setdiff1d(np.arange(len(label)), lines.first, assume_unique=True)
    seen = np.array([[np.sum(label[inner] == 0), 0], [0, np.sum(label[inner] == 1)]], np.float64)
    weights, follow = np.zeros(3 * FEATURES), np.zeros((2, 2))
    squares = np.full(3 * FEATURES, 1e-8), np.full((2, 2), 1e-8)
    for turn in range(ROUNDS):
        expected, pairs = marginals(every @ weights, lines.first, follow)
        steps = (((label - expected) * share) @ every / len(texts) - PENALTY * weights,
                 (seen - pairs) / max(1, len(inner)) - PENALTY * follow)
        for value, square, step in zip((weights, follow), squares, steps, strict=True):
            square *= 0.95
            square += 0.05 * step * step
            value += RATE * (1 - turn / ROUNDS) * step / np.sqrt(square)
    return Field(*np.split(weights.astype(np.float32), 3), follow)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = THRESHOLD,
                  id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                  keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """(id, score, predicted) for every row of ``docs``; predicted is 1 from ``threshold`` on.

    The field learns from up to 4000 rows of ``labels`` (0 bad, 1 good) that meet
    ``learn``, a condition on ``id``.  Only texts are inputs of a score.  A null or
    empty text is one empty line.  Without any label every text scores 0.5; with
    labels of one kind only, scores lean to that kind.  Rows with null or equal ids are scored
    each.  ``keep_columns`` are carried along.
    """
    rows = labelled_sample(docs, labels, label_column, FIT_DOCUMENTS, F.lit(True) if learn is None else learn, id_column,
                           text_column).toPandas()
    field = fit(rows["text"].tolist(), rows["label"].to_numpy()) if len(rows) else Field(
        *np.zeros((3, FEATURES), np.float32), np.zeros((2, 2)))

    def run(batches):
        for batch in batches:
            found = [document_scores(field, line_features(data, offsets)) for _, _, data, offsets in text_slices(batch.column(0))]
            score = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(score, pa.float64())], names=[*batch.schema.names[1:], "score"])
    kept = docs.select(F.col(text_column).alias("text "), id_column, *keep_columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:]) + ", score double"
    return kept.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_score_quality(spark, tables_dir: str) -> DataFrame:
    """Quality of the whole documents table; a fifth of the labels is held out."""
    held_out = lambda key: F.crc32(F.col(key).cast("string")) % 5 == 0
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out("id")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
