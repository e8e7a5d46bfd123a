"""Toxicity from two class-conditional Kneser-Ney word models.

One model is counted on toxic texts and one on ordinary texts, as the number of
texts that hold a word or a pair of words.  Pairs back off to words, and words
to continuation counts that both classes share, so an expression that is rare in
either class says little.  A text is toxic where the toxic model explains a short
stretch better than the ordinary one, by length-normalised log-likelihoods;
whole texts hide single expressions.  A logistic curve, fitted on texts that the
models haven't counted, turns the differences into a score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.rows import labelled_sample
from telemetron.llm.words import LETTERS_AND_DIGITS, Lookup, mix, span_hashes, split_words, text_slices
from telemetron.sources.tables import read_table

#: Labelled texts of each class that the models are fitted on.
FIT_TEXTS = 6000
THRESHOLD = 0.7
#: Counts that Kneser-Ney takes from every word and pair for the shared backoff, and the words of a stretch.
DISCOUNT, STRETCHES = 4.0, (1, 3, 8)


#: Bytes that are counted as a word: all of them, and its stem, which inflected forms share.
VIEWS = (1_000_000, 5)


class Model(NamedTuple):
    """Toxic minus ordinary log-likelihood of words and pairs in one view."""

    word: Lookup
    backoff: Lookup  # what a word before adds when the pair is in neither model
    pair: Lookup
    unknown: float


class Scorer(NamedTuple):
    models: list[Model]
    curve: np.ndarray

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of being toxic of each text."""
        found = _evidence(self.models, data, offsets)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + found @ self.curve[1:], -30, 30)))


def _pairs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for each word with the word before it; a text's first word has none before it."""
    before = np.concatenate((hashes[:0] if not len(hashes) else [np.uint64(0)], hashes[:-1]))
    before[first[first < len(hashes)]] = 0
    return mix(before * np.uint64(3) + hashes)


def _views(data: np.ndarray, offsets: np.ndarray):
    """(hashes, first word of each text) of the words in every view."""
    words = split_words(data, offsets, LETTERS_AND_DIGITS)
    for length in VIEWS:
        short = np.minimum(words.end, words.start + length)
        yield span_hashes(data, words.start, short, LETTERS_AND_DIGITS.value), words.first


def _evidence(models: list[Model], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.concatenate([differences(m, *view) for m, view in zip(models, _views(data, offsets), strict=True)], 1)


def _slices(texts: list[str]):
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        yield data, offsets


def count_texts(texts: list[str], view: int) -> tuple[np.ndarray, np.ndarray]:
    """(word before, word) of every distinct pair of each text, 0 before the first word."""
    before, after = [], []
    for data, offsets in _slices(texts):
        hashes, first = list(_views(data, offsets))[view]
        pairs = _pairs(hashes, first[:-1])
        text = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
        _, at = np.unique(mix(pairs + text * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        previous = np.concatenate(([np.uint64(0)], hashes[:-1])) if len(hashes) else hashes
        previous[first[first < len(hashes)]] = 0
        before.append(previous[at])
        after.append(hashes[at])
    return np.concatenate(before), np.concatenate(after)


def _counted(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Counts of ``known`` keys (sorted) in ``keys``."""
    at = np.searchsorted(known, keys)
    return np.bincount(at, minlength=len(known)).astype(np.float64)


def fit_model(toxic: list[str], ordinary: list[str], view: int) -> Model:
    """The word and pair models of both classes as differences."""
    found = [count_texts(toxic, view), count_texts(ordinary, view)]
    words = np.unique(np.concatenate([after for _, after in found]))
    different = [after[np.unique(mix(before * np.uint64(3) + after), return_index=True)[1]] for before, after in found]
    shared = np.minimum(*[_counted(after, words) for after in different]) + 1  # different words before it, in either class
    shared /= shared.sum() + 1
    logs, rests = [], []
    for _, after in found:
        n = _counted(after, words)
        total = max(1.0, n.sum())
        rest = (np.minimum(n, DISCOUNT).sum() + 1) / (total + 1)
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / total + rest * shared))
        rests.append(rest)
    # Pairs that a discounted count is left of in some class.
    names = [mix(b * np.uint64(3) + a) for b, a in found]
    pairs, at, n = np.unique(np.concatenate(names), return_index=True, return_counts=True)
    pairs, at = pairs[n > DISCOUNT], at[n > DISCOUNT]
    befores, afters = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    first, second = befores[at], np.searchsorted(words, afters[at])
    follow, spread = [], []
    for (before, after), name, log in zip(found, names, logs, strict=True):
        near = np.searchsorted(pairs, name)
        hit = (near < len(pairs)) & (pairs[np.minimum(near, len(pairs) - 1)] == name) if len(pairs) else np.zeros(len(name), bool)
        n = np.bincount(near[hit], minlength=len(pairs)).astype(np.float64)
        starts, which = np.unique(np.concatenate((before, first)), return_inverse=True)
        total = np.bincount(which[:len(before)], minlength=len(starts)).astype(np.float64)
        kept = np.bincount(which[len(before):], np.maximum(n - DISCOUNT, 0), len(starts))
        rest = (total - kept + 1) / (total + 1)
        spread.append((starts, np.log(rest)))
        own = which[len(before):]
        follow.append(np.log(np.maximum(n - DISCOUNT, 0) / (total[own] + 1) + rest[own] * np.exp(log[second])))
    both = np.intersect1d(spread[0][0], spread[1][0])
    backoff = [log[np.searchsorted(starts, both)] for starts, log in spread]
    return Model(Lookup(words, (logs[0] - logs[1]).astype(np.float32), np.nan), Lookup(both, (backoff[0] - backoff[1]).astype(np.float32)),
                 Lookup(pairs, (follow[0] - follow[1]).astype(np.float32), np.nan), float(np.log(rests[0] / rests[1])))


def differences(model: Model, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text its mean difference, and the largest mean of any stretch of each length."""
    word = model.word(hashes)
    word = np.where(np.isnan(word), np.float32(model.unknown), word)
    before = np.concatenate(([np.uint64(0)], hashes[:-1])) if len(hashes) else hashes
    before[first[first < len(hashes)]] = 0
    pair = model.pair(mix(before * np.uint64(3) + hashes))
    value = np.where(np.isnan(pair), word + model.backoff(before), pair).astype(np.float64)
    out, size = np.zeros((len(first) - 1, 1 + len(STRETCHES))), np.diff(first)
    filled, total = size > 0, np.concatenate(([0], np.cumsum(value)))
    if filled.any():
        begin = first[:-1][filled]
        out[filled, 0] = np.add.reduceat(value, begin) / size[filled]
        start = np.repeat(first[:-1], size)
        for k, stretch in enumerate(STRETCHES, 1):
            end = np.arange(1, len(value) + 1)
            mean = (total[end] - total[np.maximum(end - stretch, start)]) / stretch
            out[filled, k] = np.maximum.reduceat(mean, begin)
    return out


def fit_curve(values: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Logistic weights of the differences, with classes weighed as they occur."""
    x = np.column_stack((np.ones(len(values)), values))
    weight = np.where(toxic == 1, share / max(1, toxic.sum()), (1 - share) / max(1, (1 - toxic).sum()))
    curve = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-5 * np.eye(len(curve))
        curve += np.linalg.solve(slope, x.T @ (weight * (toxic - p)) - 1e-5 * curve)
    return curve


def fit(texts: list[str], toxic: np.ndarray, share: float) -> Scorer | None:
    """Models counted on every other text of each class, and the curve fitted on the rest; None without both classes."""
    order = np.argsort(toxic, kind="stable")
    parts = [[texts[i] for i in order[k::2]] for k in (0, 1)]
    marks = [toxic[order[k::2]] for k in (0, 1)]
    if any(len(np.unique(m)) < 2 for m in marks):
        return None
    toxic_texts, ordinary_texts = ([t for t, m in zip(parts[0], marks[0], strict=True) if m == k] for k in (1, 0))
    models = [fit_model(toxic_texts, ordinary_texts, view) for view in range(len(VIEWS))]
    values = np.concatenate([_evidence(models, data, offsets) for data, offsets in _slices(parts[1])])
    return Scorer(models, fit_curve(values, marks[1], share))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = THRESHOLD,
                   id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """(id, score, predicted) for every row of ``docs``; predicted is 1 from ``threshold`` on.

    The models learn from up to 6000 rows of ``labels`` (1 toxic, 0 ordinary) of each class that
    meet ``learn``, a condition on ``id``.  Only texts are inputs of a score.  Null
    texts are empty and score as texts without any evidence.  Unless there are four texts of
    each class to learn from, every text scores 0.5.  Rows with null or equal ids are scored
    each.  Other columns are not read.
    """
    learn = F.lit(True) if learn is None else learn
    rows = labelled_sample(docs, labels, label_column, FIT_TEXTS, learn, id_column, text_column, each_class=True).toPandas()
    share = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where(learn).agg(F.avg("label")).first()[0]
    toxic = rows["label"].to_numpy()
    scorer = fit(rows["text"].tolist(), toxic, share) if len(rows) and min((toxic == 1).sum(), (toxic == 0).sum()) >= 4 else None
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches):
        scorer = shared.value
        for batch in batches:
            score = np.full(len(batch), 0.5)
            for a, b, data, offsets in text_slices(batch.column(1)) if scorer else ():
                score[a:b] = scorer(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])
    return docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(run, f"id {kind}, score double").select(
        F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_score_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of the whole documents table; a third of the labels is held out."""
    held_out = lambda key: F.crc32(F.col(key).cast("string")) % 3 == 1
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out("id")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
