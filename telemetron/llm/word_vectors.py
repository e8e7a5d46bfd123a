"""Vectors of single words, which tell apart the words that share a slot of the language model.

A word's vector says after which slots the word is likelier than usual.  It is
fitted by noise-contrastive estimation: the slots that the word follows are told
from slots drawn from the whole corpus.  As slots are few, the expected noise is
summed over all of them, so a fit needs a word's counted neighbours only.  Words
are independent of each other and spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a word's vector, noise slots for each real one, steps of a fit, and what holds rare words back.
WORD_DIMENSIONS, WORD_NOISE, STEPS, RESTRAINT = 16, 8, 2, 1.0
#: Length of every slot's features; with equal lengths a step can't overshoot at unusual slots.
FEATURE_LENGTH = 2.0
#: Words fitted at once; a few matrices of this many rows and a column for each slot fit a core's cache.
BLOCK = 128


def slot_features(vectors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The slots' vectors along their main directions, made uncorrelated over the corpus and equally long."""
    share = counts / max(counts.sum(), 1)
    centred = vectors - share @ vectors
    size, axes = np.linalg.eigh((centred * share[:, None]).T @ centred)
    best = np.argsort(-size)[:WORD_DIMENSIONS]
    features = centred @ (axes[:, best] / np.sqrt(size[best] + 1e-6))
    return (FEATURE_LENGTH * features / (np.linalg.norm(features, axis=1, keepdims=True) + 1e-9)).astype(np.float32)


def fit_block(word: np.ndarray, before: np.ndarray, times: np.ndarray, n: np.ndarray, features: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Vectors of ``len(n)`` words; word i follows slot ``before[j]`` ``times[j]`` times wherever ``word[j]`` is i."""
    real = np.zeros((len(n), len(share)), np.float32)
    real[word, before] = times
    noise = WORD_NOISE * n[:, None].astype(np.float32) * share.astype(np.float32)
    length = n[:, None] * WORD_NOISE / (1 + WORD_NOISE) + RESTRAINT
    # Vectors start at zero, where every slot is as likely to be real as its share among the noise.
    found = ((WORD_NOISE * real - noise) @ features / ((1 + WORD_NOISE) * length)).astype(np.float32)
    for _ in range(STEPS - 1):
        is_real = 1 / (1 + WORD_NOISE * np.exp(-found @ features.T))
        slope = (real - (real + noise) * is_real) @ features - RESTRAINT * found
        found += slope / length
    return found


def fit_words(neighbours: DataFrame, features: np.ndarray, counts: np.ndarray) -> DataFrame:
    """(word, ending, n, vector) from rows of (word, ending, before, times)."""
    share = counts / max(counts.sum(), 1)
    # One shuffle by word serves both sums.  The rows are counts already, so a word has as many as there are slots from each part at most.
    whole = neighbours.repartition("word").groupBy("word", "ending", "before").agg(F.sum("times").alias("times")).groupBy("word", "ending").agg(
        F.sum("times").alias("n"), F.collect_list("before").alias("before"), F.collect_list("times").alias("times"))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                n, before, times = part.column(2).to_numpy(), part.column(3), part.column(4)
                word = np.repeat(np.arange(len(n)), np.diff(before.offsets.to_numpy()))
                found = fit_block(word, before.flatten().to_numpy(), times.flatten().to_numpy(), n, features, share)
                vector = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * found.shape[1], found.ravel())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), vector], names=["word", "ending", "n", "vector"])
    return whole.mapInArrow(run, "word long, ending short, n long, vector array<float>")


def vector_rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def ending_norms(words: DataFrame, features: np.ndarray, endings: int) -> np.ndarray:
    """log10 of the summed weights of all words of an ending, one unknown word included, after each slot."""
    def run(batches):
        sums = np.zeros((endings, len(features)))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                ending = part.column(0).to_numpy()
                order = np.argsort(ending, kind="stable")
                weights = np.exp(vector_rows(part.column(2), features.shape[1])[order] @ features.T)
                weights *= (part.column(1).to_numpy()[order, None] + 1).astype(np.float32)
                present, first = np.unique(ending[order], return_index=True)
                sums[present] += np.add.reduceat(weights, first)
        for ending in np.flatnonzero(sums.any(1)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(features), ending, np.int32)), pa.array(np.arange(len(features), dtype=np.int32)), pa.array(sums[ending])],
                names=["ending", "before", "weight"])
    rows = words.select("ending", "n", "vector").mapInArrow(run, "ending int, before int, weight double").groupBy("ending", "before").agg(
        F.sum("weight").alias("weight")).toPandas()
    total = np.ones((endings, len(features)))
    total[rows["ending"], rows["before"]] += rows["weight"]
    return np.log10(total).astype(np.float32)
