"""Spelling variants: words one letter apart, found through numbered trie nodes.

Every beginning of a word is a node of a trie, and every ending a node of the trie
of reversed words.  A word without its letter i is the pair (node of the letters
before i, node of the letters after i), and a whole word cut at i is such a pair
too.  So words one replaced, deleted or inserted letter apart share a pair of
numbers, and a join of integers finds them all.  Equal numbers mean equal
letters, so no candidate needs another look.

A pair is shared by at most one whole word and one word for each letter of the
alphabet, so no key of the join is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.exact_duplicates import normalised
from telemetron.llm.rows import stored
from telemetron.session import work_dir

LETTERS = "[A-Za-zÀ-ÿ]"
#: Letters whose codes are the number of their node (21 bits each); one task numbers all longer beginnings with the same stem.
STEM = 3
#: Pairs of a whole word cut in two, of a word without a letter, and of one without the first of equal letters in a row.
WHOLE, SKIPPED, SKIPPED_FIRST = 0, 1, 2
#: Pairs handed to Spark at once.
BATCH_PAIRS = 100_000


def text_words(texts: DataFrame, text_column: str = "text", least_letters: int = 1) -> DataFrame:
    """Adds ``word``: a row for every run of at least ``least_letters`` letters in a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(text_column, F.lit(f"{LETTERS}{{{least_letters},}}"), 0)
    return texts.select("*", F.explode(runs).alias("word")).withColumn("word", normalised(F.col("word")))


class NodeNumbers:
    """Numbers the beginnings of words that arrive sorted, all words with one stem at the same task."""

    def __init__(self, task: int):
        self.word, self.nodes = "", [0]
        self.next = -(task + 1) << 40

    def __call__(self, word: str) -> list[int]:
        """The nodes of word[:0], word[:1], ... and the whole word; only the word before can share some."""
        shared, most = 0, min(len(word), len(self.word))
        while shared < most and word[shared] == self.word[shared]:
            shared += 1
        nodes = self.nodes[:shared + 1]
        for letter in word[shared:STEM]:
            nodes.append(nodes[-1] << 21 | ord(letter) + 1)
        new = len(word) + 1 - len(nodes)
        nodes.extend(range(self.next, self.next + new))
        self.next += new
        self.word, self.nodes = word, nodes
        return nodes


def _by_stem(words: DataFrame, column: str) -> DataFrame:
    return words.repartition(F.substring(column, 1, STEM)).sortWithinPartitions(column)


def _with_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = NodeNumbers(TaskContext.get().partitionId())
    for batch in batches:
        nodes = [number(word) for word in batch.column("word").to_pylist()]
        yield batch.append_column("beginnings", pa.array(nodes, pa.list_(pa.int64())))


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of every word; its endings are the beginnings of the reversed word."""
    number = NodeNumbers(TaskContext.get().partitionId())
    before, after, kinds, words = [], [], [], []

    def pairs():
        sizes = [2 * length + 1 for _, _, length in words]
        ids, n = (np.repeat(np.array([word[k] for word in words], np.int64), sizes) for k in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(before, pa.int64()), pa.array(after, pa.int64()), pa.array(kinds, pa.int8()), pa.array(ids), pa.array(n)],
            names=["before", "after", "kind", "id", "n"])
    for batch in batches:
        for id_, n, reverse, nodes in zip(*(batch.column(name) for name in ("id", "n", "reverse", "beginnings")), strict=True):
            word, nodes = reverse.as_py()[::-1], nodes.values.to_numpy().tolist()
            endings = number(word[::-1])[::-1]
            before += nodes + nodes[:-1]
            after += endings + endings[1:]
            kinds += [WHOLE] * len(nodes)
            kinds += [SKIPPED if a == b else SKIPPED_FIRST for a, b in zip(word, " " + word, strict=False)]
            words.append((id_.as_py(), n.as_py(), len(word)))
            if len(before) > BATCH_PAIRS:
                yield pairs()
                before, after, kinds, words = [], [], [], []
    if words:
        yield pairs()


def near_words(words: DataFrame) -> DataFrame:
    """(id, n, near_id, near_n) for each two of the distinct ``words`` (id, word, n) that are one letter apart, both ways round."""
    numbered = _by_stem(words.select("id", "word", "n"), "word").mapInArrow(
        _with_beginnings, "id long, word string, n long, beginnings array<long>")
    pairs = _by_stem(numbered.select("id", "n", "beginnings", F.reverse("word").alias("reverse")), "reverse").mapInArrow(
        _cut_words, "before long, after long, kind byte, id long, n long")
    a, b = pairs.alias("a"), pairs.alias("b")
    # Without a letter each: one is replaced.  A whole word and one without a letter: that one is inserted, and of
    # equal letters in a row only the first counts.
    near = (F.col("a.before") == F.col("b.before")) & (F.col("a.after") == F.col("b.after")) & (
        F.col("a.id") != F.col("b.id")) & (F.col("a.kind") + F.col("b.kind") >= SKIPPED_FIRST)
    return a.join(b, near).select("a.id", "a.n", F.col("b.id").alias("near_id"), F.col("b.n").alias("near_n"))


def spelling_variants(occurrences: DataFrame, word_column: str = "word", least_letters: int = 7, least_count: int = 2,
                      form_ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word that is long and frequent enough.

    ``occurrences`` holds a row for each use of a word; ``n`` counts them.
    ``n_near`` counts the other words that differ by one inserted, deleted or
    replaced code point.  The most frequent of these (of equally frequent ones the
    first in code-point order) is the word's ``form`` if it occurs at least
    ``form_ratio`` (over 1) times as often, else ``form`` is null.  ``root`` follows the
    forms to the last, and is the word itself if it has none.

    Null words are left out, and words of any length are compared whole.  No
    words give no rows.  Other columns are not read.
    """
    folder = work_dir(occurrences.sparkSession, "spelling")
    word = F.col(word_column)
    counts = occurrences.where(F.char_length(word) >= least_letters).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    # Ids rise with the words, so the smaller id is the first word.
    words = stored(counts.where(F.col("n") >= least_count).orderBy("word").withColumn("id", F.monotonically_increasing_id()), f"{folder}/words")

    best = F.max(F.struct("near_n", -F.col("near_id")))
    found = near_words(words).groupBy("id", "n").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "id", "n_near", F.when(F.col("best.near_n") >= form_ratio * F.col("n"), F.struct(
            (-F.col("best.col2")).alias("id"), F.col("best.near_n").alias("n"))).alias("form"))
    found = stored(found, f"{folder}/near")

    # Every form is form_ratio times as frequent as its variant, which bounds the steps to the root.
    forms = found.where("form is not null").select(F.col("id").alias("variant"), F.col("form.id").alias("next"))
    roots = forms.withColumnRenamed("next", "root")
    most = words.agg(F.max("n")).first()[0] or 0
    while most >= least_count * form_ratio**2:
        roots = roots.join(forms.toDF("root", "next"), "root", "left").select("variant", F.coalesce("next", "root").alias("root"))
        most //= form_ratio
    spelt = words.select("id", "word")
    return words.join(found, "id", "left").join(roots.withColumnRenamed("variant", "id"), "id", "left").join(
        spelt.toDF("form_id", "form_word"), F.col("form.id") == F.col("form_id"), "left").join(
        spelt.toDF("root_id", "root_word"), F.col("root") == F.col("root_id"), "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form.n").alias("form_n"))
