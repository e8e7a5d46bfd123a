"""Licence scans: which known licence notices stand in a text, and where.

The notices' words form one suffix automaton.  A text is streamed through it,
which gives the longest run of notice words that ends at each word.  Long runs
of one notice that follow each other in order are chained, and a chain that
covers most of the notice is a find.  Notices with changed names, dates or
line breaks are found this way too.
"""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.words import LETTERS_AND_DIGITS, Lookup, split_words, text_slices
from telemetron.sources.tables import read_table

#: Phrases that name a licence by themselves, wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Words of a run that counts, words between runs of one chain, and the share of a notice that a chain covers.
SHORTEST_RUN, LARGEST_GAP, COVERED = 4, 12, 0.75

SCAN = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "spans array<struct<label:string,first_word:int,words:int,covered:double>>")


def known_notices() -> list[tuple[str, str]]:
    """(label, text) of the notices in licence_notices.txt."""
    lines = resources.files(__package__).joinpath("licence_notices.txt").read_text("utf-8").splitlines()
    return [tuple(line.split(": ", 1)) for line in lines if line]


class SuffixAutomaton:
    """All runs of several sequences; each state knows where its runs end, as (sequence, end)."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for end, symbol in enumerate(sequence):
                last = self._extend(last, symbol)
                self.ends[last].append((number, end))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.link) - 1

    def _split(self, at: int, symbol: int) -> int:
        """The state of the run that ``symbol`` extends ``at`` to, apart from longer runs."""
        old = self.next[at][symbol]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(symbol) == old:
            self.next[at][symbol] = new
            at = self.link[at]
        return new

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new, at = self._state(self.length[last] + 1, {}, 0), last
        while at >= 0 and symbol not in self.next[at]:
            self.next[at][symbol] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, symbol)
        return new

    def longest_runs(self, symbols: list[int]):
        """(end, length, state) of the runs that can't be extended, in order."""
        state = length = 0
        for i, symbol in enumerate(symbols):
            if symbol not in self.next[state] and length:
                yield i - 1, length, state
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
        if length:
            yield len(symbols) - 1, length, state


class Span(NamedTuple):
    label: str
    first_word: int
    words: int
    covered: float


class Scanner:
    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]):
        hashed = [self._hashes(text) for _, text in notices]
        vocabulary = np.unique(np.concatenate(hashed))
        self.symbol = Lookup(vocabulary, np.arange(1, len(vocabulary) + 1, dtype=np.int32))
        self.labels, self.sizes = [label for label, _ in notices], [len(h) for h in hashed]
        self.automaton = SuffixAutomaton([self.symbol(h).tolist() for h in hashed])
        self.phrases = [(self._hashes(text), label) for text, label in phrases.items()]

    @staticmethod
    def _hashes(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return split_words(data, np.array([0, len(data)]), LETTERS_AND_DIGITS).hashes

    def phrase_places(self, hashes: np.ndarray) -> list[tuple[np.ndarray, str]]:
        """The words at which each phrase begins."""
        out = []
        for phrase, label in self.phrases:
            at = np.arange(max(0, len(hashes) - len(phrase) + 1))
            for k in sorted(range(len(phrase)), key=lambda k: -k):
                at = at[hashes[at + k] == phrase[k]]
            out.append((at, label))
        return out

    def spans(self, symbols: np.ndarray) -> list[Span]:
        """Chains of runs that cover a notice; ``symbols`` are 0 for words of no notice."""
        inside = np.concatenate(([0], (symbols > 0).view(np.int8), [0]))
        starts, stops = np.flatnonzero(np.diff(inside) > 0), np.flatnonzero(np.diff(inside) < 0)
        long = stops - starts >= SHORTEST_RUN
        chains: dict[int, list[int]] = {}  # notice: first word, end in the text, end in the notice, covered words
        out = []

        def close(notice: int) -> None:
            first, end, _, covered = chains.pop(notice)
            if covered >= COVERED * self.sizes[notice]:
                out.append(Span(self.labels[notice], first, end - first, covered / self.sizes[notice]))
        for start, stop in zip(starts[long].tolist(), stops[long].tolist(), strict=True):
            for end, length, state in self.automaton.longest_runs(symbols[start:stop].tolist()):
                if length < SHORTEST_RUN:
                    continue
                end += start + 1
                for notice, notice_end in self.automaton.ends[state]:
                    chain = chains.get(notice)
                    if chain and notice_end >= chain[2] + 1 and end > chain[1] and end - length <= chain[1] + LARGEST_GAP:
                        # Words that the last run has covered already don't count twice.
                        chain[3] += min(length, end - chain[1], notice_end + 1 - chain[2])
                        chain[1:3] = end, notice_end + 1
                    elif not chain or end - length > chain[1] or length > chain[3]:
                        if chain:
                            close(notice)
                        chains[notice] = [end - length, end, notice_end + 1, length]
        for notice in list(chains):
            close(notice)
        return sorted(out, key=lambda s: (s.first_word, s.label, s.words))


def scan_licences(docs: DataFrame, notices: list[tuple[str, str]] | None = None, phrases: dict[str, str] = PHRASES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans.

    n_base counts the places where a phrase stands, first_word and last_word are
    the first and last of them (null without any), base_labels their labels.
    labels adds those of the notices in ``spans``.  score is 1 for a phrase, else
    the best covered share of a notice that was found, else 0.  Labels are distinct, sorted and
    joined by commas.  Null texts are empty; null and equal ids are kept as they
    are.  Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    notices = notices or known_notices()

    def run(batches):
        scanner = Scanner(notices, phrases)
        for batch in batches:
            rows = []
            for _, _, data, offsets in text_slices(batch.column(1)):
                words = split_words(data, offsets, LETTERS_AND_DIGITS)
                symbols, places = scanner.symbol(words.hashes), scanner.phrase_places(words.hashes)
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    base = []
                    for (at, label), (phrase, _) in zip(places, scanner.phrases, strict=True):
                        i, j = np.searchsorted(at, (a, b - len(phrase) + 1)) if len(at) else (0, 0)
                        base += [(int(x) - a, label) for x in at[i:max(i, j)]]
                    spans = scanner.spans(symbols[a:b]) if b - a >= SHORTEST_RUN else []
                    labels = {label for _, label in base}
                    rows.append((b - a, len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                                 ",".join(sorted(labels)), ",".join(sorted(labels | {s.label for s in spans})),
                                 1.0 if base else max([0.0, *(s.covered for s in spans)]), [s._asdict() for s in spans]))
            span = pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("words", pa.int32()), ("covered", pa.float64())])
            types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), pa.list_(span)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                names=["id", *[c.split()[0] for c in SCAN.replace("<struct<", " ").split(", ")]])
    return docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(run, f"id {kind}, {SCAN}").withColumnRenamed("id", id_column)


def run_scan_licences(spark, tables_dir: str) -> DataFrame:
    """Licences named in the whole documents table."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
