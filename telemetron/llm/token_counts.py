"""Token counts of texts under a byte-level BPE vocabulary, by merging whole batches of words at once.

Texts are cut into the units that the vocabulary merges separately.  The
new units of a slice lie side by side in one ragged NumPy array of symbols.
In every round each unit applies its lowest-ranked pair, all units together,
until no pair is left to merge.  The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.words import EXACT, WHITE_SPACE, Lookup, mix, span_hashes, text_slices
from telemetron.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Bytes of text handled at once; a task needs about 60 times as much memory.
SLICE_BYTES = 1_000_000
#: Units whose counts a task remembers between slices (about 100 bytes each); beyond that it starts afresh.
REMEMBERED_UNITS = 500_000
LETTER, NUMBER, SPACE, OTHER = range(4)
NO_PAIR = np.int32(2**31 - 1)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        general = unicodedata.category(chr(point))[0]
        if general in "LNZ":
            kinds[point] = (LETTER, NUMBER, SPACE)["LNZ".index(general)]
    kinds[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return kinds


def unit_starts(points: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Marks the code points where a unit starts; ``opens`` marks the first one of each text.

    Units are runs of letters, of numbers and of other characters, each with one
    blank before it; the endings 's 't 'm 'd 're 've 'll; and white space, whose
    last character stands apart if more text follows.
    """
    kind = character_kinds()[points]
    edge = opens.copy()
    edge[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    after_blank = np.zeros(len(points), bool)
    after_blank[1:] = (points[:-1] == ord(" ")) & ~opens[1:]
    starts = edge & (space | ~after_blank)
    starts[:-1] |= space[:-1] & ~space[1:] & ~opens[1:]

    at = np.flatnonzero(starts[:-1] & (points[:-1] == ord("'")) & ~opens[1:])
    then = points[at + 1]
    later = np.where(at + 2 < len(points), points[np.minimum(at + 2, len(points) - 1)], 0)
    later[(at + 2 < len(points)) & opens[np.minimum(at + 2, len(points) - 1)]] = 0
    one = np.isin(then, [ord(c) for c in "stmd"])
    two = (np.isin(then, [ord("r"), ord("v")]) & (later == ord("e"))) | ((then == ord("l")) & (later == ord("l")))
    starts[at[one | two] + 1] = False
    ends = np.concatenate((at[one] + 2, at[two] + 3))
    starts[ends[ends < len(points)]] = True
    return starts


class TokenCounter:
    """Counts the tokens of texts; the vocabulary's control strings inside a text are one token each."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as lines:
            vocabulary = json.load(lines)
        ids = vocabulary["model"]["vocab"]
        # The file spells bytes as characters: printable ones as they are, the others from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelt = {byte: chr(byte) for byte in plain} | {
            byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in plain)}
        self.byte_symbol = np.array([ids[spelt[byte]] for byte in range(256)], np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in vocabulary["model"]["merges"]]
        self.rank = Lookup(self._pair_key(np.array([ids[a] for a, _ in pairs]), np.array([ids[b] for _, b in pairs])),
                           np.arange(len(pairs), dtype=np.int32), NO_PAIR)
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.reach = max(len(a + b) for a, b in pairs)
        controls = [token["content"].encode() for token in vocabulary["added_tokens"]]
        self.known: dict[int, int] = {}
        self.control = re.compile(b"|".join(map(re.escape, sorted(controls, key=len, reverse=True))) or b"(?!)")

    @staticmethod
    def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return mix((first.astype(np.uint64) << np.uint64(32)) + second.astype(np.uint64) + np.uint64(1))

    def __call__(self, column: pa.Array) -> Iterator[int]:
        """The number of tokens of each text; null is empty."""
        for _, _, data, offsets in text_slices(column, SLICE_BYTES):
            if len(offsets) == 2:
                yield sum(int(self._count(part, np.array([0, len(part)]))[0]) for part in self._parts(data))
            else:
                yield from self._count(data, offsets).tolist()

    @staticmethod
    def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
        """Cuts one long text where an ASCII character is followed by white space: no unit spans such a place."""
        white = WHITE_SPACE.separator
        while len(data) > SLICE_BYTES:
            at = SLICE_BYTES
            while at < len(data):
                near = data[at - 1:at + SLICE_BYTES]
                cuts = np.flatnonzero(white[near[1:]] & ~white[near[:-1]] & (near[:-1] < 128))
                if len(cuts):
                    at += int(cuts[0])
                    break
                at += len(near) - 1
            yield data[:at]
            data = data[at:]
        yield data

    def _count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        raw = data.tobytes()
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        place = np.flatnonzero((data & 0xC0) != 0x80)
        controls = np.array([m.span() for m in self.control.finditer(raw)], np.int64).reshape(-1, 2)
        # A control string can't reach from one text into the next.
        controls = controls[np.searchsorted(offsets, controls[:, 0], "right") == np.searchsorted(offsets, controls[:, 1], "left")]
        opens = np.zeros(len(data) + 1, bool)
        opens[offsets] = opens[controls] = True
        start = place[unit_starts(points, opens[place])]
        end = np.append(start[1:], len(data))

        units, at, unit = np.unique(span_hashes(data, start, end, EXACT), return_index=True, return_inverse=True)
        tokens = np.fromiter((self.known.get(name, 0) for name in units.tolist()), np.int64, len(units))
        new = np.flatnonzero(tokens == 0)
        tokens[new] = self._merge_units(data, start[at[new]], end[at[new]])
        if len(self.known) > REMEMBERED_UNITS:
            self.known.clear()
        self.known.update(zip(units[new].tolist(), tokens[new].tolist(), strict=True))
        tokens = tokens[unit]
        for a, b in controls:
            inside = slice(*np.searchsorted(start, (a, b)))
            tokens[inside] = 0
            tokens[inside.start] = 1
        return np.diff(np.concatenate(([0], np.cumsum(tokens)))[np.searchsorted(start, offsets)])

    def _merge_units(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        size, tokens = end - start, np.zeros(len(start), np.int64)
        for chosen, lowest in ((size <= self.reach, self._lowest_of_unit), (size > self.reach, self._lowest_in_reach)):
            length = size[chosen]
            if len(length):
                places = np.arange(length.sum()) + np.repeat(start[chosen] - np.cumsum(length) + length, length)
                tokens[chosen] = self._merge(self.byte_symbol[data[places]], length, lowest)
        return tokens

    @staticmethod
    def _lowest_of_unit(rank: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(rank, first), size)

    def _lowest_in_reach(self, rank: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The lowest rank within a token's greatest length of each pair.

        No merge from further away can touch the pair first, so a long unit may
        apply many different pairs in one round.
        """
        width = 2 * self.reach + 1
        padded = np.full(-(-(len(rank) + 2 * self.reach) // width) * width, NO_PAIR)
        padded[self.reach:self.reach + len(rank)] = rank
        blocks = padded.reshape(-1, width)
        until = np.minimum.accumulate(blocks, axis=1).ravel()
        since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        return np.minimum(since[:len(rank)], until[2 * self.reach:2 * self.reach + len(rank)])

    def _merge(self, symbol: np.ndarray, size: np.ndarray, lowest: Callable) -> np.ndarray:
        """The number of symbols left in each unit once no pair can be merged."""
        left, going = size.copy(), np.arange(len(size))
        while len(going):
            first = np.cumsum(size) - size
            rank = np.full(len(symbol), NO_PAIR)
            rank[:-1] = self.rank(self._pair_key(symbol[:-1], symbol[1:]))
            rank[first + size - 1] = NO_PAIR
            apply = (rank == lowest(rank, first, size)) & (rank != NO_PAIR)
            # In a run such as "aaaa" pairs overlap: from its start, every second one is merged.
            place = np.arange(len(rank))
            new_run = np.ones(len(rank), bool)
            new_run[1:] = rank[1:] != rank[:-1]
            run = np.maximum.accumulate(np.where(new_run, place, 0))
            apply &= apply[run] & ((place - run) % 2 == 0)

            symbol[apply] = self.merged[rank[apply]]
            size = size - np.add.reduceat(apply, first, dtype=np.int64)
            left[going] = size
            more = np.logical_or.reduceat(apply, first) if lowest == self._lowest_of_unit else np.minimum.reduceat(rank, first) != NO_PAIR
            keep = np.repeat(more, size + np.add.reduceat(apply, first, dtype=np.int64))
            keep[1:] &= ~apply[:-1]
            symbol, size, going = symbol[keep], size[more], going[more]
        return left


def count_tokens(docs: DataFrame, vocabulary_path: str, text_column: str = "text", count_column: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of every text; null and empty texts have none.

    The other columns stay as they are (one called ``count_column`` is
    replaced), repeated rows and null ids too, and an empty table stays empty.
    Very long texts are counted in parts.
    """
    kept = [name for name in docs.columns if name != count_column]
    schema = docs.select(*kept).schema.add(count_column, "long")
    position = kept.index(text_column)

    def run(batches):
        counter = TokenCounter(vocabulary_path)
        for batch in batches:
            counts = pa.array(counter(batch.column(position)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=schema.names)
    return docs.select(*kept).mapInArrow(run, schema)


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def run_count_tokens(spark, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed a model's input limit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary_file()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
