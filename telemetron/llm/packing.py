"""Harmonic packing of documents into fixed-length training sequences.

Document lengths are cut into pieces that fit the reciprocal-capacity classes
C / 1, C / 2, C / 3, ...: k pieces of class k fill one sequence, so packing is
counting.  A document first gives full sequences.  A rest that nearly fills its
class stays whole; otherwise the largest exact class size is cut off it and the
remainder, which shrinks quadratically, is classed again.  Every task packs its
own documents.  The sequences that its classes leave unfinished are refilled in
a row at the end, which leaves one short sequence for each task.

Tokenising, cutting and placing happen in a single pass without a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.words import EXACT, WHITE_SPACE, span_hashes, split_words, text_slices
from telemetron.sources.tables import read_table

CAPACITY = 2048
#: Share of its class size that a piece may leave unused.
SLACK = 1 / 64
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's control string; a text that holds it gets its single id there.
CONTROL = "<|endoftext|>"
#: Bytes of text whose repeated words are encoded once; a task needs about 60 times as much memory.
SLICE_BYTES = 250_000

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_WHITE = WHITE_SPACE.separator


class UnitTokenizer:
    """Byte-level BPE ids of whole texts.

    The vocabulary's split rule always ends a unit where white space begins, so
    the ids of white space with the word after it don't depend on what stands
    around them.  Each distinct unit of a slice of text is encoded once.
    The control string inside a text becomes its own id.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        vocabulary = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={CONTROL: len(ranks)})
        self.encode = vocabulary.encode_ordinary
        self.encode_controls = partial(vocabulary.encode, allowed_special={CONTROL})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        for _, _, data, offsets in text_slices(column, SLICE_BYTES):
            words = split_words(data, offsets, WHITE_SPACE)
            end = np.sort(np.concatenate((words.end, offsets[1:])), kind="stable")
            end = end[np.diff(end, prepend=0) > 0]
            if not len(end):
                yield from (np.zeros(0, np.uint32) for _ in offsets[1:])
                continue
            start = np.concatenate(([0], end[:-1]))
            raw = data.tobytes()
            _, at, unit = np.unique(span_hashes(data, start, end, EXACT), return_index=True, return_inverse=True)
            place, size, table = self._units(raw, data, start[at], end[at])
            until = np.cumsum(size[unit])
            flat = table[np.repeat(place[unit] - until + size[unit], size[unit]) + np.arange(until[-1])]
            until = np.concatenate(([0], until))[np.searchsorted(end, offsets, "right")]
            at = np.concatenate((self._odd_spaces(data, start, end), [m.start() for m in re.finditer(re.escape(CONTROL.encode()), raw)]))
            odd = set((np.searchsorted(offsets, at, "right") - 1).tolist())
            for i in range(len(offsets) - 1):
                if i in odd:
                    yield np.array(self.encode_controls(raw[offsets[i]:offsets[i + 1]].decode()), np.uint32)
                else:
                    yield flat[until[i]:until[i + 1]]

    def _units(self, raw: bytes, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, size, ids): the ids of unit i are ids[place[i]:place[i] + size[i]]."""
        place, size = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        # Units from white space to a word can be encoded in one string; their ends are ends of tokens.
        row = _WHITE[data[start]] & ~_WHITE[data[end - 1]]
        ids = self.encode(b"".join([raw[a:b] for a, b in zip(start[row].tolist(), end[row].tolist(), strict=True)]).decode())
        until = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum((end - start)[row])) + 1
        size[row] = np.diff(until, prepend=0)
        place[row] = until - size[row]
        for i in np.flatnonzero(~row).tolist():
            found = self.encode(raw[start[i]:end[i]].decode())
            place[i], size[i] = len(ids), len(found)
            ids += found
        return place, size, np.array(ids, np.uint32)

    @staticmethod
    def _odd_spaces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Units of two or more ASCII spaces after what may be another kind of white space: one run for the vocabulary."""
        at = start[(start > 1) & (end - start > 1)]
        at = at[_WHITE[data[at]] & _WHITE[data[at + 1]] & (data[at - 1] >= 128)]
        return at[(data[at - 2] == 0xC2) | np.isin(data[np.maximum(at - 3, 0)], (0xE1, 0xE2, 0xE3))]


@lru_cache(maxsize=None)
def cut(rest: int, capacity: int) -> list[tuple[int, int]]:
    """(piece length, class) of a rest below the capacity; pieces of class k share a sequence with k - 1 others."""
    out = []
    while rest:
        k = capacity // rest
        if capacity // k - rest <= SLACK * (capacity // k):
            out.append((rest, k))
            break
        size = capacity // (k + 1)
        out.append((size, k + 1))
        rest -= size
    return out


def _pack(documents: Iterator[tuple[object, np.ndarray]], capacity: int, first_sequence: int):
    """(document, start, length, document's tokens, sequence, offset, ids) of every piece."""
    waiting: dict[int, list] = {}
    sequence = first_sequence

    def placed(pieces):
        offset = 0
        for document, start, ids, total in pieces:
            yield document, start, len(ids), total, sequence, offset, ids
            offset += len(ids)
    for document, ids in documents:
        full = len(ids) // capacity * capacity
        for start in range(0, full, capacity):
            yield document, start, capacity, len(ids), sequence, 0, ids[start:start + capacity]
            sequence += 1
        start = full
        for size, k in cut(len(ids) - full, capacity):
            bin_ = waiting.setdefault(k, [])
            # A copy, as a view would keep the whole document in memory until its class is full.
            bin_.append((document, start, ids[start:start + size].copy(), len(ids)))
            start += size
            if len(bin_) == k:
                yield from placed(waiting.pop(k))
                sequence += 1
    row, room = [], capacity
    for k in sorted(waiting):
        for document, start, ids, total in waiting[k]:
            while len(ids):
                row.append((document, start, ids[:room], total))
                start, ids, room = start + len(row[-1][2]), ids[room:], room - len(row[-1][2])
                if not room:
                    yield from placed(row)
                    row, room, sequence = [], capacity, sequence + 1
    yield from placed(row)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset, ids (little-endian unsigned 32-bit).

    ``end_id`` ends every document and counts in doc_tokens.  A null or empty
    text is that id alone.  ``start`` is the piece's place in its document,
    ``offset`` its place in its sequence.  Offsets have no gaps, and a sequence
    holds ``capacity`` ids at most; the trainer pads the rest.  Rows with null or
    equal ids are documents of their own.  Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches):
        encode = UnitTokenizer(tokenizer_path)

        def documents():
            for batch in batches:
                for i, ids in enumerate(encode(batch.column(1))):
                    yield batch.column(0)[i], np.append(ids, np.uint32(end_id)).astype("<u4")
        rows, size = [], 0

        def packed():
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([x.as_py() for x in columns[0]], columns[0][0].type), *[pa.array(c, pa.int64()) for c in columns[1:6]],
                 pa.array([x.tobytes() for x in columns[6]], pa.binary())],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        for piece in _pack(documents(), capacity, TaskContext.get().partitionId() << 33):
            rows.append(piece)
            size += piece[2]
            if size > 1_000_000:
                yield packed()
                rows, size = [], 0
        if rows:
            yield packed()
    return docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(run, f"id {kind}, {PIECES}").withColumnRenamed(
        "id", id_column)


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def run_pack_documents(spark, tables_dir: str) -> DataFrame:
    """The whole documents table in sequences of 2048 tokens, with a checksum of each piece's ids instead of the ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=1).withColumn(
        "ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
