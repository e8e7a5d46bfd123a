"""Words of Arrow text columns as 64-bit hashes, computed for whole batches with NumPy.

A batch's UTF-8 bytes are cut into words by a table of separator bytes and
every word gets a polynomial hash of its (optionally case-folded) bytes.  No
Python string is made, so a task handles tens of megabytes a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the NumPy temporaries of a task to about 30 times this.
SLICE_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n * 5 // 4, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class Rule(NamedTuple):
    """Which bytes separate words, and the hash value of each byte (A-Z count as a-z)."""

    separator: np.ndarray
    value: np.ndarray


#: Hash values of bytes as they are, and with A-Z as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
FOLDED = np.concatenate((EXACT[:65], EXACT[97:123], EXACT[91:]))


def rule(separators: bytes, value: np.ndarray = FOLDED) -> Rule:
    separator = np.zeros(256, bool)
    separator[list(separators)] = True
    return Rule(separator, value)


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = rule(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS_AND_DIGITS = rule(bytes(b for b in range(128) if not chr(b).isalnum()))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes (by ``value``) have equal hashes wherever they stand."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


class Words(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of text i; start and end are byte places."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(from row, to row, bytes, offsets) of consecutive rows with about ``limit`` bytes; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(places, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1)
        yield a, b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        a = b


def split_words(data: np.ndarray, offsets: np.ndarray, by: Rule) -> Words:
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~by.separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(span_hashes(data, start, end, by.value), start, end, np.searchsorted(start, offsets))


class Lookup:
    """Maps known 64-bit hashes to small values, for whole arrays at once (open addressing)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing=0):
        keys = keys.astype(np.uint64)
        bits = max(4, int(2 * max(1, len(keys))).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, missing, values.dtype)
        self.missing, self.probes = missing, 0
        slot, left = (keys >> self.shift).astype(np.int64), np.arange(len(keys))
        while len(left):
            self.probes += 1
            free = self.keys[slot[left]] == 0
            self.keys[slot[left[free]]] = keys[left[free]]
            placed = self.keys[slot[left]] == keys[left]
            self.values[slot[left[placed]]] = values[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & self.mask

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> self.shift).astype(np.int64)
        found = self.keys[slot]
        out = np.where(found == hashes, self.values[slot], self.missing).astype(self.values.dtype)
        left = np.flatnonzero((found != hashes) & (found != 0))
        for _ in range(self.probes - 1):
            if not len(left):
                break
            slot = (slot if len(slot) == len(left) else slot[left]) + 1 & self.mask
            found, wanted = self.keys[slot], hashes[left]
            hit = found == wanted
            out[left[hit]] = self.values[slot[hit]]
            on = ~hit & (found != 0)
            left, slot = left[on], slot[on]
        return out
