"""Words, lines and shingles of many texts at once, as numpy arrays.

A batch of texts is one UTF-8 byte array. Word separators are ASCII, so words
are found on bytes, and a word's hash comes from differences of a running
polynomial sum: no Python object is made per word. Hashes have 64 bits and are
equal on every machine and in every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Texts handled together, in bytes and rows; one longer text is handled alone.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 14

#: Odd, so that multiplying by it loses nothing, and without a pattern in its bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BASE = SPREAD
_BASE_INV = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes outside ``[^\\x20\\x09-\\x0D]``.
WHITE_SPACE = _WHITE
_OTHER = np.ones(256, bool)
_OTHER[0x30:0x3A] = _OTHER[0x61:0x7B] = _OTHER[0x41:0x5B] = _OTHER[0x80:] = False
#: Bytes that are neither an ASCII letter or digit nor part of another character.
NOT_ALPHANUMERIC = _OTHER

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of the hash base and its inverse, grown when a text needs more."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> "Powers":
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 64)
            for name, base in (("up", _BASE), ("down", _BASE_INV)):
                step = np.full(size, base, np.uint64)
                step[0] = 1
                setattr(self, name, np.multiply.accumulate(step))
        return self


class RangeHashes:
    """Hashes of byte ranges of ``data``, each from two running sums."""

    def __init__(self, data: np.ndarray, powers: Powers) -> None:
        n = len(data)
        self.down = powers.to(n + 1).down
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * powers.up[:n], out=self.sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Values that differ where the ranges do, but whose low bits are not random."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end) + (end - start).astype(np.uint64))


class HashIndex:
    """Finds keys by hash; keys that share a slot go to a further, smaller table."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        self.hashes = np.append(hashes, np.uint64(0))
        self.ids = np.append(ids, -1).astype(np.int32)
        self.tables = []
        rest, least_bits = np.arange(len(hashes)), 18
        while len(rest):
            bits = max(least_bits, (2 * len(rest)).bit_length())
            slots = self.slots(hashes[rest], len(self.tables), bits)
            _, first = np.unique(slots, return_index=True)
            table = np.full(1 << bits, len(hashes), np.int32)
            table[slots[first]] = rest[first]
            self.tables.append((bits, table))
            rest, least_bits = np.delete(rest, first), 12

    @staticmethod
    def slots(hashes: np.ndarray, table: int, bits: int) -> np.ndarray:
        return ((hashes * (SPREAD + np.uint64(2 * table))) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are keys, and their ids."""
        places, found = [], []
        rest = np.arange(len(hashes))
        for k, (bits, table) in enumerate(self.tables):
            near = table[self.slots(hashes, k, bits)]
            # a hash whose slot is free is no key, in whichever table
            taken = np.flatnonzero(near < len(self.ids) - 1)
            near, rest, hashes = near[taken], rest[taken], hashes[taken]
            same = self.hashes[near] == hashes
            places.append(rest[same])
            found.append(self.ids[near[same]])
            rest, hashes = rest[~same], hashes[~same]
        return np.concatenate(places), np.concatenate(found)


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` to ``first[i + 1]``; ``hash`` is a
    word's hash; ``offset`` holds where each text begins in ``data``; ``raw`` is
    ``data`` before it was put in lower case.
    """

    raw: np.ndarray
    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    ranges: RangeHashes
    hash: np.ndarray

    @cached_property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All windows of ``size`` words within a text: first word and hash."""
        n = len(self.hash)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        h = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            h = h * _BASE + self.hash[k:n - size + 1 + k]
        text = self.text
        at = np.flatnonzero(text[:n - size + 1] == text[size - 1:])
        return at, mix(h[at])


def split_words(data: np.ndarray, offset: np.ndarray, powers: Powers,
                separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of the texts that lie in ``data`` from each offset to the next."""
    n, raw = len(data), data
    if lower:
        data = _LOWER[data]
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = ~separators[data]
    step = np.diff(inside)
    # a text's end also ends its last word
    edge = offset[1:-1]
    edge = np.unique(edge[(edge > 0) & (edge < n)])
    joined = edge[(inside[edge] == 1) & (inside[edge + 1] == 1)]
    start = np.flatnonzero(step == 1)
    end = np.flatnonzero(step == -1)
    if len(joined):
        start = np.sort(np.concatenate([start, joined]))
        end = np.sort(np.concatenate([end, joined]))
    ranges = RangeHashes(data, powers)
    return Words(raw, data, offset, start, end, np.searchsorted(start, offset), ranges,
                 ranges.of(start, end))


def return_free_memory() -> None:
    """Give memory that is no longer used back to the system.

    A Python worker lives through many stages, beside others and the JVM, and
    would keep what its largest batch once needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``chunk_bytes``: first row, end row, bytes, offsets.

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offset = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = int(np.searchsorted(offset, offset[row] + chunk_bytes, "right")) - 1
        to = min(max(to, row + 1), row + CHUNK_ROWS, len(texts))
        yield row, to, data[offset[row]:offset[to]], offset[row:to + 1] - offset[row]
        row = to
    return_free_memory()


def word_batches(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
                 lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """The words of all texts of an Arrow array, a run of texts at a time."""
    powers = Powers()
    for row, to, data, offset in text_chunks(texts):
        yield row, to, split_words(data, offset, powers, separators, lower)
