"""Vectorised word scanning of Arrow text columns.

Words are maximal runs of given bytes in UTF-8 text.  Positions and 64-bit hashes
of all words of a slice of documents come from a handful of numpy passes, without
a Python step per word.  Slices hold about ``SLICE_BYTES`` of text, so memory does
not depend on the number of documents in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Upper-case ASCII to lower case, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Everything but white space.
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < length:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of some documents: byte range, document number, and a hash of any range."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes give equal hashes at any position."""
        inverse = _power_tables(len(self.data) + 1)[1]
        return mixed((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def first_words(self) -> np.ndarray:
        """For each document, the number of its first word; one more entry at the end."""
        return np.searchsorted(self.doc, np.arange(len(self.offsets)))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, document offsets); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray,
               lower: bool = True) -> Words:
    """Find all words made of the bytes in ``member``; no word spans two documents."""
    data = LOWER[data] if lower else data
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[filled] = inside[filled]
    if len(filled):
        tails = np.append(filled[1:], len(data)) - 1
        last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[:len(data)], out=sums[1:])
    return Words(data, offsets, starts, ends,
                 np.searchsorted(offsets, starts, side="right") - 1, sums)


def hash_of(text: str, lower: bool = True) -> int:
    """The hash that ``Words.hashes`` gives for this text."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = find_words(data, np.array([0, len(data)]), np.ones(256, bool), lower)
    return int(words.hashes(np.array([0]), np.array([len(data)]))[0])
