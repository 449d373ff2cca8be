"""A full-text index of word numbers: find all places of a phrase by backward search.

The index keeps the words that precede the sorted suffixes of a text in a wavelet tree.  A
phrase is read from its last word to its first; each word narrows the range of suffixes that
begin with the part read so far, by two rank questions to the tree.  Only every few positions
of the suffix order are kept; the others are found by stepping back through the text until a
kept one is reached.  All functions work on arrays of phrases at once.
"""

from __future__ import annotations

import numpy as np

#: Text positions whose place in the suffix order is kept: one in so many.
SAMPLE_STEP = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; ``text`` ends with a number that is its only smallest.

    Ranks by the first words are refined by doubling the length compared.  Only suffixes that
    still tie with others take part, so long repeats cost little beyond their own length.
    """
    size = len(text)
    bits = int(text.max()).bit_length() or 1
    width = max(1, 62 // bits)
    key = np.zeros(size, np.int64)
    for k in range(width):
        key <<= bits
        key[:max(0, size - k)] |= text[k:]
    order = np.argsort(key)
    rank = np.zeros(size + 1, np.int64)
    slots, ties = np.arange(size), key[order]
    places = order
    while True:
        new = np.append(True, ties[1:] != ties[:-1])
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[places] = first + 1
        alone = new & np.append(new[1:], True)
        slots, places = slots[~alone], places[~alone]
        if not len(slots):
            return order
        ties = (rank[places] << 31) | rank[np.minimum(places + width, size)]
        again = np.argsort(ties)
        places, ties = places[again], ties[again]
        order[slots] = places
        width *= 2


class _Bits:
    """A row of bits that tells how many are set before any place."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(np.append(flags, np.zeros(64 - len(flags) % 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """Counts of every number before any place, by one row of bits for each binary digit."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels: list[tuple[int, _Bits, int]] = []
        for digit in reversed(range(max(1, int(largest).bit_length()))):
            flags = (values >> digit) & 1 == 1
            self.levels.append((digit, _Bits(flags), len(values) - int(flags.sum())))
            values = np.concatenate([values[~flags], values[flags]])
        self.starts = self._down(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _down(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where((value >> digit) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value stands before the place beside it."""
        return self._down(value, at) - self.starts[value]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at these places, and how often each stands before its place."""
        value = np.zeros(len(at), np.int64)
        for digit, bits, zeros in self.levels:
            one, ones = bits.get(at), bits.rank(at)
            value |= one.astype(np.int64) << digit
            at = np.where(one, zeros + ones, at - ones)
        return value, at - self.starts[value]


class WordIndex:
    """Index of a text of numbers from 1 to ``largest``."""

    def __init__(self, text: np.ndarray, largest: int):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.tree = WaveletTree(text[order - 1], largest)
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=largest + 1)))
        kept = order % SAMPLE_STEP == 0
        self.kept, self.places = _Bits(kept), order[kept]
        self.size = len(text)

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row's numbers; zeros on the left are no words."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        active = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            active = active[(phrases[active, column] > 0) & (low[active] < high[active])]
            if not len(active):
                break
            word = phrases[active, column]
            both = self.tree.rank(np.tile(word, 2), np.concatenate([low[active], high[active]]))
            low[active] = self.first[word] + both[:len(active)]
            high[active] = self.first[word] + both[len(active):]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes at these places of the order begin."""
        found, steps = np.zeros(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            known = self.kept.get(rows[waiting])
            done = waiting[known]
            found[done] = self.places[self.kept.rank(rows[done])] + steps
            waiting = waiting[~known]
            word, before = self.tree.read(rows[waiting])
            rows = rows.copy()
            rows[waiting] = self.first[word] + before
            steps += 1
        return found

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of all phrases: (number of the phrase, first word in the text)."""
        low, high = self.ranges(phrases)
        count = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), count)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        return which, self.locate(rows)
