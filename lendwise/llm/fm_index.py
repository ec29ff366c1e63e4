"""Compressed full-text index over sequences of words.

The Burrows-Wheeler transform of the indexed passages is kept as a wavelet
matrix, one bit vector for each bit of a word's number. Backward search extends
a pattern to the left one word at a time; many patterns are searched at once.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.ones = int(counts.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        part = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """Rank of each (first, second) pair among the distinct pairs."""
    both = keys[0].astype(np.int64) << 32 | keys[1]
    order = np.argsort(both, kind="stable")
    ordered = both[order]
    rank = np.zeros(len(both), np.int64)
    rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return rank


class WordIndex:
    """Index of passages for patterns of up to ``depth`` words.

    ``tokens`` has the passages one after another, ``size`` the words of each,
    ``doc`` the smallest document that has it."""

    def __init__(self, tokens: np.ndarray, size: np.ndarray, doc: np.ndarray, depth: int):
        self.depth = depth
        self.vocabulary = np.unique(tokens)
        number = np.searchsorted(self.vocabulary, tokens) + 1
        # A 0 ends each passage.
        text = np.insert(number, np.cumsum(size), 0)
        owner = np.repeat(doc, size + 1)
        n = len(text)

        def shifted(rank: np.ndarray, by: int) -> np.ndarray:
            return np.concatenate([rank[by:], np.zeros(min(by, n), np.int64)])[:n]

        # Ranks of suffixes by their first words, for lengths 1, 2, 4, ...
        ranks, length = {1: text.astype(np.int64)}, 1
        while length * 2 <= depth - 1:
            ranks[length * 2] = _numbered(ranks[length], shifted(ranks[length], length))
            length *= 2
        shorter, have = ranks[length], length
        while have < depth - 1:
            step = max(x for x in ranks if x <= depth - 1 - have)
            shorter, have = _numbered(shorter, shifted(ranks[step], have)), have + step
        longer = _numbered(shorter, shifted(ranks[1], depth - 1))
        order = np.argsort(longer, kind="stable")

        def groups(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ordered = rank[order]
            start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            return start, np.repeat(np.arange(len(start)), np.diff(np.append(start, n)))

        start, group = groups(shorter)
        self.start, self.end = start[group], np.append(start[1:], n)[group]
        start, group = groups(longer)
        self.first_doc = np.minimum.reduceat(owner[order], start)[group]

        # The word before each suffix, as a wavelet matrix.
        before = text[order - 1]
        self.smaller = np.searchsorted(np.sort(text), np.arange(len(self.vocabulary) + 2))
        self.levels: list[tuple[int, Bits]] = []
        for bit in range(int(len(self.vocabulary)).bit_length() - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones)))
            before = np.concatenate([before[~ones], before[ones]])
        self.n = n
        self.begin = self._through(np.arange(len(self.vocabulary) + 1), np.zeros(len(self.vocabulary) + 1, np.int64))

    def _through(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits in self.levels:
            ones = bits.rank(at)
            at = np.where(word >> bit & 1, self.n - bits.ones + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that start with ``word`` followed by what the suffixes from
        low to high start with."""
        base = self.smaller[word] - self.begin[word]
        return self._through(word, low) + base, self._through(word, high) + base

    def first_documents(self, tokens: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Matching statistics of streamed passages, up to ``depth``: for each
        word, the smallest document that has the ``depth`` words from there
        on, or the largest integer if none has or the passage ends before."""
        result = np.full(len(tokens), np.iinfo(np.int64).max)
        number = np.minimum(np.searchsorted(self.vocabulary, tokens), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == tokens
        # Each passage is read from right to left. ``end`` is the last word of
        # its current match, ``low`` to high the suffixes that start with it.
        start = np.cumsum(size) - size
        at = end = start + size - 1
        low, high = np.zeros(len(size), np.int64), np.full(len(size), self.n)
        while True:
            on = np.flatnonzero(end - start >= self.depth - 1)
            if len(on) < len(start):
                start, at, end, low, high = (x[on] for x in (start, at, end, low, high))
            if not len(start):
                return result
            c, d = self.extend(number[at] + 1, low, high)
            found = known[at] & (c < d)
            full = found & (end - at == self.depth - 1)
            result[at[full]] = self.first_doc[c[full]]
            # A full match lets go of its last word. After a failure, only
            # matches that end earlier are left: before an unknown word, or
            # one word before the end of this one.
            again = np.where(known[at], end - 1, at - 1)
            c, d = np.where(full, self.start[np.minimum(c, self.n - 1)], c), np.where(full, self.end[np.minimum(c, self.n - 1)], d)
            end = np.where(found, end - full, again)
            at = np.where(found, at - 1, again)
            low, high = np.where(found, c, 0), np.where(found, d, self.n)
            # A match that reaches the passage's first word without being full is over.
            end = np.where(at < start, start - 1, end)
            at = np.maximum(at, start)
