"""Words, hashes and shingles of whole batches of texts at once.

Texts arrive as Arrow columns. Their UTF-8 bytes are read in place and every
step (finding words, hashing them, hashing runs of words) is one numpy pass
over the bytes or words of a slice, with no Python object per word. A word is
a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once: temporary arrays are 8 times as large.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
# Weighs a string's length in its hash: NUL characters add nothing else.
LENGTH = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for base in (_BASE, _INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p))
        _powers, _inverse_powers = both
    return _powers[:n], _inverse_powers[:n]


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``doc`` is each word's text (its row in the slice), ``begin`` and ``end``
    its bytes in ``data``, ``hash`` 64 bits that depend on the word alone.
    ``first`` has the index of each text's first word, and one more entry.
    """

    data: np.ndarray
    doc: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each text; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``most`` bytes (a
    longer text is a slice of its own)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def words(column: pa.Array) -> Words:
    data, at = utf8(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, none.astype(np.uint64), np.zeros(len(column) + 1, np.int64))
    solid = (data > 0x20) | (data < 0x09) | ((data > 0x0D) & (data < 0x20))
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    full = np.flatnonzero(np.diff(at) > 0)
    opens[at[full]] = solid[at[full]]
    closes[at[full + 1] - 1] = solid[at[full + 1] - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, power[:-1], out=total[1:])
    np.cumsum(total[1:], out=total[1:])
    hashed = mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64) * LENGTH)
    first = np.searchsorted(begin, at)
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(data, doc, begin, end, hashed, first)


def runs_of_words(w: Words, k: int) -> np.ndarray:
    """Hash of the k words that start at each word, across text ends too."""
    n = len(w.hash)
    padded = np.concatenate([w.hash, np.zeros(k - 1, np.uint64)])
    total = padded[:n].copy()
    for j in range(1, k):
        total *= np.uint64(_BASE)
        total += padded[j : j + n]
    return mix(total)


def shingles(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of k words within one text. A text of one to
    k - 1 words has one shingle: all of its words."""
    count = np.diff(w.first)
    inside = np.arange(len(w.hash)) + k <= w.first[w.doc + 1]
    hashed, doc = runs_of_words(w, k)[inside], w.doc[inside]
    short = np.flatnonzero((count > 0) & (count < k))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for j in range(k - 1):
            has = count[short] > j
            whole[has] = mix(whole[has] * np.uint64(_BASE) + w.hash[w.first[short[has]] + j])
        doc, hashed = np.concatenate([doc, short]), np.concatenate([hashed, whole])
        order = np.argsort(doc, kind="stable")
        doc, hashed = doc[order], hashed[order]
    return doc, hashed


def sequence_hashes(w: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each text that depend on its sequence of words."""
    power, _ = powers(int(np.diff(w.first).max(initial=0)) + 1)
    place = power[np.arange(len(w.hash)) - w.first[w.doc]]
    out = []
    for salt in (1, 2):
        total = np.zeros(len(w.hash) + 1, np.uint64)
        np.cumsum(mix(w.hash + np.uint64(salt)) * place, out=total[1:])
        out.append(mix(total[w.first[1:]] - total[w.first[:-1]] + np.diff(w.first).astype(np.uint64)))
    return out[0], out[1]
