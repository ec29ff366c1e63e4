"""Remove word sequences that an earlier document has already.

Each task indexes the passages dealt to it (see ``passages``) in a compressed
full-text index and streams them through it: matching statistics tell, for
every window of 13 words, the first document that has it. Words covered by a
window with an earlier document are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.fm_index import WordIndex
from lendwise.llm.passages import TOKEN_BYTES, chunks, dealt_passages, unpack_tokens
from lendwise.llm.text import Words, slices, words

WINDOW = 13
# Words hashed for a minimiser: the fewer, the longer passages stay together.
GRAM = 5
# Windows of a passage at most, and bytes of tokens indexed at once.
LONGEST, INDEXED = 64, 4 << 20


def _runs(w: Words, at: np.ndarray, least: np.ndarray, run: int) -> tuple:
    """Passages of consecutive windows with one minimiser, whatever its ``run``."""
    if not len(at):
        return least, at, at, at
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1]) | (w.doc[at[1:]] != w.doc[at[:-1]])
    since = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    first = np.flatnonzero(new | (since % LONGEST == 0))
    last = np.append(first[1:], len(at)) - 1
    return least[first], at[first], at[last] + WINDOW, np.zeros(len(first), np.int64)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held, number, doc, begin in chunks(batches, INDEXED):
        raw = [tokens for tokens, _ in held.number]
        size = np.array([len(x) for x in raw]) // TOKEN_BYTES
        tokens = unpack_tokens(b"".join(raw))
        first = WordIndex(tokens, size, np.array(held.low), WINDOW).first_documents(tokens, size)
        start = np.cumsum(size) - size
        windows = size[number] - WINDOW + 1
        row = np.repeat(np.arange(len(number)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        again = first[start[number][row] + offset] < doc[row]
        row, offset = row[again], offset[again]
        if not len(row):
            continue
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
        one = np.flatnonzero(new)
        last = np.append(one[1:], len(row)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[row[one]]), pa.array(begin[row[one]] + offset[one]), pa.array(begin[row[one]] + offset[last] + WINDOW)],
            ["doc_id", "begin", "end"],
        )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        w = words(part.column("text"))
        begins, ends = part.column("begins"), part.column("ends")
        count = begins.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        offset = np.repeat(w.first[:-1], count)
        change = np.zeros(len(w.hash) + 1, np.int64)
        np.add.at(change, begins.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + offset, 1)
        np.add.at(change, ends.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + offset, -1)
        kept = np.cumsum(change[:-1]) == 0
        raw = w.data.tobytes()
        texts = []
        for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist(), strict=True):
            some = np.flatnonzero(kept[a:b]) + a
            texts.append(b" ".join([raw[x:y] for x, y in zip(w.begin[some].tolist(), w.end[some].tolist(), strict=True)]))
        total = np.concatenate([[0], np.cumsum(~kept)])
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(np.diff(w.first)),
                pa.array(total[w.first[1:]] - total[w.first[:-1]]),
                pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word covered by 13 consecutive words that also start in a
    document with a smaller doc_id.

    ``docs`` has doc_id (unique; rows with a null id are left out) and text (null: no
    words); other columns are ignored. Windows are judged on the input, so the
    result does not depend on any order of removal. Returns doc_id, n_words,
    n_removed, kept_sha256 and kept, the remaining words joined by one space."""
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeats = dealt_passages(docs, WINDOW, GRAM, WINDOW, _runs).mapInArrow(_searched, "doc_id long, begin long, end long")
    removed = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("_r")).selectExpr("doc_id", "_r.begin AS begins", "_r.end AS ends")
    return docs.join(removed, "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    )
