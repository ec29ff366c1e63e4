"""Find long passages that documents share, with sparse suffix arrays.

Of each text only the suffixes that start at a minimiser are kept: every
passage of 50 words has one, and equal passages have the same. Each travels
with the words around it to the task of its minimiser, where suffixes are
sorted by the words to the right, and again by those to the left. Suffixes that
share some number of words on a side are a range of that order, so a passage of
50 words is known by a range on each side. All documents that have it are in
both: it is shared if their smallest and largest doc_id differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.passages import TOKEN_BYTES, chunks, dealt_passages, unpack_tokens
from lendwise.llm.text import Words, runs_of_words

PASSAGE = 50
# Words hashed for a minimiser, and for one in place of a frequent one.
GRAM, LONGER = 8, 40
REACH = PASSAGE - GRAM
# Bytes of tokens sorted at once.
SORTED = 8 << 20


def _suffixes(w: Words, at: np.ndarray, least: np.ndarray, run: int) -> tuple:
    """Positions of the windows' minimisers of ``run`` words, with their surroundings."""
    n, reach = len(w.hash), PASSAGE - run
    most, width = np.zeros(n, np.uint64), 1
    most[at] = least
    # Largest minimiser among the windows that contain a position.
    while width < reach + 1:
        step = min(width, reach + 1 - width)
        most = np.maximum(most, np.concatenate([np.zeros(min(step, n), np.uint64), most[: n - step]])[:n])
        width += step
    spot = np.flatnonzero((most == runs_of_words(w, run) >> np.uint64(16)) & (most > 0)) if n else np.zeros(0, np.int64)
    begin = np.maximum(w.first[w.doc[spot]], spot - reach)
    end = np.minimum(w.first[w.doc[spot] + 1], spot + PASSAGE)
    return most[spot], begin, end, spot - begin


def _sorted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by their words, and the leading words that each has in
    common with the one before it (0 is no word)."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1] * 4}").ravel(), kind="stable")
    a, b = rows[order[:-1]], rows[order[1:]]
    same = (a == b) & (a > 0)
    return order, np.append(0, np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1)))


def _ranges(order: np.ndarray, common: np.ndarray, words: int) -> np.ndarray:
    """For each row, the range of rows with the same leading words."""
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(common < words)
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held, number, doc, begin in chunks(batches, SORTED, later=True):
        raw, mark = [x for x, _ in held.number], np.array([m for _, m in held.number])
        size = np.array([len(x) for x in raw]) // TOKEN_BYTES
        tokens = unpack_tokens(b"".join(raw))
        token = (np.unique(tokens, return_inverse=True)[1] + 1).astype(">u4")
        start = np.cumsum(size) - size

        def row(places: range) -> np.ndarray:
            """The words at these places from the mark."""
            found = np.zeros((len(places), len(size)), ">u4")
            for words, place in zip(found, places, strict=True):
                inside = np.flatnonzero((mark + place >= 0) & (mark + place < size))
                words[inside] = token[(start + mark)[inside] + place]
            return found.T

        right, left = _sorted(row(range(PASSAGE))), _sorted(row(range(-1, -REACH - 1, -1)))
        low, high = np.array(held.low), np.array(held.high)
        first, last, earliest = mark.copy(), mark.copy(), low.copy()
        for before in range(REACH + 1):
            after = PASSAGE - before
            some = np.flatnonzero((mark >= before) & (size - mark >= after))
            if not len(some):
                continue
            window = (_ranges(*right, after) * (len(mark) + 1) + _ranges(*left, before))[some]
            order = np.argsort(window, kind="stable")
            some, window = some[order], window[order]
            one = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
            count = np.diff(np.append(one, len(some)))
            least = np.minimum.reduceat(low[some], one)
            shared = np.repeat(least < np.maximum.reduceat(high[some], one), count)
            which = some[shared]
            first[which] = np.minimum(first[which], mark[which] - before)
            last[which] = np.maximum(last[which], mark[which] + after)
            earliest[which] = np.minimum(earliest[which], np.repeat(least, count)[shared])
        found = (last > first)[number]
        which = number[found]
        if len(which):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[found]), pa.array(begin[found] + first[which]), pa.array(begin[found] + last[which]), pa.array(earliest[which])],
                ["doc_id", "begin", "end", "earliest"],
            )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 or more words that another document has too.

    ``docs`` has doc_id (unique; rows with a null id are left out) and text;
    other columns are ignored. Returns doc_id, begin and end (words, from 0,
    end exclusive), n_words, earliest_doc_id (the smallest doc_id that has 50
    words or more of the passage, which may be the document itself) and repeated:
    whether that is another, earlier document. Matches that touch are one
    passage. Null and short texts have none."""
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = dealt_passages(docs, PASSAGE, GRAM, LONGER, _suffixes).mapInArrow(_compared, "doc_id long, begin long, end long, earliest long")
    own = Window.partitionBy("doc_id").orderBy("begin", "end")
    return (
        found.withColumn("reach", F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("passage", F.count_if(F.expr("reach IS NULL OR begin > reach")).over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("earliest").alias("earliest_doc_id"))
        .selectExpr("doc_id", "begin", "end", "end - begin AS n_words", "earliest_doc_id", "earliest_doc_id < doc_id AS repeated")
    )
