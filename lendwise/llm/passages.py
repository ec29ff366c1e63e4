"""Bring passages that several documents may share to the same place.

Every window of k words is known by its minimiser, the smallest hash among its
runs of m words. Equal windows have equal minimisers, so only windows whose
minimiser occurs in two documents can be shared, and dealing them out by
minimiser puts equal ones into the same task. Neighbouring windows mostly have
the same minimiser and travel together.

A phrase that very many texts have is the minimiser of very many windows. Those
are dealt by the minimiser among longer runs of words instead, so that the words
around the phrase decide where each goes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.text import Words, runs_of_words, slices, words

# Bytes of a word's hash that travel with a passage.
TOKEN_BYTES = 5
# A minimiser with more passages than this is split by longer runs of words.
FREQUENT = 50_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def minimisers(w: Words, k: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of k words within one text, and the smallest
    hash of m words inside each."""
    n = len(w.hash)
    if n < k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, width, want = runs_of_words(w, m), 1, k - m + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least, np.concatenate([least[step:], np.full(step, _NONE)]))
        width += step
    inside = np.flatnonzero(np.arange(n) + k <= w.first[w.doc + 1])
    # 48 bits tell minimisers apart and travel in less space than 64.
    return inside, least[inside] >> np.uint64(16)


def shared_minimisers(docs: DataFrame, k: int, m: int) -> DataFrame:
    """doc_id, wanted (the document's minimisers that another one has too) and
    frequent (those of them that have very many passages)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            w = words(part.column("text"))
            at, least = minimisers(w, k, m)
            doc = w.doc[at]
            new = np.ones(len(at), bool)
            new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
            if new.any():
                ids = part.column("doc_id").take(pa.array(doc[new]))
                yield pa.RecordBatch.from_arrays([pa.array(least[new].view(np.int64)), ids], ["minimiser", "doc_id"])

    found = docs.mapInArrow(find, "minimiser long, doc_id long")
    shared = (
        found.groupBy("minimiser")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.count("*") > FREQUENT).alias("often"))
        .where("low < high")
        .select("minimiser", "often")
    )
    return (
        found.join(shared, "minimiser")
        .groupBy("doc_id")
        .agg(F.collect_set("minimiser").alias("wanted"), F.collect_set(F.when(F.col("often"), F.col("minimiser"))).alias("frequent"))
    )


def pack_tokens(hashes: np.ndarray) -> np.ndarray:
    """The top TOKEN_BYTES bytes of each hash, side by side."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 8 - TOKEN_BYTES :].copy()


def unpack_tokens(data: bytes) -> np.ndarray:
    few = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    full = np.zeros((len(few), 8), np.uint8)
    full[:, :TOKEN_BYTES] = few
    return full.reshape(-1).view(np.uint64)


def _hashes(part: pa.RecordBatch, column: str) -> np.ndarray:
    return part.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def dealt_passages(docs: DataFrame, k: int, m: int, longer: int, cut: Callable[[Words, np.ndarray, np.ndarray, int], tuple]) -> DataFrame:
    """Passages of all documents whose minimiser several documents share, in
    tasks and order of minimiser, then doc_id.

    Minimisers are runs of ``m`` words, or of ``longer`` words where the former
    is frequent. ``cut(words, starts, minimisers, run)`` gets the wanted windows
    of a slice and returns minimiser, begin, end (words, end exclusive) and mark
    of each passage. Result: minimiser, doc_id, begin (in the document), mark,
    tokens and again: other places where the document has the same passage."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            w = words(part.column("text"))
            at, least = minimisers(w, k, m)
            often = np.isin(least, _hashes(part, "frequent"))
            keep = np.isin(least, _hashes(part, "wanted")) & ~often
            found = [cut(w, at[keep], least[keep], m)]
            if often.any():
                found.append(cut(w, at[often], minimisers(w, k, longer)[1][often], longer))
            key, begin, end, mark = (np.concatenate(x) for x in zip(*found, strict=True))
            if not len(key):
                continue
            doc, tokens = w.doc[begin], pack_tokens(w.hash).tobytes()
            place = begin - w.first[doc]
            row: dict[tuple, int] = {}
            again: dict[int, list[int]] = {}
            for i, (d, x, y, a, b) in enumerate(
                zip(doc.tolist(), key.tolist(), mark.tolist(), (begin * TOKEN_BYTES).tolist(), (end * TOKEN_BYTES).tolist(), strict=True)
            ):
                first = row.setdefault((d, x, y, tokens[a:b]), i)
                if first != i:
                    again.setdefault(first, []).append(i)
            one = np.fromiter(row.values(), np.int64, len(row))
            others = [place[again[i]].tobytes() if i in again else None for i in one.tolist()] if again else [None] * len(one)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key[one].view(np.int64)),
                    part.column("doc_id").take(pa.array(doc[one])),
                    pa.array(place[one]),
                    pa.array(mark[one]),
                    pa.array([x[3] for x in row], pa.binary()),
                    pa.array(others, pa.binary()),
                ],
                ["minimiser", "doc_id", "begin", "mark", "tokens", "again"],
            )

    return (
        docs.join(shared_minimisers(docs, k, m), "doc_id")
        .select("doc_id", "text", "wanted", "frequent")
        .mapInArrow(passages, "minimiser long, doc_id long, begin long, mark long, tokens binary, again binary")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser", "doc_id", "begin")
    )


class Passages:
    """Passages with the same words, once: their tokens and, for each, the
    smallest and largest doc_id that has it."""

    def __init__(self) -> None:
        self.number: dict[tuple[bytes, int], int] = {}
        self.low: list[int] = []
        self.high: list[int] = []
        self.size = 0

    def add(self, tokens: bytes, mark: int, doc_id: int) -> int:
        number = self.number.setdefault((tokens, mark), len(self.low))
        if number == len(self.low):
            self.low.append(doc_id)
            self.high.append(doc_id)
            self.size += len(tokens)
        else:
            self.low[number], self.high[number] = min(self.low[number], doc_id), max(self.high[number], doc_id)
        return number


def chunks(batches: Iterator[pa.RecordBatch], most: int, later: bool = False) -> Iterator[tuple[Passages, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a task's passages into chunks of about ``most`` bytes: the distinct
    passages, and number, doc_id and begin of each row. Equal windows meet in
    one chunk: it ends where the minimiser changes, and if one minimiser fills
    more than a chunk, its distinct passages stay for the next. With ``later``,
    so do the rows of passages that only one document has so far: each row
    comes out once, when it has met the documents after it as well."""
    held, rows, last, first_of_last = Passages(), [], None, 0
    read = 0

    def out() -> tuple:
        number, doc, begin = (np.array(x, np.int64) for x in (zip(*rows, strict=True) if rows else ([], [], [])))
        return held, number, doc, begin

    for batch in batches:
        for key, doc_id, begin, mark, tokens, again in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
            if key != last:
                if read > most:
                    yield out()
                    held, rows, read = Passages(), [], 0
                last, first_of_last = key, len(held.low)
            # Passages that wait are compared again only once half as many are
            # new, so that the work does not grow with their square.
            elif read > 2 * most and held.size <= 3 * read:
                waiting = []
                if later:
                    single = [number >= first_of_last and held.low[number] == held.high[number] for number, _, _ in rows]
                    waiting = [row for row, waits in zip(rows, single, strict=True) if waits]
                    rows = [row for row, waits in zip(rows, single, strict=True) if not waits]
                if rows:
                    yield out()
                kept, moved = Passages(), {}
                for (words_, mark_), number in held.number.items():
                    if number >= first_of_last:
                        moved[number] = kept.add(words_, mark_, held.low[number])
                        kept.add(words_, mark_, held.high[number])
                held, read, first_of_last = kept, 0, 0
                rows = [(moved[number], doc, at) for number, doc, at in waiting]
            number = held.add(tokens, mark, doc_id)
            rows.append((number, doc_id, begin))
            read += len(tokens)
            if again:
                rows.extend((number, doc_id, place) for place in np.frombuffer(again, np.int64).tolist())
                read += len(again)
    if rows:
        yield out()
