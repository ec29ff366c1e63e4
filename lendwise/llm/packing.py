"""Pack tokenized documents into as few fixed-length sequences as possible.

Only how many pieces have each length matters to the packing, so the plan is
made from that histogram: at most one row for each length. Dominance reduction
fixes sets that no better packing can avoid (a piece that nothing fits beside; a piece and
one that fills its sequence; a piece and the longest that fits when two never
do). Best fit, longest first, packs the rest. Pieces then find their place by
their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.tables import stored
from lendwise.llm.text import slices
from lendwise.llm.tokens import Tokens

CAPACITY = 2048


def _cut(path: str, capacity: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(path)
        for part in slices(batches, "text"):
            ids, at = tokens.encode(part.column("text"))
            n = np.diff(at)
            count = -(-n // capacity)
            row = np.repeat(np.arange(part.num_rows), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            head = n - (count - 1) * capacity
            start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[row], capacity)
            begin = at[row] + start
            little = ids.astype("<u4", copy=False)
            crc = [zlib.crc32(little[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            columns = {
                "doc_id": part.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
            if with_ids:
                ends = np.append(begin, begin[-1] + length[-1]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of each document: its token ids followed by id 0. A document of
    more than ``capacity`` ids is cut into pieces of that length, the first of
    which may be shorter. Null texts are empty (one id). Returns doc_id, piece
    (from 0), start, length, ids_crc32 and, if asked for, the ids."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.mapInArrow(_cut(tokenizer_path, capacity, with_ids), schema)


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths that share a sequence, number of such sequences)."""
    left = {length: n for length, n in histogram.items() if n}
    sizes = sorted(left)
    plan: list[tuple[tuple[int, ...], int]] = []

    def fix(n: int, *lengths: int) -> None:
        plan.append((lengths, n))
        for length in lengths:
            left[length] -= n
            if not left[length]:
                sizes.remove(length)

    changed = True
    while changed:
        changed = False
        for longest in sizes[::-1]:
            while left[longest]:
                room = capacity - longest
                others = [s for s in sizes[:3] if s != longest or left[s] > 1]
                if not others or others[0] > room:
                    fix(left[longest], longest)
                else:
                    smallest = min(2 * others[0] if left[others[0]] > 1 + (others[0] == longest) else 2 * capacity, sum(others[:2]) if len(others) > 1 else 2 * capacity)
                    partner = room if left.get(room) else sizes[bisect_right(sizes, room) - 1] if smallest > room else None
                    if partner is None or partner == longest and left[longest] < 2:
                        break
                    fix(left[longest] // 2 if partner == longest else min(left[longest], left[partner]), longest, partner)
                changed = True

    # Best fit: open sequences by the room they have left.
    rooms: list[int] = []
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def leave(lengths: tuple[int, ...], n: int) -> None:
        if n:
            room = capacity - sum(lengths)
            if room not in open_bins:
                insort(rooms, room)
            open_bins.setdefault(room, []).append((lengths, n))

    for length in sizes[::-1]:
        n = left[length]
        while n:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                lengths, bins = (), n
            else:
                lengths, bins = open_bins[rooms[i]].pop()
                if not open_bins[rooms[i]]:
                    del open_bins[rooms.pop(i)]
            each = (capacity - sum(lengths)) // length
            full = min(bins, n // each)
            leave((*lengths, *[length] * each), full)
            n -= full * each
            if full < bins:
                if 0 < n < each:
                    leave((*lengths, *[length] * n), 1)
                    n, full = 0, full + 1
                if lengths:
                    leave(lengths, bins - full)
    return plan + [x for bins in open_bins.values() for x in bins]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int]]:
    """(length, rank of the first piece, its sequence, offset there), sorted."""
    places, used, sequence = [], {}, 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            places.append((length, rank, sequence, offset))
            used[length] = rank + n
            offset += length
        sequence += n
    return sorted(places)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place: adds sequence_id and offset (gapless from 0).

    ``pieces`` has doc_id, piece and length (1 to ``capacity``), and is read
    more than once: pass a stored table. Sequences hold at most ``capacity``
    ids. An empty table gives an empty result."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = np.array(_places(packing_plan(counts, capacity)), np.int64).reshape(-1, 4)

    # Rank among pieces of the same length: rank in a shard, after earlier shards.
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_shard", F.expr(f"pmod(xxhash64(doc_id), {shards})"))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        pieces.groupBy("length", "_shard")
        .count()
        .select("length", "_shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    own = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("_own", F.row_number().over(own) - 1)
        .join(earlier, ["length", "_shard"])
        .withColumn("_rank", F.col("_before") + F.col("_own"))
        .drop("_shard", "_own", "_before")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "_rank"))
            at = np.searchsorted(first, length.astype(np.int64) << 48 | rank, "right") - 1
            found = [pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])]
            keep = [i for i, name in enumerate(batch.schema.names) if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in keep), *found],
                [*(batch.schema.names[i] for i in keep), "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack documents (doc_id and text; other columns are
    ignored). Returns doc_id, piece, start, length, ids_crc32, the ids if asked
    for, sequence_id, offset: one row per piece, every document included."""
    return pack(stored(token_pieces(docs, tokenizer_path, capacity, with_ids), "pieces"), capacity)
