"""Near-duplicate documents by weighted min-hash signatures.

Documents are sets of shingles, runs of five words. Each gets a signature by
dart throwing (see ``darts``), cut into bands; two documents that agree on a
band are candidates. Exact Jaccard similarity of their whole texts decides.

Copies with the same words are folded into one representative first, and the
members of a band's bucket are compared with a leader, not with each other, so
work follows the number of documents however large a group of copies is. Where
that leaves a bucket in several groups, a second search finds further pairs by
the shingles in which members differ from their leader, which also shows those
similar to the leader that a first look at their sketches had passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm import darts
from lendwise.llm.tables import components, small, stored
from lendwise.llm.text import sequence_hashes, shingles, slices, words

WORDS = 5
SIMILARITY = 0.8
# 24 bands of 5 values: at a similarity of 0.8 one pair in 10,000 shares no band.
BANDS, ROWS = 24, 5
# Of the 120 values, similar documents differ in about 23 as far as sketches
# show; more than 50 happen to one such pair in a billion.
MOST_DIFFERENT = 50

_LOW = np.uint64((1 << 48) - 1)


def shingle_sets(column: pa.Array, k: int, weights: str = "unit") -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """(text, shingle, weight) of each distinct shingle of each text of a
    slice, ascending; weights are 1 (``unit``) or occurrences (``count``)."""
    owner, hashed = shingles(words(column), k)
    parts = []
    # 16 bits for the text's row, 48 for the shingle.
    for start in range(0, len(column), 1 << 16):
        here = (owner >= start) & (owner < start + (1 << 16))
        key = np.sort((owner[here] - start).astype(np.uint64) << np.uint64(48) | hashed[here] >> np.uint64(16))
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(key)))
        parts.append(((key[first] >> np.uint64(48)).astype(np.int64) + start, key[first] & _LOW, count))
    owner, element, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    return owner, element, count.astype(float) if weights == "count" else None


def _signed(weights: str):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            column = part.column("text")
            owner, element, weight = shingle_sets(column, WORDS, weights)
            values = darts.signatures(owner, element, weight, part.num_rows, BANDS * ROWS)
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            for row in range(ROWS):
                bands = darts.mix(bands + values[:, row::ROWS])
            bands += np.arange(BANDS, dtype=np.uint64)
            few = (values & np.uint64(15)).astype(np.uint8)
            few = few[:, ::2] | few[:, 1::2] << 4
            few = np.pad(few, ((0, 0), (0, -few.shape[1] % 8))).copy().view(np.int64)
            w = words(column)
            one, two = sequence_hashes(w, part.num_rows)

            def lists(x: np.ndarray) -> pa.Array:
                offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * x.shape[1])
                return pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1).view(np.int64)))

            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(w.first)),
                    pa.array(one.view(np.int64)),
                    pa.array(two.view(np.int64)),
                    lists(bands),
                    lists(few),
                ],
                ["doc_id", "n_words", "content1", "content2", "bands", "sketch"],
            )

    return sign


def signatures(docs: DataFrame, weights: str = "unit") -> DataFrame:
    """doc_id, n_words, 128 bits of content, band keys, and a sketch with four
    bits of each value of the signature."""
    return docs.select("doc_id", "text").mapInArrow(
        _signed(weights),
        "doc_id long, n_words long, content1 long, content2 long, bands array<long>, sketch array<long>",
    )


def _led(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """(leader, member, shingles of each) for each member of a slice. Rows
    come by leader, the leader's own text first."""
    leader, own = None, np.zeros(0, np.uint64)
    for part in slices(batches, "text"):
        owner, element, _ = shingle_sets(part.column("text"), WORDS)
        first = np.searchsorted(owner, np.arange(part.num_rows + 1))
        found = []
        leaders, members = part.column("leader").to_pylist(), part.column("member").to_pylist()
        for i, (of, doc) in enumerate(zip(leaders, members, strict=True)):
            mine = element[first[i] : first[i + 1]]
            if of == doc:
                leader, own = of, mine.copy()
            elif of == leader and len(own):
                found.append((of, doc, own, mine))
        if found:
            yield found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found in _led(batches):
        a, b = [], []
        for of, doc, own, mine in found:
            place = np.minimum(np.searchsorted(own, mine), len(own) - 1)
            common = int((own[place] == mine).sum())
            if common >= SIMILARITY * (len(own) + len(mine) - common):
                a.append(of)
                b.append(doc)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["leader", "member", "leader_size", "size", "differences"]
    for found in _led(batches):
        apart = [np.setxor1d(own, mine, assume_unique=True).view(np.int64) for _, _, own, mine in found]
        ends = np.cumsum([0] + [len(x) for x in apart])
        columns = [[of for of, *_ in found], [doc for _, doc, *_ in found]]
        columns += [[len(own) for _, _, own, _ in found], [len(mine) for *_, mine in found]]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(apart)))
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns), lists], names)


def _with_leaders(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of distinct pairs (leader, member), sorted by leader, so a
    task holds one leader's shingles and one slice of members at a time."""
    wanted = pairs.unionByName(pairs.select("leader", F.col("leader").alias("member")).distinct())
    return (
        docs.select(F.col("doc_id").alias("member"), "text")
        .join(small(wanted), "member")
        .repartition("leader")
        .sortWithinPartitions("leader", F.expr("member <> leader"), "member")
        .select("leader", "member", "text")
    )


def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the distinct pairs (leader, member) whose whole texts have a
    Jaccard similarity of SIMILARITY or more, as (a, b)."""
    return _with_leaders(docs, pairs).mapInArrow(_compared, "a long, b long")


def pairs_by_differences(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs of members of one leader that may be similar though not both are
    similar to the leader, and members similar to it, as (leader, member) without
    repeats.

    Shingle sets x and y are similar if at most (|x| + |y|) / 9 shingles are in
    one of them only. Write D for the shingles in which a member differs from
    the leader L, and s for |D| - |x| / 9: then x and y must share at least
    (s(x) + s(y)) / 2 of their differences, and x is similar to L exactly if
    s(x) <= |L| / 9. With differences ordered from rare to frequent, the first
    one that x and y share leaves room for the others behind it, so few members
    meet: variants of one text that differ in places of their own never do.
    """
    share = (1 - SIMILARITY) / (1 + SIMILARITY)
    apart = stored(
        _with_leaders(docs, families).mapInArrow(
            _differing, "leader long, member long, leader_size long, size long, differences array<long>"
        ),
        "differences",
    )
    each = apart.selectExpr(
        "leader",
        "member",
        "size",
        f"leader_size * {share} AS near",
        "size(differences) AS d",
        f"size(differences) - size * {share} AS s",
        "explode(differences) AS shingle",
    )
    holders = each.groupBy("leader", "shingle").agg(F.count("*").alias("holders"))
    rare_first = Window.partitionBy("leader", "member").orderBy("holders", "shingle")
    placed = each.join(holders, ["leader", "shingle"]).withColumn("place", F.row_number().over(rare_first))
    placed = placed.where("holders > 1").withColumn("left", F.expr("d - place + 1.001"))
    placed = stored(placed.drop("holders", "d", "place"), "differences")
    led = apart.where(f"size(differences) - size * {share} <= leader_size * {share}")
    # One of the two is not similar to the leader; the other's size is at most
    # size / SIMILARITY, which bounds its s from below.
    far = placed.where(f"s > near AND left >= (s - size * {share / SIMILARITY}) / 2").alias("x")
    any_ = placed.where("left >= (s + near) / 2").alias("y")
    between = (
        far.join(any_, ["leader", "shingle"])
        .where("x.member <> y.member AND least(x.left, y.left) >= (x.s + y.s) / 2")
        .where(f"least(x.size, y.size) >= {SIMILARITY} * greatest(x.size, y.size)")
        .selectExpr("least(x.member, y.member) AS leader", "greatest(x.member, y.member) AS member")
    )
    return between.unionByName(led.select("leader", "member")).distinct()


def near_duplicates(docs: DataFrame, weights: str = "unit") -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of
    0.8 or more, directly or through others.

    ``docs`` has doc_id (unique; rows with a null id are left out) and text;
    other columns are ignored. Returns doc_id, class_id (smallest doc_id of
    its group), kept (doc_id = class_id). Texts that are null or have no word
    resemble nothing and stay alone; texts of one to four words resemble only
    texts with the same words. ``weights="count"`` searches candidates by how
    often shingles occur instead of whether they do.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"))
    signed = stored(signatures(docs, weights), "signatures")
    worded = signed.where("n_words > 0")
    content = ["content1", "content2"]
    firsts = worded.groupBy(*content).agg(F.min("doc_id").alias("first"))
    copies = worded.select("doc_id", *content).join(firsts, content).select("doc_id", "first")
    copies = stored(copies, "copies")
    banded = (
        worded.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
        .where("n_words >= 5")
        .select("doc_id", F.explode("bands").alias("bucket"))
    )
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    crowded = banded.join(sizes, "bucket").join(signed.select("doc_id", "sketch"), "doc_id")
    crowded = stored(crowded, "buckets")
    # The document that meets most others leads: near copies of one text
    # resemble that text more than each other.
    met = crowded.groupBy("doc_id").agg(F.sum("size").alias("met"))
    leaders = (
        crowded.join(met, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("met", F.xxhash64("doc_id").alias("tie"), "doc_id", "sketch")).alias("l"))
    )
    # Four-bit fields that differ in any bit, counted over the sketch.
    differ = "(z | shiftrightunsigned(z, 1) | shiftrightunsigned(z, 2) | shiftrightunsigned(z, 3)) & 1229782938247303441L"
    apart = f"aggregate(zip_with(sketch, l.sketch, (x, y) -> x ^ y), 0, (n, z) -> n + int(bit_count({differ})))"
    alike = f"{apart} <= {MOST_DIFFERENT}"
    pairs = (
        crowded.join(leaders, "bucket")
        .where(f"doc_id <> l.doc_id AND {alike}")
        .select(F.col("l.doc_id").alias("leader"), F.col("doc_id").alias("member"))
        .distinct()
    )
    pairs = stored(pairs, "pairs")
    links = stored(similar_pairs(docs, pairs), "links")
    groups = components(links)

    # Buckets that still hold several groups may hide links between members.
    grouped = crowded.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").selectExpr(
        "bucket", "doc_id", "size", "coalesce(component, doc_id) AS grp"
    )
    several = grouped.where("size > 2").groupBy("bucket").agg(F.min("grp").alias("one"), F.max("grp").alias("other"))
    families = (
        grouped.join(several.where("one <> other"), "bucket")
        .join(leaders.selectExpr("bucket", "l.doc_id AS leader"), "bucket")
        .where("doc_id <> leader")
        .selectExpr("leader", "doc_id AS member")
        .distinct()
    )
    rest = pairs_by_differences(docs, stored(families, "families"))
    known = links.selectExpr("a AS leader", "b AS member")
    rest = stored(rest.join(known, ["leader", "member"], "left_anti"), "pairs")
    if not rest.isEmpty():
        found = similar_pairs(docs, rest)
        groups = components(stored(links.unionByName(found), "links"))

    classes = copies.join(groups.withColumnRenamed("node", "first"), "first", "left").selectExpr(
        "doc_id", "coalesce(component, first) AS class_id"
    )
    alone = signed.where("n_words = 0").selectExpr("doc_id", "doc_id AS class_id")
    return classes.unionByName(alone).withColumn("kept", F.expr("doc_id = class_id"))
