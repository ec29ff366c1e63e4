"""Hard negatives: vectors of other labels that score just below a positive.

Vectors lie in a packed R-tree. Its first level is a sort over all tasks by one
coordinate; each task sorts its run of vectors into tiles by further
coordinates and keeps the smallest and largest value of every coordinate in a
tile. From such a box and an anchor follows an interval that holds the inner
products of all vectors inside. A search visits boxes best first and leaves out
those whose interval misses the wanted scores or ends below the worst result
that it already has.

Anchors are searched in blocks against every run of vectors, and each search
returns its few best rows, so what is shuffled afterwards follows the anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.tables import stored

# Most vectors of a run and most anchors of a block, which meet in one task, and
# vectors of a tile. Runs are shorter while that keeps more tasks busy.
RUN, BLOCK, TILE = 1 << 17, 1 << 17, 256
SHORTEST_RUN = 1 << 12
# Coordinates that a run is sorted by.
AXES = 3
# Tiles whose vectors are scored at once after the first.
VISITED = 32


class Tree:
    """A packed tree over the vectors of one run; rows keep their order within
    tiles. Scores are exact: the type of numbers follows the longest vector."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = self._packed(vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.first = np.arange(0, len(ids), TILE)
        self.low = np.minimum.reduceat(self.vectors, self.first).astype(np.float64)
        self.high = np.maximum.reduceat(self.vectors, self.first).astype(np.float64)

    @staticmethod
    def _packed(vectors: np.ndarray) -> np.ndarray:
        """Sort into slabs by one coordinate, those by the next, and so on.
        Coordinates that spread most come first."""
        axes = np.argsort(-vectors.astype(np.float64).std(axis=0), kind="stable")[:AXES]
        groups = [np.arange(len(vectors))]
        for left, axis in zip(range(len(axes), 0, -1), axes, strict=True):
            deeper = []
            for rows in groups:
                tiles = -(-len(rows) // TILE)
                slab = -(-tiles // max(1, round(tiles ** (1 / left)))) * TILE
                rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
                deeper += [rows[at : at + slab] for at in range(0, len(rows), slab)]
            groups = deeper
        return np.concatenate(groups)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest possible score of each tile."""
        up, down = np.maximum(anchor, 0).astype(np.float64), np.minimum(anchor, 0).astype(np.float64)
        slack = 1e-12 * (np.maximum(-self.low, self.high) @ (up - down)) + 1e-9
        return self.low @ up + self.high @ down - slack, self.high @ up + self.low @ down + slack

    def best(self, anchor: np.ndarray, wanted: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (least to most) the k best rows among the
        ``wanted`` ones, as (ids, scores): highest score first, then smallest
        id."""
        lower, upper = self.bounds(anchor)
        queue = np.argsort(-upper, kind="stable")
        queue = queue[(upper[queue] >= least.min()) & (lower[queue] <= most.max())]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        worst, at, step = least.astype(np.float64), 0, 1
        found = [(ids, scores)] * len(least)
        while at < len(queue):
            tiles = queue[at : at + step]
            tiles = tiles[upper[tiles] >= worst.min()]
            if not len(tiles):
                break
            rows = (self.first[tiles][:, None] + np.arange(TILE)).ravel()
            rows = rows[rows < len(self.ids)]
            rows = rows[wanted[rows]]
            score = (self.vectors[rows] @ anchor).astype(np.int64)
            use = (score >= worst.min()) & (score <= most.max())
            ids, scores = np.concatenate([ids, self.ids[rows[use]]]), np.concatenate([scores, score[use]])
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            begin, end = np.searchsorted(-scores, -most, "left"), np.searchsorted(-scores, -least, "right")
            found = [(ids[a : min(a + k, b)], scores[a : min(a + k, b)]) for a, b in zip(begin, end, strict=True)]
            worst = np.array([s[-1] if len(s) == k else low for (_, s), low in zip(found, least, strict=True)], np.float64)
            at, step = at + step, VISITED
        return found


def _exact(*tables: np.ndarray) -> type:
    """Fastest type in which all inner products of these vectors are exact."""
    longest = max((float(np.square(t, dtype=np.float64).sum(axis=1).max(initial=0)) for t in tables), default=0)
    return np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64


def _searched(k: int, same_label: bool):
    """Search one block of anchors (rows with windows) in one run of vectors."""

    def search(key: tuple, anchors: pa.Table, run: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if anchors.num_rows and run.num_rows:
            dims = run.column("vector").combine_chunks().value_lengths().to_numpy()
            vectors = run.column("vector").combine_chunks().flatten().to_numpy().reshape(len(dims), -1)
            queries = anchors.column("vector").combine_chunks().flatten().to_numpy().reshape(anchors.num_rows, -1)
            kind = _exact(vectors, queries)
            tree = Tree(run.column("vec_id").to_numpy(), run.column("label").to_numpy(), vectors.astype(kind))
            ids, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            windows = [anchors.column(c).to_pylist() for c in ("least", "most", "positives")]
            equal = {label: tree.labels == label for label in set(labels.tolist())}
            for i, query in enumerate(queries.astype(kind)):
                wanted = equal[int(labels[i])]
                wanted = wanted & (tree.ids != ids[i]) if same_label else ~wanted
                least, most, positives = (x[i] for x in windows)
                for positive, (found, scores) in zip(positives, tree.best(query, wanted, np.array(least), np.array(most), k), strict=True):
                    out += [(int(ids[i]), positive, a, b) for a, b in zip(found.tolist(), scores.tolist(), strict=True)]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("anchor_id", "positive_id", "found_id", "score"), columns, strict=True)})

    return search


def _search(anchors: DataFrame, runs: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows of all runs for each anchor and window: anchor_id,
    positive_id, found_id, score, rank."""
    blocks = max(1, -(-anchors.count() // BLOCK))
    numbers = runs.selectExpr("dims AS dims", "run AS run").distinct()
    dealt = anchors.withColumn("block", F.expr(f"pmod(xxhash64(vec_id), {blocks}L)")).join(numbers, "dims")
    copies = runs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    place = ["dims", "run", "block"]
    found = dealt.groupBy(*place).cogroup(copies.groupBy(*place)).applyInArrow(
        _searched(k, same_label), "anchor_id long, positive_id long, found_id long, score long"
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, vector (whole numbers: components times ``scale``,
    rounded down) and dims of the rows that can be searched, one for each id."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    # Inner products of vectors whose own ones fit a long fit too.
    whole = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    whole = whole.withColumn("v", F.expr(f"transform(v, x -> floor({scale} * x + 0.0D))"))
    whole = whole.where("forall(v, x -> abs(x) < 2147483648) AND aggregate(v, 0D, (a, x) -> a + double(x) * double(x)) < 9e18D")
    one = whole.groupBy("vec_id").agg(F.min(F.struct("label", F.col("v").cast("array<int>").alias("vector"))).alias("row"))
    return one.select("vec_id", "row.*", F.size("row.vector").alias("dims"))


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, scale: int = 256, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same
    label, the best ``negatives`` rows of other labels whose score is within
    ``window`` percent of the positive's.

    ``vectors`` has vec_id, label and embedding (array of numbers); other
    columns are ignored. ``anchors`` is an SQL condition on vec_id. Scores are
    inner products of components times ``scale``, rounded down; higher ones
    come first, equal ones by vec_id. Null labels, ids or vectors, empty
    vectors, those with null or non-finite components and those too long for
    whole-number scores take no part; vectors of different lengths do not
    meet. Of rows that repeat an id, the one with the smallest label, then the
    smallest vector takes part. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score."""
    rows = stored(quantised(vectors, scale), "vectors")
    sizes = rows.groupBy("dims").count().collect()  # one row per vector length
    count = max([1, *(row["count"] for row in sizes)])
    runs = max(-(-count // RUN), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-count // SHORTEST_RUN)))
    sorted_rows = rows.repartitionByRange(runs, "dims", F.col("vector")[0], "vec_id")
    runs_of = stored(sorted_rows.withColumn("run", F.spark_partition_id().cast("long")), "runs")

    own = rows.where(anchors)
    every = ("array(-9223372036854775807L) AS least", "array(9223372036854775807L) AS most", "array(-1L) AS positives")
    best = stored(_search(own.selectExpr("*", *every), runs_of, positives, True).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = window
    # Scores s with low * p <= 100 * s <= high * p, for a positive's score p.
    bounds = best.selectExpr(
        "anchor_id AS vec_id", "positive_id", f"bigint(ceil({low}BD * positive_score / 100)) AS low", f"bigint(floor({high}BD * positive_score / 100)) AS high"
    ).where("low <= high")
    windows = bounds.groupBy("vec_id").agg(F.collect_list(F.struct("low", "high", "positive_id")).alias("w"))
    windows = own.join(windows, "vec_id").selectExpr("vec_id", "label", "vector", "dims", "w.low AS least", "w.high AS most", "w.positive_id AS positives")
    found = _search(windows, runs_of, negatives, False).withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"})
    return found.join(best, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
