"""Near-duplicate embeddings by rotated binary codes.

A random rotation spreads each unit vector evenly over its dimensions; the
signs of the rotated vector are its code, and the stored correction factor (how
well the code points along the vector) makes the inner product of a code and
another vector an unbiased estimate of the cosine, with a known error bound.
Only pairs whose bound reaches the threshold are computed exactly.

Bits of further rotations deal vectors of a label into buckets, several times
over, so that close vectors share a bucket at least once. Large buckets are cut
into blocks and pairs of blocks, so no task holds more than two blocks, and a
task returns sums and spanning links, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tables import components, stored

COSINE = 0.93
# Chance that a pair just at the threshold shares no bucket.
MISSED = 1e-5
# Vectors in an average bucket of the largest label, and in a block.
BUCKET, BLOCK = 1000, 2000
# Standard deviations of the estimate's error that its bound covers.
BOUND = 5.0


def rotation(dimensions: int, number: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng([dimensions, number]).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def bucket_shape(largest: int, cosine: float = COSINE) -> tuple[int, int]:
    """(bits of a bucket, number of bucketings) for a label of that size."""
    bits = min(30, max(1, math.ceil(math.log2(max(largest, 1) / BUCKET)))) if largest > BUCKET else 0
    shared = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if shared == 1 else math.ceil(math.log(MISSED) / math.log(1 - shared))


def _encoded(bits: int, tables: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            groups: dict[int, list[tuple[int, int, np.ndarray]]] = {}
            for vec_id, label, values in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if vec_id is None or label is None or not values or None in values:
                    continue
                vector = np.asarray(values, np.float64) + 0.0
                largest = np.abs(vector).max()
                if np.isfinite(largest) and largest > 0:
                    groups.setdefault(len(vector), []).append((vec_id, label, vector))
            for dimensions, members in groups.items():
                raw = np.stack([v for _, _, v in members])
                unit = raw / np.abs(raw).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                turned = unit @ rotation(dimensions, 0)
                factor = np.abs(turned).sum(axis=1) / math.sqrt(dimensions)
                codes = np.packbits(turned > 0, axis=1)
                need = max(1, -(-bits * tables // dimensions))
                signs = np.concatenate([unit @ rotation(dimensions, k + 1) for k in range(need)], axis=1) > 0
                keys = signs[:, : bits * tables].reshape(len(unit), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
                for i, (vec_id, label, vector) in enumerate(members):
                    digest = hashlib.blake2b(vector.tobytes(), digest_size=16).digest()
                    rows.append((vec_id, label, dimensions, digest, unit[i].tobytes(), codes[i].tobytes(), factor[i], keys[i].tolist()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)

    return encode


_NAMES = ["vec_id", "label", "dimensions", "digest", "unit", "code", "factor", "keys"]
_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.list_(pa.int64())]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each index reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root)
        root = root[root]
        if (root == before).all():
            return root


def _linked(cosine: float):
    """Links within a block, or between two blocks, of one bucket."""

    def link(cell: pa.Table) -> pa.Table:
        order = np.argsort(cell.column("vec_id").to_numpy())
        column = {name: cell.column(name).to_numpy()[order] for name in ("vec_id", "copies", "factor", "block")}
        table, low, high = (cell.column(x)[0].as_py() for x in ("table", "low", "high"))
        n = cell.num_rows
        unit = np.frombuffer(b"".join(cell.column("unit").to_pylist()), np.float64).reshape(n, -1)[order]
        code = np.frombuffer(b"".join(cell.column("code").to_pylist()), np.uint8).reshape(n, -1)[order]
        keys = np.array(cell.column("keys").to_pylist(), np.int64).reshape(n, -1)[order]
        d = unit.shape[1]
        signs = np.unpackbits(code, axis=1, count=d).astype(np.float32) * 2 - 1
        turned = (unit @ rotation(d, 0)).astype(np.float32)
        factor = column["factor"].astype(np.float32)
        scale = 1 / (math.sqrt(d) * factor)
        bound = BOUND * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(d - 1, 1)) + 1e-4
        left, right = [], []
        for at in range(0, n, 256):
            estimate = signs[at : at + 256] @ turned.T * scale[at : at + 256, None]
            a, b = np.nonzero(estimate + bound[at : at + 256, None] >= cosine)
            a += at
            keep = b > a
            if low != high:
                keep &= column["block"][a] != column["block"][b]
            a, b = a[keep], b[keep]
            for some in range(0, len(a), 1 << 16):
                i, j = a[some : some + (1 << 16)], b[some : some + (1 << 16)]
                exact = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                # A pair counts in the first bucketing that it shares.
                exact &= ~(keys[i, :table] == keys[j, :table]).any(axis=1)
                left.append(i[exact])
                right.append(j[exact])
        a, b = np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])
        links = np.bincount(a, column["copies"][b], n) + np.bincount(b, column["copies"][a], n)
        some = np.flatnonzero(links)
        root = column["vec_id"][_roots(n, a, b)]
        return pa.table({"vec_id": column["vec_id"][some], "links": links[some].astype(np.int64), "root": root[some]})

    return link


def near_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is ``cosine`` or more.

    ``vectors`` has vec_id (unique), embedding (array of numbers) and label;
    other columns are ignored. Returns, for every row, vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable) and
    kept (vec_id = component_id). Null, empty or zero vectors, those with null
    or non-finite components, and null labels link with nothing; nor do
    vectors of different lengths."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    largest = rows.where("label IS NOT NULL").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = bucket_shape(largest, cosine)
    encoded = stored(
        rows.select("vec_id", "label", F.col("embedding").cast("array<double>")).mapInArrow(
            _encoded(bits, tables),
            "vec_id long, label long, dimensions int, digest binary, unit binary, code binary, factor double, keys array<long>",
        ),
        "codes",
    )
    # Equal vectors are one vector with so many copies.
    firsts = encoded.groupBy("label", "digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = stored(encoded.select("vec_id", "label", "digest").join(firsts, ["label", "digest"]).select("vec_id", "first", "copies"), "copies")
    single = encoded.join(members.where("vec_id = first").select("vec_id", "copies"), "vec_id")

    place = ["label", "dimensions", "table", "key"]
    dealt = single.select("vec_id", "copies", "label", "dimensions", "unit", "code", "factor", "keys", F.posexplode("keys").alias("table", "key"))
    keys = single.select("label", "dimensions", F.posexplode("keys").alias("table", "key"))
    blocks = keys.groupBy(*place).agg(F.count("*").alias("size")).where("size > 1").selectExpr(*place, f"int(ceil(size / {BLOCK})) AS blocks")
    cells = (
        dealt.join(blocks, place)
        .withColumn("block", F.expr("int(pmod(xxhash64(vec_id), blocks))"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    found = stored(
        cells.select(*place, "low", "high", "block", "vec_id", "copies", "unit", "code", "factor", "keys")
        .groupBy(*place, "low", "high")
        .applyInArrow(_linked(cosine), "vec_id long, links long, root long"),
        "links",
    )
    sums = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    groups = components(found.selectExpr("vec_id AS a", "root AS b")).withColumnRenamed("node", "first")
    linked = members.join(sums, "first", "left").join(groups, "first", "left")
    linked = linked.selectExpr("vec_id", "copies - 1 + coalesce(links, 0) AS n_links", "coalesce(component, first) AS component_id")
    return (
        rows.select("vec_id")
        .join(linked, "vec_id", "left")
        .selectExpr("vec_id", "coalesce(n_links, 0L) AS n_links", "coalesce(component_id, vec_id) AS component_id")
        .withColumn("kept", F.expr("vec_id = component_id"))
    )
