"""Quality classifier learned from trusted positives and unlabelled text.

A linear model over text statistics minimises the non-negative unbiased risk
of positive-unlabelled learning: unlabelled documents count as negatives, less
the share that the class prior says is positive, and that difference is never
allowed below zero. Only texts of good quality need a label. Where bad ones are
labelled too, the prior is the share of good ones among them; otherwise it comes
from the scores: at the top, unlabelled documents are good ones alone, so how
much rarer such scores are among them than among the positives tells their share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.text import slices, utf8, words

# Positive and unlabelled documents the model is fitted on, at most so many of
# each, drawn by a hash of their ids. Everything is scored.
FITTED = 10_000

# Kinds of bytes whose neighbourhoods describe a text.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".", ",;:", "!?", "|", "*#$%&@~^", "'\"()[]{}<>-_/\\+=`", "\t\x0b\x0c"]
_KIND = np.zeros(256, np.int64)
for _i, _characters in enumerate(_KINDS):
    for _c in _characters:
        _KIND[ord(_c)] = _i + 1
_KIND[0x80:0xC0] = len(_KINDS) + 1
_KIND[0xC0:] = len(_KINDS) + 2
_N = len(_KINDS) + 3
FEATURES = _N * _N + 5


def features(column: pa.Array) -> np.ndarray:
    """One row for each text: shares of pairs of neighbouring kinds of bytes,
    length, length of words, and how many words are new. Empty texts: zeros."""
    n = len(column)
    data, at = utf8(column)
    out = np.zeros((n, FEATURES), np.float32)
    if not len(data):
        return out
    size = np.diff(at)
    kind = _KIND[data]
    pair = np.repeat(np.arange(n) * (_N * _N), size)
    pair += kind * _N
    pair[:-1] += kind[1:]
    last = at[1:][size > 0] - 1
    pair[last] = pair[last] // _N * _N
    counts = np.bincount(pair, minlength=n * _N * _N).reshape(n, -1)
    out[:, : _N * _N] = np.sqrt(counts / np.maximum(size, 1)[:, None])
    w = words(column)
    number = np.diff(w.first)
    key = np.sort(w.doc.astype(np.uint64) << np.uint64(40) | w.hash >> np.uint64(24))
    new = np.concatenate([key[:1] >= 0, key[1:] != key[:-1]])
    distinct = np.bincount((key[new] >> np.uint64(40)).astype(np.int64), minlength=n)
    some = np.maximum(number, 1)
    out[:, -5] = np.log1p(size) / 10
    out[:, -4] = np.log1p(number) / 10
    out[:, -3] = np.minimum(size / some, 50) / 10
    out[:, -2] = distinct / some
    out[:, -1] = 1 - (distinct / some) ** 2
    return out


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05, decay: float = 1e-5) -> np.ndarray:
    """Weights of the linear model, the last one its constant."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    weights, bias = np.zeros(p.shape[1], np.float32), np.float32(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) for x in (p, u))
        negative = np.logaddexp(0, u @ weights + bias).mean() - prior * np.logaddexp(0, p @ weights + bias).mean()
        gp, gu = -np.float32(prior) * (1 - sp) / len(p), su / len(u)
        # Below zero the model has fitted the sample itself: step back.
        if negative >= 0:
            gp = gp - np.float32(prior) * sp / len(p)
        else:
            gp, gu = np.float32(prior) * sp / len(p), -gu
        slope = np.append(p.T @ gp + u.T @ gu + decay * weights, gp.sum() + gu.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8) * (1 - step / (steps + 1))
        weights, bias = (weights - move[:-1]).astype(np.float32), np.float32(bias - move[-1])
    weights = weights / scale
    return np.append(weights, bias - mean @ weights)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """Share of positives among the unlabelled rows.

    A model of one half of the rows scores the other. Of all score limits the
    one with the lowest upper bound (at ``doubt``) on the share decides."""
    model = fit(positive[::2], unlabelled[::2], 0.5)
    p, u = (np.sort(x[1::2] @ model[:-1]) for x in (positive, unlabelled))
    if not len(p) or not len(u):
        return 0.5
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    error = np.sqrt(np.log(4 / doubt) / 2 / len(p)) + np.sqrt(np.log(4 / doubt) / 2 / len(u))
    best = np.argmin((above_u + error) / above_p)
    return float(above_u[best] / above_p[best])


def learn(docs: DataFrame, labels: DataFrame, most: int = FITTED) -> np.ndarray:
    """Fit the model.

    ``docs`` has doc_id and text, ``labels`` doc_id and good (1, 0 or null:
    no label). Without a good label every document scores 0.5; without a bad
    one the prior is estimated from the good and the unlabelled documents."""
    counted = labels.agg(F.count("good"), F.sum("good")).first()
    labelled, good = counted[0], int(counted[1] or 0)
    if not good:
        return np.zeros(FEATURES + 1)

    def drawn(df: DataFrame, n: int) -> DataFrame:
        share = min(1.0, most / max(n, 1))
        return df.where(F.expr(f"(xxhash64(doc_id, 17) & 1048575) < {share} * 1048576"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("good"), pa.array([x.tobytes() for x in found])], ["good", "found"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    chosen = F.broadcast(drawn(labels.where("good = 1"), good).select("doc_id").distinct())
    pool = drawn(texts, docs.count()).select("text", F.lit(0).alias("good"))
    sample = texts.join(chosen, "doc_id").select("text", F.lit(1).alias("good")).unionByName(pool)
    rows = sample.select("good", "text").mapInArrow(describe, "good int, found binary").toPandas()
    if not (rows["good"] == 1).any() or not (rows["good"] == 0).any():
        return np.zeros(FEATURES + 1)
    found = {k: np.frombuffer(b"".join(rows.loc[rows["good"] == k, "found"]), np.float32).reshape(-1, FEATURES) for k in (0, 1)}
    prior = good / labelled if good < labelled else class_prior(found[1], found[0])
    return fit(found[1], found[0], min(max(prior, 0.01), 0.99))


def _chance(column: pa.Array, model: np.ndarray) -> np.ndarray:
    reach = features(column) @ model[:-1] + model[-1]
    return 1 / (1 + np.exp(-np.clip(reach.astype(np.float64), -500, 500)))


def good_documents(docs: DataFrame, model: np.ndarray, least: float) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``least``."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(_chance(part.column("text"), model) >= least))

    return docs.mapInArrow(filtered, docs.schema)


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """doc_id and score: the chance, 0 to 1, that the text is good. Null texts
    score as empty ones."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_chance(part.column("text"), model))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")
