"""Token ids of whole texts, and texts back from ids, with a merging tokenizer.

Texts are cut at white space, and each distinct unit is encoded once and
remembered. A unit without white space can be as long as a text (a sequence of
bases, a page of Chinese). The tokenizer splits it into words first; a word
longer than ``LEAF`` characters is cut into leaves that many tasks encode in
parallel. Neighbours are then joined pair by pair, as in a tree: a window
around the join is encoded again, and grows until its first and last token are
those that both sides had there. Two neighbouring tokens that the tokenizer
itself put side by side stay valid in any text, so the joined ids are exactly
those of the undivided word.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tables import stored
from lendwise.llm.text import slices, words

# Characters of a leaf. Only words longer than one leaf are cut.
LEAF = 1 << 14
# Units remembered by a worker, and ids they may hold together.
REMEMBERED, HELD_IDS = 1 << 20, 1 << 24
# Texts decoded at once.
ROWS = 500
# White space that no tokenizer joins words across.
SPACE = r"[\x20\x09-\x0D]+"


class Units:
    """Encodes batches of texts unit by unit and remembers units."""

    def __init__(self, path: str):
        self.tokenizer = _load(_tokenizer, path)
        self.forget()

    def forget(self) -> None:
        self.key = np.zeros(REMEMBERED, np.uint64)
        self.start = np.zeros(REMEMBERED, np.int64)
        self.length = np.zeros(REMEMBERED, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if len(self.ids) > HELD_IDS:
            self.forget()
        w = words(texts)
        slot = (w.hash & np.uint64(REMEMBERED - 1)).astype(np.int64)
        start, length = self.start[slot], self.length[slot]
        new = np.flatnonzero(self.key[slot] != w.hash)
        if len(new):
            _, one, which = np.unique(w.hash[new], return_index=True, return_inverse=True)
            one = new[one]
            raw = w.data.tobytes()
            units = [raw[a:b].decode() for a, b in zip(w.begin[one].tolist(), w.end[one].tolist(), strict=True)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            at = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(size.sum()))])
            start[new], length[new] = at[which], size[which]
            # One assignment per slot, so that key, start and length agree.
            kept = np.unique(slot[one], return_index=True)[1]
            self.key[slot[one[kept]]] = w.hash[one[kept]]
            self.start[slot[one[kept]]], self.length[slot[one[kept]]] = at[kept], size[kept]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(start - total[:-1], length) + np.arange(total[-1])]
        return pa.ListArray.from_arrays(pa.array(total[w.first], pa.int32()), pa.array(ids, pa.int32()))


class Merges:
    """The tokenizer's merges alone, for words already split and normalised."""

    def __init__(self, path: str):
        from tokenizers import models

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.whole = _load(_tokenizer, path)
        self.added = {x["content"]: x["id"] for x in described.get("added_tokens") or []}
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        kind = {"vocab": model["vocab"], "merges": merges, "cache_capacity": 0}
        # Inside a word no character ends it; at its end the last one does.
        self.inside = models.BPE(**kind)
        self.ending = models.BPE(**kind, end_of_word_suffix=self.suffix) if self.suffix else self.inside

    def encode(self, text: str, ends: bool) -> list[int]:
        return [token.id for token in (self.ending if ends else self.inside).tokenize(text)] if text else []

    def text(self, ids: list[int], ends: bool) -> str:
        text = "".join(map(self.inside.id_to_token, ids))
        return text.removesuffix(self.suffix) if ends and self.suffix else text

    def join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        """Ids of a text from those of its two parts; ``ends`` tells whether
        the second part ends a word."""
        size = 4
        while True:
            a, b = left[-size:], right[:size]
            last = ends and size >= len(right)
            again = self.encode(self.text(a, False) + self.text(b, last), last)
            agree_left = size >= len(left) or again[0] == a[0]
            agree_right = size >= len(right) or again[-1] == b[-1]
            if agree_left and agree_right:
                return left[:-size] + again + right[size:]
            size *= 2

    def split(self, text: str) -> Iterator[str | int]:
        """The text's words as the tokenizer splits it, and ids of the added
        tokens that it spells out."""
        longest_first = sorted(self.added, key=len, reverse=True)
        parts = re.split("(" + "|".join(map(re.escape, longest_first)) + ")", text) if self.added else [text]
        for part in parts:
            if part in self.added:
                yield self.added[part]
            elif part:
                part = self.whole.normalizer.normalize_str(part) if self.whole.normalizer else part
                yield from (word for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(part))


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


_loaded: dict[tuple[Callable, str], object] = {}


def _load(kind: Callable, path: str):
    """One per worker: later tasks profit from units that it remembers."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def _encoded(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _load(Units, path)
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), units.encode(part.column("text"))], ["doc_id", "ids"])

    return encode


_LEAVES = "doc long, part long, leaf long, leaves long, text string, ids array<int>"
_LEAF_TYPES = pa.schema(
    [("doc", pa.int64()), ("part", pa.int64()), ("leaf", pa.int64()), ("leaves", pa.int64()), ("text", pa.string()), ("ids", pa.list_(pa.int32()))]
)


def _cut(path: str, leaf: int):
    """Cut texts into words; runs of short words are encoded at once, long
    words leave as leaves without ids."""

    def rows(merges: Merges, doc: int, text: str) -> Iterator[tuple]:
        part, ids = 0, []
        for word in merges.split(text):
            if isinstance(word, int):
                ids.append(word)
            elif len(word) <= leaf:
                ids += merges.encode(word, True)
            else:
                yield doc, part, 0, 1, None, ids
                count = -(-len(word) // leaf)
                for i in range(count):
                    yield doc, part + 1, i, count, word[i * leaf : (i + 1) * leaf], None
                part, ids = part + 2, []
        yield doc, part, 0, 1, None, ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _load(Merges, path)
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = list(rows(merges, doc, text))
                for at in range(0, len(found), 64):
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found[at : at + 64], strict=True), _LEAF_TYPES.types, strict=True)], schema=_LEAF_TYPES)

    return cut


def _leaf_ids(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _load(Merges, path)
        for batch in batches:
            rows = batch.to_pydict()
            rows["ids"] = [
                merges.encode(text, leaf == leaves - 1) for text, leaf, leaves in zip(rows["text"], rows["leaf"], rows["leaves"], strict=True)
            ]
            rows["text"] = [None] * len(rows["ids"])
            yield pa.RecordBatch.from_pydict(rows, schema=_LEAF_TYPES)

    return encode


def _joined(path: str):
    def join(pair: pa.Table) -> pa.Table:
        both = sorted(pair.to_pylist(), key=lambda row: row["leaf"])
        one = both[0]
        if len(both) == 2:
            ends = both[1]["leaf"] == one["leaves"] - 1
            one["ids"] = _load(Merges, path).join(one["ids"], both[1]["ids"], ends)
        return pa.Table.from_pylist([one | {"leaf": one["leaf"] // 2, "leaves": -(-one["leaves"] // 2)}], schema=_LEAF_TYPES)

    return join


def encoded(docs: DataFrame, tokenizer: str, leaf: int = LEAF) -> DataFrame:
    """Token ids of every text: doc_id, ids (array of int).

    ``docs`` has doc_id and text; other columns are ignored. Null and empty
    texts have no ids. Each row is encoded on its own, so repeated rows and
    ids come back as often as they are given. ``tokenizer`` is the path of a
    tokenizer file with merges, on every executor; ids are those it gives
    without special tokens, truncation or padding, and added tokens spelled
    out in a text have their own ids."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    unsplit = (F.length("text") > leaf) & F.exists(F.split("text", SPACE), lambda unit: F.length(unit) > leaf)
    short = docs.where(~unsplit)
    ids = short.mapInArrow(_encoded(tokenizer), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")
    long = docs.where(unsplit)
    if long.isEmpty():
        return ids
    long = stored(long.withColumn("doc", F.monotonically_increasing_id()), "unsplit-texts")
    parts = stored(long.select("doc", "text").mapInArrow(_cut(tokenizer, leaf), _LEAVES), "leaves")
    leaves = parts.where("ids IS NULL")
    most = leaves.agg(F.max("leaves")).first()[0] or 1
    level = leaves.repartition("doc", "part", "leaf").mapInArrow(_leaf_ids(tokenizer), _LEAVES)
    while most > 1:
        level = level.groupBy("doc", "part", F.expr("leaf DIV 2")).applyInArrow(_joined(tokenizer), _LEAVES)
        most = -(-most // 2)
    every = parts.where("ids IS NOT NULL").unionByName(level).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    return ids.unionByName(long.join(every, "doc").select("doc_id", F.flatten("parts.ids").alias("ids")))


def decoded(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, to a table with ids.

    The tokenizer file decides how tokens are put together; one that names no
    decoder has its tokens joined by single spaces, word ends marked."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _load(_tokenizer, tokenizer)
        vocabulary = None
        if whole.decoder is None:
            vocabulary = pa.array([whole.id_to_token(i) for i in range(1 + max(whole.get_vocab().values()))])
        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            ids = batch.column("ids")
            if vocabulary is None:
                texts = pa.array(whole.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
            else:
                offsets = pa.array(np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]), pa.int32())
                tokens = pa.ListArray.from_arrays(offsets, vocabulary.take(ids.flatten()))
                texts = pc.binary_join(tokens, " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    kept = encoded.select([c for c in encoded.columns if c != "decoded"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(decode, f"{schema}, decoded string")


def ids_as_text(ids: Column) -> Column:
    """Decimal ids joined by one space."""
    return F.array_join(ids.cast("array<string>"), " ")
