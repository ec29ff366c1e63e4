"""Token ids of whole batches of texts.

A byte-level tokenizer never joins text across the start of a run of white
space, so texts are cut there and each distinct unit (a word with the space
before it) is tokenized once and remembered. Tokens that the file adds to its
vocabulary, such as <|endoftext|>, are units of their own. Ids equal those of
the tokenizer on the whole text.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa

from lendwise.llm.text import LENGTH, mix, powers, utf8

# Units remembered by a task, and ids they may hold together.
REMEMBERED, HELD_IDS = 1 << 20, 1 << 24


def units(column: pa.Array, added: re.Pattern[bytes] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, begin, end and hash of their units, and the index of
    each text's first unit (with one more entry). Texts are also cut around
    what ``added`` matches."""
    data, at = utf8(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return data, none, none, none.astype(np.uint64), np.zeros(len(at), np.int64)
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    # Characters before a space that may be white space too: two bytes from C2,
    # three from E1 to E3. No cut there.
    opens[2:] &= data[:-2] != 0xC2
    opens[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    opens[at[:-1][np.diff(at) > 0]] = True
    raw = data.tobytes() if added else b""
    if added and added.search(raw):
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            for match in added.finditer(raw, a, b):
                opens[match.start()] = True
                opens[match.start() + 1 : match.end()] = False
                opens[match.end() : match.end() + 1] = True
    begin = np.flatnonzero(opens)
    end = np.append(begin[1:], len(data))
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, power[:-1], out=total[1:])
    np.cumsum(total[1:], out=total[1:])
    hashed = mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64) * LENGTH)
    return data, begin, end, hashed, np.searchsorted(begin, at)


# How byte-level tokenizers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(path: str) -> dict[bytes, int]:
    """Ids of a byte-level tokenizer file by the bytes they stand for. The
    file writes a byte as itself if it prints, else as the next character
    from 256 on; ids must follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in prints]
    byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}
    merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    order = [model["vocab"][m.replace(" ", "")] for m in merged]
    if order != sorted(order) or order[0] < 256:
        raise ValueError(f"{path}: ids do not follow the order of merges")
    words = [*byte, *(m.replace(" ", "") for m in merged)]
    return {bytes(byte[c] for c in word): model["vocab"][word] for word in words}


def added_tokens(path: str) -> dict[bytes, int]:
    """Ids of the tokens that a tokenizer file adds to its vocabulary."""
    with open(path, encoding="utf-8") as file:
        added = json.load(file).get("added_tokens") or []
    for token in added:
        spaced = token["content"][:1].isspace() and not token["content"].isspace()
        if spaced or token.get("single_word") or token.get("lstrip") or token.get("rstrip"):
            raise ValueError(f"{path}: the added token {token['content']!r} takes part in splitting words")
    return {token["content"].encode(): token["id"] for token in added}


class Tokens:
    """Tokenizes batches with a byte-level tokenizer file; holds a bounded
    memory of units seen before. Added tokens spelled out in a text have
    their own ids, as in the tokenizer."""

    def __init__(self, path: str):
        import tiktoken

        ranks = byte_ranks(path)
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.added = added_tokens(path)
        longest_first = sorted(self.added, key=len, reverse=True)
        self.pattern = re.compile(b"|".join(map(re.escape, longest_first))) if self.added else None
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        for word, i in ranks.items():
            self.size[i] = len(word)
        self.forget()

    def forget(self) -> None:
        self.key = np.zeros(REMEMBERED, np.uint64)
        self.start = np.zeros(REMEMBERED, np.int64)
        self.length = np.zeros(REMEMBERED, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.held = 1  # the first id is 0, which ends a text

    def _learn(self, begin: np.ndarray, end: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize units; returns where their ids are held and how many.

        Units that start with white space are tokenized as one text, which
        keeps them apart, and told apart again by the bytes of each id. Those
        that start or end a text, or may end in white space, go one by one."""
        raw = data.tobytes()
        white = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
        third = data[np.maximum(end - 3, 0)]
        apart = ~np.isin(data[begin], white) | np.isin(data[end - 1], white)
        apart |= (data[np.maximum(end - 2, 0)] == 0xC2) | (third >= 0xE1) & (third <= 0xE3)
        length = np.zeros(len(begin), np.int64)
        found = []
        for i in np.flatnonzero(apart).tolist():
            unit = raw[begin[i] : end[i]]
            if unit in self.added:
                found.append(np.array([self.added[unit]], np.uint32))
            else:
                found.append(self.encoding.encode_to_numpy(unit.decode(), disallowed_special=()))
            length[i] = len(found[-1])
        joined = np.flatnonzero(~apart)
        text = b"".join([raw[a:b] for a, b in zip(begin[joined].tolist(), end[joined].tolist(), strict=True)])
        ids = self.encoding.encode_to_numpy(text.decode(), disallowed_special=())
        ends = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum((end - begin)[joined])) + 1
        length[joined] = np.diff(ends, prepend=0)
        start = np.zeros(len(begin), np.int64)
        for some in (np.flatnonzero(apart), joined):
            start[some] = self.held + np.cumsum(length[some]) - length[some]
            self.held += int(length[some].sum())
        while self.held > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        new = np.concatenate([*found, ids])
        self.ids[self.held - len(new) : self.held] = new
        return start, length

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by id 0, and the
        offset of each text's ids (with one more entry)."""
        if self.held > HELD_IDS:
            self.forget()
        data, begin, end, hashed, first = units(column, self.pattern)
        slot = (hashed & np.uint64(REMEMBERED - 1)).astype(np.int64)
        start, length = self.start[slot], self.length[slot]
        new = np.flatnonzero(self.key[slot] != hashed)
        if len(new):
            order = new[np.argsort(hashed[new], kind="stable")]
            fresh = np.concatenate([[True], hashed[order][1:] != hashed[order][:-1]])
            one = order[fresh]
            at, size = self._learn(begin[one], end[one], data)
            which = np.cumsum(fresh) - 1
            start[order], length[order] = at[which], size[which]
            # One assignment per slot, so that key, start and length agree.
            kept = np.unique(slot[one], return_index=True)[1]
            self.key[slot[one[kept]]] = hashed[one[kept]]
            self.start[slot[one[kept]]], self.length[slot[one[kept]]] = at[kept], size[kept]
        start, length = np.insert(start, first[1:], 0), np.insert(length, first[1:], 1)
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(start - total[:-1], length) + np.arange(total[-1])]
        return ids, total[first + np.arange(len(first))]
