"""Ids and texts equal those of the tokenizer itself, joined words included."""

import os
import random

import pytest
from tokenizers import Tokenizer

from lendwise.llm import merged_tokens
from lendwise.llm.packing import packed_documents

# Texts made up for the test: odd white space, NUL, combining marks, added
# tokens spelled out, and long runs without white space.
ODD = [None, "", " ", "a\x00b c\x00", "Don't stop", "été  x\x85y", "<|endoftext|>mid<|startoftext|> <|endoftext", "汉字" * 300 + ".", "a" * 1001, "ab" * 700 + "<|endoftext|>" + "12" * 90, "Σ" * 130 + " σ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def random_text(rng):
    letters = rng.choice(["ab", "a", "theinandre", "etaoin shr'.,1", "aé汉\x00 "])
    return "".join(rng.choice(letters) for _ in range(rng.randint(1, 400)))


def test_ids_and_decoded_texts_equal_the_tokenizers(spark, path):
    rng = random.Random(5)
    texts = ODD + [random_text(rng) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS ids", "'x' AS leaves")
    # Leaves of 16 characters send most words through several joins.
    got = merged_tokens.decoded(merged_tokens.encoded(docs, path, leaf=16), path).collect()
    whole = Tokenizer.from_file(path)
    assert len(got) == len(texts)
    for row in got:
        want = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want, texts[row.doc_id]
        assert row.decoded == whole.decode(want, skip_special_tokens=False)


def test_no_documents(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert merged_tokens.decoded(merged_tokens.encoded(none, path), path).collect() == []


def test_texts_that_end_in_nul_are_told_apart(spark):
    """Random texts made up for the test, NUL characters among them, get the
    byte-level tokenizer's own ids too."""
    import zlib

    import numpy as np

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcd\x00 ") for _ in range(rng.randint(0, 7))) for _ in range(20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {row.doc_id: row.ids_crc32 for row in packed_documents(docs, path).collect()}
    whole = Tokenizer.from_file(path)
    want = [x.ids + [0] for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert got == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, ids in enumerate(want)}
