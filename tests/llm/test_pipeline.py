"""Stages of the corpus pipeline on small made-up documents."""

import os

import corpus_pipeline
from tokenizers import Tokenizer


def test_packed_ids_give_back_the_texts(spark):
    texts = [None, "", "Some words, \x00 and é.", "long text " * 3000, "<|endoftext|> spelled out", "twice", "twice"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS ids", "1 AS offset")
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r.piece, r.ids) for r in rows if r.doc_id == i)
        ids = [x for _, some in pieces for x in some]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
    held = {}
    for r in rows:
        assert len(r.ids) == r.length
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
