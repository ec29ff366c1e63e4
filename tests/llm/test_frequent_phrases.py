"""Repeated words and passages where one phrase is in very many texts, which
are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lendwise.llm import passages, repeated_passages, repeated_windows


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    phrase, passage, copy = sentence(rng, 12), sentence(rng, 60), sentence(rng, 80)
    texts = [f"{sentence(rng, 45)} {phrase} {sentence(rng, 45)}" for _ in range(150)]
    texts += [f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}" for _ in range(40)]
    texts += [copy] * 40 + [f"{phrase} " * 30, f"{phrase} " * 25 + "end", "again and " * 200, "again and " * 90, "", None]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


@pytest.mark.parametrize("frequent", [3, 60, 10**6])
def test_results_do_not_depend_on_what_counts_as_frequent(docs, texts, frequent, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_windows, "INDEXED", 3000)
    monkeypatch.setattr(repeated_passages, "SORTED", 3000)
    seen, kept, owners = set(), {}, {}
    for i in sorted(texts):
        words = re.findall(r"\S+", texts[i] or "")
        windows = [tuple(words[a : a + 13]) for a in range(len(words) - 12)]
        cut = {a + j for a, x in enumerate(windows) if x in seen for j in range(13)}
        seen |= set(windows)
        kept[i] = hashlib.sha256(" ".join(x for j, x in enumerate(words) if j not in cut).encode()).hexdigest()
        for a in range(len(words) - 49):
            owners.setdefault(tuple(words[a : a + 50]), []).append((i, a))
    assert {r["doc_id"]: r["kept_sha256"] for r in repeated_windows.without_repeats(docs).collect()} == kept
    shared = {(i, a + j) for places in owners.values() if len({i for i, _ in places}) > 1 for i, a in places for j in range(50)}
    found = repeated_passages.repeated_passages(docs).collect()
    assert {(r["doc_id"], j) for r in found for j in range(r["begin"], r["end"])} == shared


def dealt(docs):
    return passages.dealt_passages(docs, repeated_windows.WINDOW, repeated_windows.GRAM, repeated_windows.WINDOW, repeated_windows._runs)


def test_words_around_a_frequent_phrase_spread_it_over_tasks(spark, monkeypatch):
    rng = random.Random(22)
    phrase = sentence(rng, 12)
    docs = spark.createDataFrame([(i, f"{sentence(rng, 20)} {phrase} {sentence(rng, 20)}") for i in range(400)], "doc_id long, text string")
    largest = {}
    for frequent in (10**6, 100):
        monkeypatch.setattr(passages, "FREQUENT", frequent)
        largest[frequent] = dealt(docs).groupBy("minimiser").count().agg(F.max("count")).first()[0]
    assert largest[10**6] > 300
    assert largest[100] < 50


def test_passage_that_fills_a_document_travels_once(spark):
    docs = spark.createDataFrame([(i, "round and round we go " * 2000) for i in range(2)], "doc_id long, text string")
    rows = dealt(docs).select("begin", F.coalesce(F.length("again"), F.lit(0)).alias("again")).collect()
    assert len(rows) < 40
    assert sum(r["again"] for r in rows) > 0
