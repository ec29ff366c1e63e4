"""Estimates that operators take from the corpus itself. Texts and keys are
made up for the test."""

import os
import random
import re

import numpy as np
import pytest

from lendwise.llm import decontamination, quality, secrets, tables


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_class_prior_needs_no_bad_labels(share):
    rng = np.random.default_rng(9)

    def rows(good, bad):
        return np.concatenate([rng.normal(0.8, 0.4, (good, 6)), rng.normal(-0.8, 0.4, (bad, 6))]).astype(np.float32)

    unlabelled = rows(int(2000 * share), 2000 - int(2000 * share))
    rng.shuffle(unlabelled)
    assert abs(quality.class_prior(rows(1000, 0), unlabelled) - share) < 0.05


def test_names_in_programs_are_no_secrets(spark):
    names = set()
    for module in ("argparse", "ast", "dis", "enum", "inspect", "locale", "opcode", "socket", "ssl", "subprocess", "sysconfig/__init__", "typing", "zipfile/__init__"):
        path = os.path.join(os.path.dirname(os.__file__), f"{module}.py")
        if os.path.exists(path):
            with open(path, errors="ignore") as source:
                names |= set(re.findall(r"[A-Za-z_][A-Za-z0-9_]{19,}", source.read()))
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    keys = ["".join(rng.choice(letters + letters.upper() + "0123456789_-") for _ in range(32)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate([*sorted(names), *keys])), "doc_id long, text string")
    found = {r["doc_id"] for r in secrets.secret_spans(docs).collect() if r["spans"]}
    assert len(names) > 200
    assert len([i for i in found if i < len(names)]) <= len(names) // 100
    assert len([i for i in found if i >= len(names)]) >= 95


@pytest.mark.parametrize("numbers", [tables.BROADCAST_NUMBERS, 10])
def test_contained_items_equal_brute_force(spark, numbers, monkeypatch):
    """Also when the items are too large to send to every task."""
    monkeypatch.setattr(tables, "BROADCAST_NUMBERS", numbers)
    rng = random.Random(12)
    items = {i: [f"w{rng.randrange(5000)}" for _ in range(rng.choice([5, 9, 30, 90, 300]))] for i in range(40)}
    docs = {}
    for i in range(60):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        held = list(items[rng.randrange(40)])
        for _ in range(rng.randrange(4)):
            held[rng.randrange(len(held))] = "changed"
        docs[i] = words[:100] + held + words[100:]

    def shingles(words):
        return {tuple(words[a : a + 5]) for a in range(len(words) - 4)}

    expected = {}
    for i, words in docs.items():
        for j, item in items.items():
            share = len(shingles(item) & shingles(words)) / len(shingles(item))
            if share >= 0.8:
                expected[i, j] = round(share, 9)
    frames = [spark.createDataFrame([(i, ", ".join(x).upper()) for i, x in d.items()], f"{key} long, text string") for d, key in ((docs, "doc_id"), (items, "item_id"))]
    found = {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in decontamination.contaminated(*frames).collect()}
    assert len(expected) > 20
    assert found == expected
