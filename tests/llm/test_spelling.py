"""Near words and forms against a comparison of all pairs."""

import random

from lendwise.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(short) == len(long)) :] == long[i + 1 :]


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        if best and counts[best] >= 10 * counts[a]:
            form[a] = best
    rows = set()
    for a in counts:
        root = a
        while root in form:
            root = form[root]
        rows.add((a, form.get(a), root, counts[a], len(near[a]), counts[form[a]] if a in form else None))
    return rows


def test_equals_all_pairs(spark):
    """Words made up for the test: few letters, so that many are close, with
    frequent grams, repeated letters and accents."""
    rng = random.Random(3)
    counts = {}
    for _ in range(1200):
        stem = rng.choice(["international", "bananananas", "aaaaaaa", "éclairages", "wordword"])
        word = list(stem)
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "n", "é"])
        if len(word) >= 7:
            counts["".join(word)] = rng.choice([1, 2, 3, 25, 300])
    texts = [(None,), ("",), ("short 1234567 é",)]
    for word, n in counts.items():
        texts += [(" ".join([word.replace("a", "A")] * n),)]
    texts = spark.createDataFrame(texts, "text string").selectExpr("text", "1 AS word", "2 AS n")
    got = spelling_variants(texts).collect()
    want = expected({w: n for w, n in counts.items() if n >= 2})
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
