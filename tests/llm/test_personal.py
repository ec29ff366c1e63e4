"""Phone numbers written without a plus are found however common they are.

All numbers and texts are made up for the test."""

import random

import pytest

from lendwise.llm import personal


@pytest.mark.parametrize("share", [0.02, 0.1, 0.3, 0.5])
def test_numbers_without_plus(spark, share):
    rng = random.Random(1)
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows, plain = [], set()
    for i in range(2000):
        number = f"{rng.choice('123')} {d(3)} {d(3)} {d(4)}"
        if rng.random() < share:
            plain.add(i)
        else:
            number = "+" + number
        rows.append((i, f"{rng.choice(['Please call', 'My phone:', 'Write or ring'])} {number} soon"))
    ordinary = [f"order {d(11)} shipped", f"in 2019, 2020, 2021 and 2022", "about 12,345,678,901 people", f"serial {d(12)}"]
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "4111 1111 1111 1112", "5500 0000 0000 0005"]
    rows += [(2000 + i, ordinary[i % 4]) for i in range(1200)]
    rows += [(3200 + i, f"paid with {cards[i % 4]} today") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert sum("[likely]" in text[i] for i in plain) >= 0.9 * len(plain)
    assert all("[phone]" in text[i] for i in range(2000) if i not in plain)
    assert [text[i] != was for i, was in rows[3200:]] == [True, True, False, False] * 100
    changed = [text[i] for i, was in rows[2000:3200] if text[i] != was]
    assert len(changed) <= 12, changed[:5]
