"""Cases that once went wrong: NUL characters, and links to a leader whose
sketch looks unlike. Texts are made up for the test."""

import random

from lendwise.llm import near_duplicates, repeated_windows


def test_words_that_end_in_nul_are_words_of_their_own(spark):
    rows = [(1, " ".join(f"cat{i}\x00" for i in range(13))), (2, " ".join(f"dat{i}" for i in range(13))), (3, " ".join(f"cat{i}\x00" for i in range(13)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_windows.without_repeats(docs).collect()} == {1: 0, 2: 0, 3: 13}


def test_links_to_a_leader_do_not_hang_on_sketches(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    rows = []
    for i in range(6):
        own = list(words)
        own[60 * i + 7] = f"other{i}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "MOST_DIFFERENT", -1)
    assert {r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}
