"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest

from lendwise.llm import hard_negatives


def expected(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple]:
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-int(v @ vector), i, other) for i, (other, v) in rows.items() if i != a)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(i, -t) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out |= {(a, positive, k + 1, i, -s, t) for k, (i, t) in enumerate(fits)}
    return out


@pytest.mark.parametrize("stretch", [1, 300, 100_000])
def test_equals_all_pairs(spark, monkeypatch, stretch):
    """Vectors made up for the test, with copies, ties and unusable rows;
    longer ones need wider numbers."""
    monkeypatch.setattr(hard_negatives, "SHORTEST_RUN", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.standard_normal((1500, 6)), 1) * stretch
    vectors[200:500] = vectors[200]
    labels = rng.integers(0, 4, 1500)
    rows = [(i, vectors[i].tolist(), int(labels[i])) for i in range(1500)]
    odd = [(1600, None, 1), (1700, [1.0, None], 1), (1800, [float("nan")] * 6, 1), (1900, [1.0] * 6, None), (2000, [], 1), (None, [1.0] * 6, 1), (2100, [1e300] * 6, 1), (2200, [1.0, 2.0], 2), rows[0], rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS run", "2 AS score")
    got = hard_negatives.hard_negatives(table, "vec_id % 50 = 0").collect()
    whole = {i: (label, np.floor(256 * np.array(v)).astype(np.int64)) for i, v, label in rows}
    want = expected(whole, [i for i in whole if i % 50 == 0])
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(none, "vec_id % 50 = 0").collect() == []
