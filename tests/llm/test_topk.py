import random

import pytest

from noema.llm import topk
from noema.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, x string"


def brute(rows, asked, k):
    out = []
    for q, v in asked.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows.items() if i != q)
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(spark, rows, k, chosen):
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 256)
    return sorted(map(tuple, topk.top_k(vectors, vectors.filter(chosen), k).collect()))


@pytest.mark.parametrize("blocks", [1 << 20, 600])
def test_finds_what_comparing_everything_finds(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "BLOCK_COMPONENTS", blocks)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20 if blocks == 600 else 4096)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) if rng.random() < 0.9 else 0.0 for _ in range(12)], "a", "b") for i in range(400)]
    rows += [(1000 + i, rows[7][1], None, None) for i in range(150)]  # many copies, so many ties
    rows += [(2000, [0.0] * 12, None, None), (2001, [], None, None), (2002, [0.5, -0.5], None, None)]
    whole = {i: [int(256 * c // 1) for c in v] for i, v, *_ in rows}
    asked = {i: v for i, v in whole.items() if i % 7 == 0 or i >= 2000}
    odd = [(3000, None, None, None), (3001, [0.1, None], None, None), (3002, [float("nan")] * 12, None, None),
           (3003, [float("inf")], None, None), (None, [0.1] * 12, None, None), rows[7]]
    assert found(spark, rows + odd, 5, "id % 7 = 0 or id >= 2000") == brute(whole, asked, 5)


def test_few_or_no_vectors(spark):
    assert found(spark, [], 5, "true") == []
    assert found(spark, [(1, [0.5], None, None)], 5, "true") == []
    assert found(spark, [(1, [0.5], None, None), (2, [-0.25], None, None)], 5, "true") == [(1, 1, 2, -8192), (2, 1, 1, -8192)]
    assert found(spark, [(1, [], None, None), (2, [], None, None)], 5, "id = 1") == [(1, 1, 2, 0)]
