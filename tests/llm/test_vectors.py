"""Nearest neighbours against brute force."""

import numpy as np
import pytest

from seriesflow.llm import vectors


def brute_force(ids, data, query, nearest=10):
    scores = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
    order = [k for k in np.lexsort((ids, scores)) if ids[k] != ids[query]]
    return [(int(ids[k]), float(scores[k])) for k in order[:nearest]]


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 1_500)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(8, 32))[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 32))).astype(np.float32)
    data[100:180] = data[99]  # one vector many times over
    ids = np.arange(4000)
    frame = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, data)],
                                  "vec_id int, embedding array<float>, score int")
    rows = vectors.nearest_neighbours(frame, "vec_id % 100 = 0").collect()
    hits = 0
    for query in range(0, 4000, 100):
        expected = brute_force(ids, data.astype(float), query)
        got = [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(got) == 10 and got == sorted(got, key=lambda x: (x[1], x[0]))
        hits += len({i for i, _ in got} & {i for i, _ in expected})
        if query == 100:
            assert [i for i, _ in got] == [99, *range(101, 110)]
    assert hits >= 0.95 * 400


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]),
           (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 1.0]), (None, [1.0, 2.0]), (8, [])]
    frame = spark.createDataFrame(odd, "vec_id int, embedding array<double>")
    rows = sorted(map(tuple, vectors.nearest_neighbours(frame, "vec_id % 100 = 0").collect()))
    assert rows == [(0, 1, 7, 1.0), (0, 2, 1, pytest.approx(2 ** 0.5))]
    longer = spark.createDataFrame([(100, [1.0, 0.0, 0.0]), (9, [1.0, 0.0, 2.0]), (200, [3.0])], "vec_id int, embedding array<double>")
    assert sorted(map(tuple, vectors.nearest_neighbours(frame.union(longer), "vec_id % 100 = 0").collect())) == [*rows, (100, 1, 9, 2.0)]
    assert vectors.nearest_neighbours(frame.limit(0), "vec_id % 100 = 0").count() == 0
