"""Whitening against direct integer sums and a library's eigenvectors."""

import numpy as np
import pytest

from seriesflow.llm import whitening


def integers(vectors):
    return np.floor(np.array(vectors, float) * 64).astype(np.int64).astype(object) + 1_000_000


def check(rows, vectors, count):
    """Holds the rows of one vector length against sums of Python integers."""
    x = integers([v for _, v in vectors])
    distinct = np.array([list(t) for t in dict.fromkeys(map(tuple, x.tolist()))], object)
    n, sums = len(distinct), distinct.sum(axis=0)
    got = sorted((r.vec_id, r.component, r.n, r.deviation) for r in rows)
    assert got == sorted((i, k + 1, n, int(((n * v - sums) ** 2).sum())) for (i, _), v in zip(vectors, x) for k in range(count))
    covariance = (n * distinct.T @ distinct - np.outer(sums, sums)).astype(float) / n ** 2
    sizes, axes = np.linalg.eigh(covariance)
    explained = {r.component: r.explained for r in rows}
    assert [explained[k + 1] for k in range(count)] == pytest.approx((sizes[::-1] / sizes.sum())[:count].tolist())
    assert max(r.identity_error for r in rows) < 1e-9
    values = {(r.vec_id, r.component): r.whitened for r in rows}
    first = {tuple(v): i for (i, _), v in zip(vectors, x.tolist())}
    table = np.array([[values[i, k + 1] for k in range(count)] for i in first.values()])
    assert np.abs(table.T @ table / n - np.eye(count)).max() < 1e-9 and np.abs(table.sum(axis=0)).max() < 1e-6
    return table, (distinct - sums / n).astype(float) @ axes[:, ::-1][:, :count] / np.sqrt(sizes[::-1][:count])


def test_equals_library(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(500, 12)) @ np.diag(np.geomspace(50, 0.1, 12)) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    data[200:300] = data[7]  # one vector many times over
    vectors = [(i, v.tolist()) for i, v in enumerate(data)]
    frame = spark.createDataFrame([(*v, 3) for v in vectors], "vec_id int, embedding array<double>, n int").repartition(5)
    got, wanted = check(whitening.whiten(frame, 5).collect(), vectors, 5)
    assert np.abs(np.abs(got) - np.abs(wanted)).max() < 1e-8


def test_repeated_and_missing_variance(spark):
    # Three directions of equal variance, one without any, and one that another determines.
    vectors = [(10 * i + s, [float(s * (i == k)) for k in range(3)] + [5.0, -float(s * (i == 0))]) for i in range(3) for s in (1, -1)]
    rows = whitening.whiten(spark.createDataFrame(vectors, "vec_id int, embedding array<float>")).collect()
    check(rows, vectors, 3)
    assert sorted({round(r.explained, 9) for r in rows}) == [0.25, 0.5]


def test_small_variance_beside_a_large_one(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, [float(a), float(a + b / 64)]) for i, (a, b) in enumerate(zip(rng.integers(-10 ** 9, 10 ** 9, 300), rng.integers(-1, 2, 300)))]
    rows = whitening.whiten(spark.createDataFrame(vectors, "vec_id int, embedding array<double>")).collect()
    assert len(rows) == 600 and max(r.identity_error for r in rows) < 1e-3
    assert min(r.explained for r in rows) < 1e-19 and all(r.deviation is None for r in rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]),
           (6, []), (None, [0.5, 0.5]), (7, [1.0, 2.0, 3.0]), (8, [3.0, 2.0, 1.0]), (9, [7.0]), (10, [1e300, 0.0])]
    frame = spark.createDataFrame(odd, "vec_id int, embedding array<double>")
    rows = whitening.whiten(frame).collect()
    assert sorted((r.vec_id if r.vec_id is not None else -1, r.component, r.n) for r in rows) == [
        (-1, 1, 3), (0, 1, 3), (0, 1, 3), (1, 1, 3), (7, 1, 2), (8, 1, 2)]
    assert whitening.whiten(frame.limit(0)).count() == 0
