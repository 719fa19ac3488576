"""Hard negatives against a direct computation with integers of any size."""

import numpy as np

from seriesflow.llm import hard_negatives as hn


def direct(rows, positives=5, negatives=5):
    """All rows by Python's own integers; ``rows`` are (vec_id, label, integer vector)."""
    found = []
    for anchor, label, x in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, other, y in rows
                        if i != anchor and len(y) == len(x))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            found += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near[:negatives])]
    return sorted(found)


def test_equals_direct_scores(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 150)
    rng = np.random.default_rng(3)
    data = np.round(rng.normal(size=(400, 6)) * 4) / 256  # few values, so many ties
    data[100:220] = data[99]
    data[300:] *= 2.0 ** 20  # long vectors need more primes
    labels = rng.integers(0, 3, 400)
    rows = [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, data))] + [(400, 1, [0.5, 1.0]), (401, 1, [0.5, 1.0]), (402, 2, [0.25, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id int, label int, embedding array<double>")
    got = sorted(map(tuple, hn.hard_negatives(frame, "vec_id % 10 = 0").collect()))
    assert got == direct([(i, c, [int(np.floor(256 * x)) for x in v]) for i, c, v in rows])
    assert len(got) > 300


def test_scores_of_long_vectors_are_exact():
    rng = np.random.default_rng(5)
    a, b = (rng.integers(-2 ** 25, 2 ** 25, (3, 2_500)) for _ in range(2))
    wanted = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    assert [row.tolist() for row in hn.exact_scores(a, b)] == wanted


def test_odd_rows(spark):
    nan = float("nan")
    odd = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.9, 5.0]), (3, None, [1.0, 0.0]), (4, 2, None),
           (5, 2, [nan, 1.0]), (6, 2, [None, 1.0]), (None, 2, [1.0, 0.0]), (7, 2, [1e300, 0.0]), (8, 2, []), (9, 2, [1.0])]
    frame = spark.createDataFrame([(*r, 7) for r in odd], "vec_id int, label int, embedding array<double>, x int")
    assert list(map(tuple, hn.hard_negatives(frame, "vec_id = 0").collect())) == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert hn.hard_negatives(frame.limit(0), "vec_id = 0").count() == 0
