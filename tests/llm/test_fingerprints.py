"""Fingerprints: equal for equal texts, alike after edits, unlike for other texts."""

import random

import pytest
from pyspark.sql import functions as F

from seriesflow.llm import fingerprints as fp


def made_up(rng, words):
    return " ".join("".join(rng.choices(["tion", "an", "the", "of", "ing", "é", "st"], k=rng.randint(1, 4)))
                    for _ in range(words))


def alike(a, b):
    return (sum(x == y for x, y in zip(a, b)) / 64 - 1 / 16) / (15 / 16)


def test_likeness_follows_edits():
    rng = random.Random(2)
    for words in (12, 60, 300, 1500, 6000):
        text, other = made_up(rng, words), made_up(rng, words)
        middle = len(text) // 2
        inserted = text[:middle] + "xyz" + text[middle:]
        same, again, edited, unlike = fp.fingerprints([text, text, inserted, other])
        assert same == again and len(same) == 64
        assert alike(same, edited) > 0.55 > 0.35 > alike(same, unlike), words


def test_odd_texts_and_other_batches(spark):
    texts = [None, "", "a", "a" * 300_000, "😀 x", "b" * 10]
    rows = [(i, t) for i, t in enumerate([t if t is None else t.encode("utf-16", "surrogatepass").decode("utf-16")
                                          for t in texts])]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r.fingerprint for r in fp.add_fingerprints(frame, {"text": "fingerprint"}).collect()}
    assert got[0] == got[1] == "0" * 64
    assert [got[i] for i in range(6)] == [fp.fingerprints([t])[0] for _, t in rows]
    assert fp.add_fingerprints(frame.limit(0), {"text": "fingerprint"}).count() == 0


def test_near_classes(spark):
    rng = random.Random(6)
    rows = []
    for group in range(30):
        text = made_up(rng, 200)
        rows += [(10 * group + k, text if k < 2 else text.replace(" ", "  ", k)) for k in range(1 + group % 4)]
    frame = fp.add_fingerprints(spark.createDataFrame(rows, "doc_id int, text string"), {"text": "fingerprint"})
    classes = {r.doc_id: r.class_id for r in fp.near_classes(frame).collect()}
    expected = {i: i // 10 * 10 for i, _ in rows if (i // 10) % 4}
    assert all(i // 10 == c // 10 for i, c in classes.items())
    assert sum(classes.get(i) == c for i, c in expected.items()) >= 0.9 * len(expected)
    pair = frame.where("doc_id = 10").select(fp.likeness("fingerprint", "fingerprint").alias("x"))
    assert pair.first().x == 1 and frame.select(F.length("fingerprint")).distinct().count() == 1


@pytest.mark.parametrize("block", [1_000, 7])
def test_copies_are_found_behind_unlike_documents(spark, monkeypatch, block):
    """Made-up fingerprints: in every band, an unlike one with a smaller id agrees with the copies."""
    monkeypatch.setattr(fp, "BLOCK_FINGERPRINTS", block, raising=False)
    rng = random.Random(8)
    rows, expected = [], {}
    for group in range(100, 300, 10):
        own, other = ("".join(rng.choices("0123456789abcdef", k=64)) for _ in range(2))
        halves = ["".join(x if k % 16 // 8 == half else y for k, (x, y) in enumerate(zip(own, other))) for half in (0, 1)]
        rows += [(group - 100, halves[0]), (group - 99, halves[1])]
        rows += [(1000 + group, own), (1001 + group, own), (1002 + group, own[:-6] + "".join(rng.choices("0123456789abcdef", k=6)))]
        expected |= {1000 + group + k: 1000 + group for k in range(3)}
    frame = spark.createDataFrame(rows, "doc_id int, fingerprint string")
    assert {r.doc_id: r.class_id for r in fp.near_classes(frame).collect()} == expected
    assert fp.near_classes(frame.limit(0)).count() == 0


def test_wider_bands_for_larger_tables():
    for count, width, number in ((0, 4, 16), (480_000, 4, 16), (1_000_000, 5, 26), (10**9, 8, 108)):
        bands = fp.bands(count)
        assert len(bands) == number == len({tuple(sorted(b)) for b in bands})
        assert all(len(set(b)) == width and set(b) <= set(range(64)) for b in bands)


def test_classes_with_wide_bands(spark, monkeypatch):
    """The same near copies are found when a table is large enough for bands of six slots."""
    monkeypatch.setattr(fp, "BY_CHANCE", 2e-3)
    rng = random.Random(9)
    rows, expected = [], {}
    for group in range(0, 600, 10):
        own = "".join(rng.choices("0123456789abcdef", k=64))
        rows += [(group, own), (group + 1, own[8:16] + own[8:]), (group + 2, "".join(rng.choices("0123456789abcdef", k=64)))]
        expected |= {group: group, group + 1: group}
    assert len(fp.bands(180)[0]) == 6
    assert {r.doc_id: r.class_id for r in fp.near_classes(
        spark.createDataFrame(rows, "doc_id int, fingerprint string")).collect()} == expected


def test_a_change_in_a_long_text_moves_few_notes():
    """Every part of a long text counts: another second half changes about half of the notes."""
    rng = random.Random(10)
    text, other = made_up(rng, 20_000), made_up(rng, 20_000)
    half = len(text) // 2
    whole, mixed = fp.fingerprints([text, text[:half] + other[half:]])
    assert 0.15 < alike(whole, mixed) < 0.75
