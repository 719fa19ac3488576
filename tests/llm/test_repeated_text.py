"""Removal of repeated passages against a search for every string of 50 bytes."""

import random

import numpy as np
import pytest

from seriesflow.llm import repeated_text


def direct(rows):
    """What stays of each text, as (id, bytes kept, runs removed); ``rows`` are (id, text)."""
    texts = [(-1 if i is None else i, i, (t or "").encode()) for i, t in rows]
    first = {}
    for order, _, data in texts:
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(order, first.get(data[k:k + 50], order))
    result = []
    for order, i, data in texts:
        gone = set()
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < order:
                gone.update(range(k, k + 50))
        kept = bytes(x for k, x in enumerate(data) if k not in gone)
        spans = [(k, next(j for j in range(k, len(data) + 1) if j not in gone)) for k in sorted(gone) if k - 1 not in gone]
        result.append((str(i), kept, spans))
    return sorted(result)


def made_up_texts(seed):
    """Texts with copies, shared passages of about 50 bytes, edits and long runs of one character."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé \\0", k=rng.randint(1, 9))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randint(6, 30))) for _ in range(12)] + ["=" * 130, "ab" * 70]
    texts = []
    for _ in range(120):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(4)]
        parts.insert(2, rng.choice(passages)[rng.randint(0, 8):])
        texts.append(" ".join(parts))
    texts += [texts[5]] * 40 + [texts[6][:90] + "X" + texts[6][91:] for _ in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_bytes", [8_000_000, 6_000])
def test_equals_direct_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_text, "isqrt", lambda _: 0)
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    texts = made_up_texts(4)
    texts += ["".join(random.Random(1).choices("abc ", k=repeated_text.CHUNK)) + texts[3] + "".join(texts[:40])]
    rows = [(k * k, t) for k, t in enumerate(texts)]
    rows += [(4, texts[9]), (4, texts[9]), (None, texts[8]), (None, None), (-7, ""), (10 ** 12, None), (10 ** 13, "x" * 49), (3, "x" * 49)]
    frame = spark.createDataFrame([(*r, b"") for r in rows], "doc_id bigint, text string, kept binary").repartition(7)
    found = repeated_text.remove_repeated(frame).collect()
    assert sorted((str(r.doc_id), bytes(r.kept), [tuple(s) for s in r.removed]) for r in found) == direct(rows)


def test_levels_stay_few_and_find_everything():
    index, seen = repeated_text.SuffixArrays(), {}
    rng = np.random.default_rng(1)
    for batch in range(60):
        windows = np.array([b"%050d" % x for x in rng.integers(0, 20_000, 500)])
        owners = np.sort(rng.integers(batch * 10, batch * 10 + 10, 500))
        wanted = []
        for w, o in zip(windows.tolist(), owners.tolist()):
            wanted.append(seen.setdefault(w, o) < o)
        assert index.add(windows, owners).tolist() == wanted
    assert len(index.levels) < 8 and sum(len(keys) for keys, _ in index.levels) == len(seen)


def test_empty_table(spark):
    assert repeated_text.remove_repeated(spark.createDataFrame([], "doc_id int, text string")).count() == 0
