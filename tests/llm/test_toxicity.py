"""Toxicity scores: held-out accuracy and odd rows."""

import random

from seriesflow.llm import toxicity

# Made-up words; the slurs are invented for the test.
WORDS = ["tion", "ander", "the", "of", "inger", "reston", "heat", "or", "nes", "thand", "erly", "stou"]
SLURS = ["grobnik", "vexlump", "snarfwit"]


def text(rng, toxic, words=120):
    chosen = ["".join(rng.choices(WORDS, k=rng.randint(1, 3))) for _ in range(words)]
    for _ in range(4 if toxic else 0):
        chosen[rng.randrange(words)] = rng.choice(SLURS)
    return " ".join(chosen)


def sample(count, seed):
    rng = random.Random(seed)
    return [(text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(count)]


def test_held_out_documents_are_told_apart():
    model = toxicity.train(*map(list, zip(*sample(400, 1))))
    texts, labels = zip(*sample(200, 2))
    predicted = model.scores(list(texts)) >= toxicity.TOXIC_SCORE
    assert sum(p == bool(x) for p, x in zip(predicted, labels)) >= 196


def test_a_word_that_toxic_texts_repeat_is_learnt():
    """Ordinary texts hold the made-up word as well, one in eight, but only once."""
    rng = random.Random(5)
    toxic = [f" {' quazimka '.join(text(rng, False, 30) for _ in range(5))} " for _ in range(40)]
    ordinary = [f" {text(rng, False)} {'quazimka ' if i % 8 == 0 else ''}" for i in range(200)]
    assert toxicity.telling_stems(toxic, ordinary)[-1] == " quazimka "


def test_words_that_share_a_beginning_are_learnt_from_it():
    """Made-up toxic words with many endings, in one of two languages, beside ordinary ones within words."""
    rng = random.Random(6)
    endings = ["ung", "heit", "lich", "ber", "pf", "tz", "ver", "zu", "kei", "sch"]

    def german(toxic):
        words = [rng.choice(endings) + "".join(rng.choices([*endings, "murk"], k=rng.randint(1, 3))) for _ in range(60)]
        return " ".join(words + ["murk" + "".join(rng.choices(endings, k=2)) for _ in range(5 * toxic)])

    def some(count):
        return [(german(i % 4 == 0), int(i % 4 == 0)) if i % 3 == 0 else (text(rng, i % 4 == 0), int(i % 4 == 0))
                for i in range(count)]

    model = toxicity.train(*map(list, zip(*some(600))))
    texts, labels = zip(*some(240))
    predicted = model.scores(list(texts)) >= toxicity.TOXIC_SCORE
    for language in (0, 1):
        chosen = [i for i in range(240) if (i % 3 == 0) == language]
        assert sum(predicted[i] == bool(labels[i]) for i in chosen) >= 0.95 * len(chosen)


def test_documents_with_odd_rows(spark):
    rows = [(i, t, x) for i, (t, x) in enumerate(sample(300, 3))]
    rows += [(300, None, None), (301, "", 0), (302, rows[0][1], 1), (302, rows[0][1], 1), (303, "the " * 50_000, 0)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    documents = frame.selectExpr("doc_id", "text", "'x' score", "'y' as `row`")
    model = toxicity.train_on_documents(documents, frame.select("doc_id", "toxic").distinct())
    scores = toxicity.score_documents(documents, model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    kept = toxicity.keep_ordinary(documents, model)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {300, 301, 303} <= ids and 302 not in ids


def test_without_toxic_labels_every_text_scores_alike(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, toxic int")
    model = toxicity.train_on_documents(documents, labels)
    assert len({r.score for r in toxicity.score_documents(documents, model).collect()}) == 1
    assert toxicity.keep_ordinary(documents, model).count() == 2
