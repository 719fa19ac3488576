"""Quality scores: shrinkage of site posteriors and odd rows."""

import math

from seriesflow.llm import quality


def test_sparse_sites_stay_near_the_average(spark):
    rows = [("big", "en", 0.2)] * 400 + [("good", "en", 0.9)] * 400 + [("good", "fr", 0.9)] * 50 + [("tiny", "en", 0.0)]
    scores = spark.createDataFrame(rows, "site string, section string, score double")
    odds = {(r.site, r.section): r.odds for r in quality.site_posteriors(scores).collect()}
    assert odds["big", "en"] < odds["tiny", "en"] < 0 < odds["good", "en"]
    assert all(map(math.isfinite, odds.values()))


def documents(spark, extra=()):
    rows = [(i, "plain words in a sentence that goes on " * 3 if i % 3 else "%%% $$$ ### | | !!! " * 9,
             "s", "en", i) for i in range(60)]
    return spark.createDataFrame([*rows, *extra], "doc_id int, text string, source string, lang string, odds_0 int")


def test_documents_with_odd_rows(spark):
    frame = documents(spark, [(60, None, None, None, None), (61, "", "s", "en", 1), (61, "", "s", "en", 1),
                              (62, "word " * 100_000, "t", None, 2)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(50)] + [(None, 1), (70, None)],
                                   "doc_id int, quality int")
    weights = quality.train_on_documents(frame, labels)
    scores = quality.score_documents(frame, weights).collect()
    assert len(scores) == 64 and all(0 <= r.score <= 1 for r in scores)
    kept = quality.keep_good(frame, weights)
    assert kept.columns == frame.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {i for i in range(60) if i % 3} <= ids and not ids & {i for i in range(60) if i % 3 == 0}


def test_empty_tables_and_missing_labels(spark):
    empty, labels = documents(spark).limit(0), spark.createDataFrame([], "doc_id int, quality int")
    weights = quality.train_on_documents(empty, labels)
    assert quality.score_documents(empty, weights).count() == 0
    assert quality.keep_good(documents(spark), weights).count() == 60
