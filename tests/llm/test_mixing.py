"""Mixing to target shares: expected shares, ceilings and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.llm import mixing

TARGETS = {"source": {"a": 0.2, "b": 0.3}, "lang": {"en": 0.5, "fr": 0.3}}


def documents(spark, count=20_000):
    return spark.range(count).selectExpr(
        "id doc_id", "case when id % 3 = 0 then 'a' when id % 7 = 0 then 'b' when id % 11 = 0 then null else 'c' end source",
        "case when id % 5 < 3 then 'en' when id % 5 = 3 then 'fr' else 'de' end lang", "id % 90 n", "'x' margin_0")


def test_sampled_tokens_have_the_target_shares(spark):
    frame = mixing.with_chance(documents(spark), TARGETS, "n", keep=0.2)
    assert frame.where("chance < 0 or chance > 1 or chance is null").count() == 0
    rows = frame.where(mixing.drawn("chance")).toPandas()
    assert rows.n.sum() / documents(spark).agg(F.sum("n")).first()[0] == pytest.approx(0.2, abs=0.02)
    for column, shares in TARGETS.items():
        for value, share in shares.items():
            assert rows.n[rows[column] == value].sum() / rows.n.sum() == pytest.approx(share, abs=0.02)


def test_a_scarce_value_is_taken_whole():
    tokens = np.array([[10.0, 10.0], [500.0, 480.0]])
    chances = mixing.rake(tokens, [np.array([0.5, 0.5]), np.array([0.5, 0.5])], keep=0.5)
    assert chances[0] == pytest.approx([1, 1])
    assert (chances <= 1).all()


def test_values_without_a_target_are_drawn_too(spark):
    targets = {"source": {"a": 0.4, "b": 0.1}, "lang": {"en": 0.7, "fr": 0.3}}
    rows = mixing.with_chance(documents(spark), targets, "n", keep=0.2).where(mixing.drawn("chance")).toPandas()
    shares = rows.groupby("lang").n.sum() / rows.n.sum()
    assert shares["de"] == pytest.approx(0.2, abs=0.02)
    assert shares["en"] == pytest.approx(0.7 * 0.8, abs=0.02)


def test_empty_and_repeated_rows(spark):
    assert mixing.with_chance(documents(spark, 0), TARGETS, "n").count() == 0
    twice = documents(spark, 200).union(documents(spark, 200))
    kept = mixing.with_chance(twice, TARGETS, "n").where(mixing.drawn("chance")).groupBy("doc_id").count()
    assert kept.where("count <> 2").count() == 0
    texts = spark.createDataFrame([(None,), ("",), ("a b\n c",), ("Copyright x",), ("mail a@b",)], "text string")
    assert [tuple(r) for r in texts.select(mixing.word_count(), mixing.topic()).collect()] == [
        (0, "general"), (0, "general"), (3, "general"), (2, "legal"), (2, "contact")]
