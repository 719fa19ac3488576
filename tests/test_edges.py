"""Edge cases: parsing, labels, division by zero, gaps, missing years and nulls."""

import pytest
from pyspark.sql import functions as F

from seriesflow.functions import parse_decimal_comma, percent_change, percent_label
from seriesflow.operators import cleaning, prices, summaries
from tests.fixtures import SERIES, current_frame, index_frame


def _one(spark, expr, ddl, *values):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_decimal_comma(spark):
    got = _one(spark, parse_decimal_comma("t"), "t STRING",
               "1234,56", "100", "-3,25", " 7,5 ", "0", "1 234,5", "1.234,5", "12.5", "abc", "-", "", None)
    assert got == [1234.56, 100.0, -3.25, 7.5, 0.0, None, None, None, None, None, None, None]


def test_rejection_reasons_in_order(spark):
    rows = [(None, 13, "abc"), (2020, 13, "abc"), (2020, None, "1.234,5"), (2020, 0, "5"),
            (2020, None, "NA"), (2020, 12, ""), (2020, 1, "NaN"), (2020, 1, None)]
    df = spark.createDataFrame(rows, "year INT, month INT, value STRING")
    got = [r[0] for r in df.select(cleaning.rejection_reason()).collect()]
    assert got == ["year", "month", "value", "month", None, None, None, None]


def test_percent_labels_round_half_even_on_binary_value(spark):
    got = _one(spark, percent_label("g"), "g DOUBLE", 0.125, 2.675, 1234.5, -5.0, None)
    assert got == ["0.12%", "2.67%", "1234.50%", "-5.00%", None]


def test_zero_previous_gives_null_growth(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (6.0, 3.0)], "c DOUBLE, p DOUBLE")
    assert [r[0] for r in df.select(percent_change("c", "p")).collect()] == [None, None, 100.0]


def test_zero_index_gives_null_real_value(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, 100.0)], "value DOUBLE, index_value DOUBLE")
    assert [r["real_value"] for r in prices.deflate(df).collect()] == [None, 10.0]


def test_null_values_and_all_null_year(spark):
    current = current_frame(spark, [(2020, 1, None), (2020, 2, None), (2021, 1, 3.0), (2021, 2, None)])
    out = {r["year"]: (r["mean_value"], r["n_values"]) for r in summaries.annual_mean(current).collect()}
    assert out == {2020: (None, 0), 2021: (3.0, 1)}


def test_no_common_year_with_index(spark):
    current = current_frame(spark, [(2030, 1, 1.0)])
    deflated = prices.deflate(prices.join_price_index(current, index_frame(spark)))
    assert prices.nominal_vs_real(deflated).count() == 0


def test_series_gaps_inside_span_only(spark):
    current = current_frame(spark, [(2020, 11, 1.0), (2021, 2, None), (2021, 3, 2.0)])
    gaps = sorted((r["year"], r["month"]) for r in summaries.series_gaps(current).collect())
    assert gaps == [(2020, 12), (2021, 1)]


def test_moving_average_needs_twelve_values(spark):
    rows = [(2020, m, float(m)) for m in range(1, 13)] + [(2021, 1, 13.0)]
    out = {(r["year"], r["month"]): (r["ma12"], r["n"])
           for r in summaries.moving_average_12m(current_frame(spark, rows)).collect()}
    assert out[(2020, 11)] == (None, 11)
    assert out[(2020, 12)] == (pytest.approx(6.5), 12)
    assert out[(2021, 1)] == (pytest.approx(7.5), 12)


def test_series_keys_are_constant():
    assert len(SERIES) == 4


def test_white_space_around_published_text(spark):
    texts = spark.createDataFrame([("\t12,5 ",), ("\u00a07\n",), (" NA\t",)], "t STRING")
    assert [r[0] for r in texts.select(parse_decimal_comma("t")).collect()] == [12.5, 7.0, None]
