"""Golden results on one invented series, worked out by hand from the definitions."""

import pytest

from seriesflow.operators import prices, summaries
from tests.fixtures import by_key, current_frame, index_frame


@pytest.fixture
def current(spark):
    return current_frame(spark)


def test_annual_mean_and_median(current):
    mean = by_key(summaries.annual_mean(current), "year", "mean_value")
    assert mean == pytest.approx({(2020,): 120.0, (2021,): 150.0, (2022,): 150.0})
    median = by_key(summaries.annual_median(current), "year", "median_value")
    assert median == pytest.approx({(2020,): 110.5, (2021,): 140.0, (2022,): 143.0})


def test_nominal_vs_real_drops_unindexed_years(spark, current):
    deflated = prices.deflate(prices.join_price_index(current, index_frame(spark)))
    out = {r["year"]: (r["nominal_mean"], r["real_mean"])
           for r in prices.nominal_vs_real(deflated).collect()}
    assert sorted(out) == [2020, 2021]
    assert out[2020] == pytest.approx((120.0, 125.0))
    assert out[2021] == pytest.approx((150.0, 120.0))
