"""Monthly values merged under a number per series equal those merged under its names."""

import datetime

import pytest

from seriesflow import SERIES_KEYS
from seriesflow.operators import cleaning, current as current_ops
from tests.test_hot_groups import LINE_DDL, RELEASE_DDL, _lines, _releases

MONTHLY = [*SERIES_KEYS, "year", "month", "value"]


def test_months_merged_by_year_are_the_current_values(spark):
    """Made-up lines: revisions, copies, a null value that wins, and a series with a null name."""
    t = datetime.datetime(2024, 1, 1)
    rows = _lines() + [(1, 900, "wage", "TR00", None, "a", 2023, 1, "1", t)]
    clean = cleaning.clean_lines(cleaning.validate_rows(spark.createDataFrame(rows, LINE_DDL)))
    releases = spark.createDataFrame(_releases(), RELEASE_DDL)
    got, want = current_ops.current_values_by_year(clean, releases), current_ops.current_values(clean, releases)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def _growing_series(t):
    """Made-up lines: a series with every compared year, one with older years only, and one of an unknown release."""
    rows = [(1, y, "wage", "TR00", "all", "a", y, 1, str(100 + (y - 2015) ** 2), t) for y in range(2015, 2025)]
    return rows + [(1, 1, "wage", "TR00", "all", "old", 2010, 1, "5", t), (99, 1, "wage", "TR00", "all", "unknown", 2020, 1, "5", t)]
