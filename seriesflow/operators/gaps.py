"""Estimates of the months that a series lacks, with bounds that say how far to trust them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS
from seriesflow.functions import month_index

# Fewest known values to estimate others from, and the share of cases the bounds should hold.
FEWEST_VALUES = 24
CONFIDENCE = 0.9
# A year around a month, its two outer months counting half.
YEAR_AROUND = np.array([0.5, *[1.0] * 11, 0.5]) / 12


def seasons(months: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each month of the year adds to the trend, and each known month's own share in that.

    ``values`` belong to the ``known`` ones of the consecutive ``months``. The trend needs
    whole years, so the missing months are first taken from a straight line, then from the
    seasons found, until these settle. Taken from its season's mean, the share leaves the
    mean of the season's other years.
    """
    of_year, season = months % 12, np.zeros(12)
    at = months[known]
    for _ in range(4):
        filled = np.interp(months, at, values - season[at % 12]) + season[of_year]
        trend = np.convolve(filled, YEAR_AROUND, "valid")
        inside = known[6:-6]
        above, month = (filled[6:-6] - trend)[inside], of_year[6:-6][inside]
        count = np.bincount(month, minlength=12)
        season = np.bincount(month, above, 12) / np.maximum(count, 1)
    share = np.zeros(len(months))
    share[6:-6][inside] = (above - season[month]) / np.maximum(count[month] - 1, 1)
    return season, share[known]


def spread_between(left, right):
    """How uncertain a line is between its ends, against the middle of two months."""
    return np.sqrt(np.maximum(1.0, 2.0 * left * right / (left + right)))


def estimate(months: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Estimate, low and high for the ``asked`` months, all between the first and last known one.

    The estimate is a line between the nearest known months, freed of their seasons, plus
    the month's own. Every known value but the first and last is estimated the same way
    without itself; the bounds are as wide as all but a tenth of these errors, and wider in
    longer gaps. Wages grow by percentages, so logarithms are used; values of 0 and less then
    only count where too few others are left, and all values are used as they are.
    """
    above = values > 0
    logs = above.sum() >= FEWEST_VALUES
    if logs:
        months, values = months[above], np.log(values[above])
    span = np.arange(months[0], months[-1] + 1)
    season, share = seasons(span, np.isin(span, months), values)
    level = values - season[months % 12]
    left, right = np.diff(months)[:-1], np.diff(months)[1:]
    without = (level[:-2] * right + level[2:] * left) / (left + right)
    errors = np.sort(np.abs(level[1:-1] + share[1:-1] - without) / spread_between(left, right))
    width = errors[min(len(errors) - 1, int(np.ceil(CONFIDENCE * (len(errors) + 1))) - 1)]
    middle = np.interp(asked, months, level) + season[asked % 12]
    after = np.clip(np.searchsorted(months, asked), 1, len(months) - 1)
    to_left, to_right = np.abs(asked - months[after - 1]), np.abs(months[after] - asked)
    reach = width * spread_between(to_left, to_right)
    found = np.array([middle, middle - reach, middle + reach])
    return np.exp(found) if logs else found


def fill_missing_months(current: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per month without a value between a series' first and last value.

    Adds estimate, low and high, null where the series has fewer than FEWEST_VALUES values.
    A series has at most one row per month, so it always fits a task.
    """
    keys = list(keys)
    series = current.where("value is not null").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(month_index().cast("int").alias("month"), "value"))).alias("points"))
    series = series.where(F.size("points") <= F.element_at("points", -1)["month"] - F.element_at("points", 1)["month"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, months, found = [], [], []
            for row, points in enumerate(batch.column("points")):
                known, values = (np.asarray(points.values.field(k)) for k in ("month", "value"))
                asked = np.setdiff1d(np.arange(known[0], known[-1] + 1), known)
                rows.append(np.full(len(asked), row))
                months.append(asked)
                found.append(estimate(known, values, asked) if len(known) >= FEWEST_VALUES else np.full((3, len(asked)), np.nan))
            if rows:
                at, asked = np.concatenate(rows), np.concatenate(months)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).take(pa.array(at)) for k in keys],
                     pa.array(asked // 12, pa.int32()), pa.array(asked % 12 + 1, pa.int32()),
                     *[pa.array(c, pa.float64(), from_pandas=True) for c in np.concatenate(found, axis=1)]],
                    [*keys, "year", "month", "estimate", "low", "high"])

    return series.mapInArrow(fill, ", ".join(f"{k} string" for k in keys)
                             + ", year int, month int, estimate double, low double, high double")
