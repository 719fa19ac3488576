"""When a series' trend turned: the stretches of years with a steady growth rate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS

# Fewest values in a stretch, and what a further stretch must save in squared residuals.
SHORTEST = 3
PRICE_OF_A_STRETCH = 0.01
# Splits whose costs differ by less than this count as equally good.
EQUAL_COST = 1e-11


class Line:
    """Least-squares lines through any stretch of points, from running sums."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        x, y = x - x[0], y - y.mean()
        self.sums = np.concatenate([np.zeros((6, 1)), np.cumsum([np.ones(len(x)), x, y, x * x, x * y, y * y], axis=1)], axis=1)

    def moments(self, start, stop):
        """Squared deviations of x, products of deviations, and squared deviations of y."""
        n, x, y, xx, xy, yy = self.sums[:, stop, None] - self.sums[:, np.atleast_1d(start)]
        return xx - x * x / n, xy - x * y / n, yy - y * y / n

    def residuals(self, start, stop: int) -> np.ndarray:
        xx, xy, yy = self.moments(start, stop)
        return np.maximum(0.0, yy - xy * xy / xx)

    def slope(self, start: int, stop: int) -> float:
        xx, xy, _ = self.moments(start, stop)
        return float(xy[0] / xx[0])


def best_split(line: Line, size: int) -> list[int]:
    """Where each stretch begins, by the cheapest split of the first 3, 4, ... points.

    Of equally cheap splits the one with fewer stretches wins, then the one whose first
    differing break is earlier.
    """
    if size < 2 * SHORTEST:
        return [0]
    costs, splits = np.full(size + 1, np.inf), [()] * (size + 1)
    costs[0] = 0.0
    for stop in range(SHORTEST, size + 1):
        starts = np.arange(stop - SHORTEST + 1)
        total = costs[starts] + line.residuals(starts, stop) + PRICE_OF_A_STRETCH
        near = starts[total <= total.min() + EQUAL_COST]
        splits[stop] = min(((*splits[k], int(k)) for k in near), key=lambda s: (len(s), s))
        costs[stop] = total[splits[stop][-1]]
    return list(splits[size])


def trend_breaks(annual: DataFrame, value: str = "median_value", keys=SERIES_KEYS) -> DataFrame:
    """Splits each series into stretches of steady yearly growth; one row per stretch.

    Values above 0 count, by their logarithm; other years are skipped. A stretch has SHORTEST
    values at least, unless the series is too short to be split. Columns: from_year, to_year,
    years (values in the stretch) and growth_pct, null for a single value. A series has at
    most one row per year, so it always fits a task.
    """
    keys = list(keys)
    series = annual.where(F.col(value) > 0).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("year", F.log(value).alias("log")))).alias("points"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, points in enumerate(batch.column("points").to_pylist()):
                years = np.array([p["year"] for p in points])
                line = Line(years.astype(float), np.array([p["log"] for p in points]))
                starts = best_split(line, len(points))
                for a, b in zip(starts, [*starts[1:], len(points)]):
                    growth = float(np.expm1(line.slope(a, b)) * 100) if b - a > 1 else None
                    rows.append(row)
                    found.append((int(years[a]), int(years[b - 1]), b - a, growth))
            columns = [pa.array(c, kind) for c, kind in zip(
                zip(*found) if found else [[]] * 4, (pa.int32(), pa.int32(), pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*[batch.column(k).take(pa.array(rows, pa.int64())) for k in keys], *columns],
                                             [*keys, "from_year", "to_year", "years", "growth_pct"])

    return series.mapInArrow(split, ", ".join(f"{k} string" for k in keys)
                             + ", from_year int, to_year int, years bigint, growth_pct double")
