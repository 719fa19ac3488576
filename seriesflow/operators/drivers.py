"""How changes depend on several economic factors together."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.joins import broadcast_if_small
from seriesflow.operators.prices import region_of

# Share of a factor's own variation that the other factors must leave open for its effect to be told.
LEAST_OPEN = 1e-9
# Spread, relative to the size of the values, below which values count as equal.
LEAST_SPREAD = 1e-12


def factor_table(indicators: DataFrame, names: list[str]) -> DataFrame:
    """A row per region and year in which every indicator has a value: _region, year, _x0, _x1, ..."""
    values = [F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(f"_x{k}") for k, name in enumerate(names)]
    return indicators.groupBy(F.col("territory").alias("_region"), "year").agg(*values).dropna()


def solve(n: int, sums: np.ndarray) -> tuple[np.ndarray | None, float | None]:
    """Coefficients and explained share of variance from sums of products of (factors..., y, 1).

    Both are None where the observations don't determine all coefficients, the share also
    where y doesn't vary.
    """
    means = sums[-1, :-1] / n
    centred = sums[:-1, :-1] - n * np.outer(means, means)
    spread = np.diag(centred) > LEAST_SPREAD * np.diag(sums)[:-1]
    if n <= len(centred) or not spread[:-1].all():
        return None, None
    scale = np.sqrt(np.diag(centred)[:-1])
    correlation = centred[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < LEAST_OPEN:
        return None, None
    effects = np.linalg.solve(correlation, centred[:-1, -1] / scale) / scale
    return effects, float(np.clip(effects @ centred[:-1, -1] / centred[-1, -1], 0, 1)) if spread[-1] else None


def growth_drivers(change: DataFrame, indicators: DataFrame, group=("variable", "unit")) -> DataFrame:
    """Least squares of ``change_pct`` on all indicators and a constant, for each group.

    An observation is a change whose region has every indicator in that year. Observations
    are summed to products of each two columns, partly in each task, so a group of any size
    leaves a task as one row. One row per group and indicator: coefficient, in percentage
    points per unit of the indicator, n, and r2, the share of variance explained. Factors
    that depend on each other, or too few observations, give null.
    """
    group = list(group)
    names = sorted(r[0] for r in indicators.select("indicator").distinct().collect())
    schema = ", ".join(f"{g} string" for g in group) + ", indicator string, coefficient double, n bigint, r2 double"
    if not names:
        return change.sparkSession.createDataFrame([], schema)
    factors = factor_table(indicators, names)
    columns = [f"_x{k}" for k in range(len(names))]
    # Factors are put on one scale, so that none loses digits beside another.
    size = factors.agg(F.count("*"), *[f(c) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    centres, widths = [x or 0.0 for x in size[1::2]], [x or 1.0 for x in size[2::2]]
    scaled = factors.select("_region", "year", *[((F.col(c) - m) / w).alias(c) for c, m, w in zip(columns, centres, widths)])
    seen = (change.where("change_pct is not null").withColumn("_region", region_of())
            .join(broadcast_if_small(scaled), ["_region", "year"]))
    terms = [*map(F.col, columns), F.col("change_pct"), F.lit(1.0)]
    sums = seen.groupBy(*group).agg(F.count("*").alias("n"), F.array(
        *[F.sum(a * b) for i, a in enumerate(terms) for b in terms[:i + 1]]).alias("sums"))

    side = len(terms)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.tril_indices(side)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                table = np.zeros((side, side))
                table[low] = row["sums"]
                effects, r2 = solve(row["n"], table + np.tril(table, -1).T)
                rows += [{**{g: row[g] for g in group}, "indicator": name, "n": row["n"], "r2": r2,
                          "coefficient": None if effects is None else float(effects[k] / widths[k])}
                         for k, name in enumerate(names)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [*[(g, pa.string()) for g in group], ("indicator", pa.string()), ("coefficient", pa.float64()),
                 ("n", pa.int64()), ("r2", pa.float64())]))

    return sums.mapInArrow(fit, schema)
