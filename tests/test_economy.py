"""Drivers of growth, trend breaks, monthly prices and known indicators against direct computations."""

import itertools

import numpy as np
import pytest

from seriesflow.operators import breaks, drivers, known

SERIES_DDL = "variable STRING, territory STRING, breakdown STRING, unit STRING"


def changes_and_indicators(seed=1):
    """Made-up growth of series in 12 regions that follows three indicators."""
    rng = np.random.default_rng(seed)
    factors = {(f"TR{r:02d}", y): rng.normal(size=3) * [1, 300, 0.01] + [5, 1000, 0] for r in range(12) for y in range(2000, 2020)}
    changes = [("v", f"{region}-{k:02d}", "b", unit, year, float(x @ [0.5, -0.002, 40.0] + rng.normal()))
               for (region, year), x in factors.items() for k in range(3) for unit in ("zł", "zł/h")]
    indicators = [(name, region, year, float(v)) for (region, year), x in factors.items() for name, v in zip("abc", x)]
    return changes, indicators


def drivers_of(spark, changes, indicators):
    change = spark.createDataFrame(changes, f"{SERIES_DDL}, year INT, change_pct DOUBLE")
    table = spark.createDataFrame(indicators, "indicator STRING, territory STRING, year INT, value DOUBLE")
    return {(r.unit, r.indicator): r for r in drivers.growth_drivers(change, table).collect()}


def test_drivers_equal_direct_solution(spark):
    changes, indicators = changes_and_indicators()
    indicators[7] = (*indicators[7][:3], None)  # leaves out a region and year
    table = {(region, year, name): v for name, region, year, v in indicators}
    rows = [([table[c[1][:4], c[4], n] for n in "abc"], c[5]) for c in changes if c[3] == "zł"]
    x, y = np.array([[*r, 1.0] for r, _ in rows if None not in r], float), np.array([v for r, v in rows if None not in r])
    wanted = np.linalg.lstsq(x, y, rcond=None)[0]
    found = drivers_of(spark, changes, indicators)
    assert [found["zł", n].coefficient for n in "abc"] == pytest.approx(wanted[:3].tolist(), rel=1e-8)
    assert found["zł", "a"].r2 == pytest.approx(1 - ((y - x @ wanted) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert found["zł", "a"].n == len(y)


def test_drivers_that_depend_on_each_other(spark):
    changes, indicators = changes_and_indicators()
    changes = [c for c in changes if c[3] == "zł"] + [(*c[:5], 3.3) for c in changes if c[3] != "zł"]
    found = drivers_of(spark, changes, indicators)
    assert found["zł/h", "a"].r2 is None and found["zł/h", "a"].coefficient == pytest.approx(0, abs=1e-9)
    combined = [("d", *r[1:3], 7 - 3 * r[3] / 1000) for r in indicators if r[0] == "b"]
    found = drivers_of(spark, changes, indicators + combined)
    assert len(found) == 8 and all(r.coefficient is None and r.r2 is None and r.n == 720 for r in found.values())
    found = drivers_of(spark, changes[:3], indicators)
    assert all(r.coefficient is None and r.n == 3 for r in found.values())
    assert drivers_of(spark, changes, []) == {}


def direct_split(x, y):
    """The best split among all, each stretch fitted by a library."""
    def cost(a, b):
        return ((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2).sum() + 0.01

    options = []
    for count in range(len(x) // 3):
        for cuts in itertools.combinations(range(3, len(x) - 2), count):
            ends = [0, *cuts, len(x)]
            if all(b - a >= 3 for a, b in zip(ends, ends[1:])):
                options.append((round(sum(cost(a, b) for a, b in zip(ends, ends[1:])), 9), len(ends), ends[:-1]))
    return min(options)[2]


def test_breaks_equal_the_best_of_all_splits():
    rng = np.random.default_rng(8)
    for size in range(6, 14):
        x = np.sort(rng.choice(np.arange(1990, 2015), size, replace=False)).astype(float)
        y = np.cumsum(rng.normal(size=size) * 0.2)
        assert breaks.best_split(breaks.Line(x, y), size) == direct_split(x, y)


def test_planted_breaks(spark):
    def values(rates, first=2000, start=3000.0):
        return [(first + k, start * float(np.prod(rates[:k]))) for k in range(len(rates) + 1)]

    series = {"turns": values([1.1] * 6 + [0.97] * 5 + [1.2] * 6), "steady": values([1.04] * 20), "short": values([1.5, 0.5, 1.5, 1.0]),
              "one": [(2001, 5.0)], "odd": [(2001, None), (2002, 0.0), (2003, -1.0)]}
    rows = [("v", name, "b", "zł", y, v) for name, points in series.items() for y, v in points]
    found = breaks.trend_breaks(spark.createDataFrame(rows, f"{SERIES_DDL}, year INT, median_value DOUBLE")).collect()
    got = {(r.territory, r.from_year): (r.to_year, r.years, r.growth_pct) for r in found}
    assert got["steady", 2000] == (2020, 21, pytest.approx(4.0)) and got["one", 2001] == (2001, 1, None)
    assert got["short", 2000][:2] == (2004, 5) and "odd" not in {r.territory for r in found}
    turns = sorted((k[1], round(v[2])) for k, v in got.items() if k[0] == "turns")
    assert [g for _, g in turns] == [10, -3, 20] and abs(turns[1][0] - 2006) <= 1 and abs(turns[2][0] - 2011) <= 1


def test_indicators_as_known_on_the_day(spark):
    day = "2020-0{}-01 00:00:00".format
    releases = spark.createDataFrame([(k, "monthly" if k else "history", day(k + 1)) for k in range(5)],
                                     "release_id BIGINT, kind STRING, published_at STRING").selectExpr(
        "release_id", "kind", "cast(published_at as timestamp_ntz) published_at")
    indicators = spark.createDataFrame([("i", "TR01", 2018, 1.0, day(2)), ("i", "TR01", 2019, 2.0, day(4)), ("i", "TR01", 2017, 3.0, day(5)),
                                        ("j", "TR02", 2018, None, day(1))], "indicator STRING, territory STRING, year INT, value DOUBLE, p STRING")
    indicators = indicators.withColumn("published_at", indicators.p.cast("timestamp_ntz"))
    lines = [(r, n, "v", t, "b", "zł", 2020, 1 if n else None, 5.0, None) for r in range(5) for n, t in enumerate(("TR01", "TR01-02", "TR09"))]
    clean = spark.createDataFrame(lines, f"release_id BIGINT, line_no INT, {SERIES_DDL}, year INT, month INT, value DOUBLE, x INT")
    found = {(r.release_id, r.line_no, r.indicator): (r.indicator_year, r.indicator_value)
             for r in known.with_known_indicators(clean, releases, indicators).collect()}
    assert len(found) == 16 and [found[k, 1, "i"] for k in range(1, 5)] == [(2018, 1.0), (2018, 1.0), (2019, 2.0), (2019, 2.0)]
    assert {v for k, v in found.items() if k[1] == 2 or k[2] == "j"} == {(None, None)}
