"""Filled gaps, groups of similar growth and matched place names on made-up rows."""

import random

import numpy as np
import pytest

from seriesflow.operators import gaps, places, profiles
from tests.fixtures import CURRENT_DDL

SERIES_DDL = "variable STRING, territory STRING, breakdown STRING, unit STRING"


def monthly_series(rng, length=180, factor=1.0):
    """Invented wages that grow, with seasons and noise."""
    month = np.arange(length)
    season = rng.normal(0, 0.05, 12)
    return factor * 3000 * np.exp(0.004 * month + season[month % 12] + np.cumsum(rng.normal(0, 0.003, length)) + rng.normal(0, 0.01, length))


def test_hidden_months_lie_within_their_bounds(spark):
    rng, rows, hidden = np.random.default_rng(4), [], {}
    for name in map(str, range(60)):
        for m, value in enumerate(monthly_series(rng)):
            if 0 < m < 179 and rng.random() < 0.05:
                hidden[name, 2000 + m // 12, m % 12 + 1] = value
                if m % 2:
                    continue  # no row at all; the others get a row without a value
                value = None
            rows.append((name, None, "b", "zł", 2000 + m // 12, m % 12 + 1, None if value is None else float(value), 1, m))
    found = {(r.variable, r.year, r.month): r for r in gaps.fill_missing_months(spark.createDataFrame(rows, CURRENT_DDL)).collect()}
    assert found.keys() == hidden.keys()
    assert all(r.low <= r.estimate <= r.high for r in found.values())
    assert 0.85 <= np.mean([found[k].low <= v <= found[k].high for k, v in hidden.items()]) <= 0.95
    assert np.median([abs(found[k].estimate / v - 1) for k, v in hidden.items()]) < 0.015


def test_estimates_follow_the_scale_of_a_series():
    values = monthly_series(np.random.default_rng(1))
    known = np.delete(np.arange(180), [5, 70, 71, 72, 100])
    asked = np.array([5, 70, 71, 72, 100])
    for shift in (0, -4000):  # the second has too few values above 0 for percentages
        series = (values if not shift else values / 100 - 1e6)[known]
        once, tenfold = gaps.estimate(known, series, asked), gaps.estimate(known, 10 * series, asked)
        assert tenfold == pytest.approx(10 * once, rel=1e-9)
        assert (once[1] <= once[0]).all() and (once[0] <= once[2]).all()


def test_short_and_odd_series(spark):
    def rows(name, values):
        return [(name, "t", "b", "zł", 2000 + m // 12, m % 12 + 1, v, 1, m) for m, v in enumerate(values)]

    gap = [1.0] * 23 + [None, None, 1.0]
    table = rows("short", [None, 1.0, None, 2.0, None]) + rows("even", gap) + rows("zeros", [0.0] * 23 + [None, 0.0]) \
        + rows("whole", [5.0] * 30) + rows("none", [None] * 30)
    found = sorted(tuple(r)[0:1] + tuple(r)[4:] for r in gaps.fill_missing_months(spark.createDataFrame(table, CURRENT_DDL)).collect())
    assert found == [("even", 2001, 12, 1.0, 1.0, 1.0), ("even", 2002, 1, 1.0, 1.0, 1.0), ("short", 2000, 3, None, None, None),
                     ("zeros", 2001, 12, 0.0, 0.0, 0.0)]


def test_planted_growth_groups_in_any_order(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(5, 6, (8, 3))
    table = []
    for i in range(240):
        value = 10.0 ** (i % 3)
        table.append((str(i), "t", "b", "zł", 2020, value))
        for year, change in enumerate(centres[i % 8] + rng.normal(0, 0.05, 3), 2021):
            value *= 1 + change / 100
            table.append((str(i), "t", "b", "zł", year, float(value)))
    table += [("late", "t", "b", "zł", 2022, 3.0), ("zero", "t", "b", "zł", 2020, 0.0)]
    seen = set()
    for seed in range(2):
        random.Random(seed).shuffle(table)
        annual = spark.createDataFrame(table, f"{SERIES_DDL}, year INT, median_value DOUBLE")
        found = {r.variable: r for r in profiles.similar_growth_groups(profiles.growth_profiles(annual, 2021, 2023)).collect()}
        assert len(found) == 242 and found["late"].growth_group is None and found["zero"].distance is None
        assert all(found[str(i)].growth_group == found[str(i % 8)].growth_group and found[str(i)].distance < 0.5 for i in range(240))
        seen.add(tuple(found[str(i)].growth_group for i in range(8)))
    assert len(seen) == 1 and sorted(*seen) == list(range(1, 9))


def test_fewer_profiles_than_groups(spark):
    def groups(*changes):
        rows = [(str(i), "t", "b", "zł", c) for i, c in enumerate(changes)]
        found = profiles.similar_growth_groups(spark.createDataFrame(rows, f"{SERIES_DDL}, profile ARRAY<DOUBLE>"))
        return [tuple(r)[4:] for r in sorted(found.collect())]

    assert groups([1.0, 2.0], [3.0, 1.0], [1.0, 2.0]) == [(1, 0.0), (2, 0.0), (1, 0.0)]
    assert groups([1.0, 2.0], None) == [(1, 0.0), (None, None)]
    assert groups(None) == [(None, None)]
    assert groups() == []


PLACE_DDL = "region STRING, area STRING, place STRING"


def match(spark, entries, known):
    entries = spark.createDataFrame([(i, *e) for i, e in enumerate(entries)], f"id INT, {PLACE_DDL}")
    known = spark.createDataFrame([(f"T{i}", *k) for i, k in enumerate(known)], f"territory STRING, {PLACE_DDL}")
    return [r.territory for r in sorted(places.match_places(entries, known, "id").collect())]


def test_places_are_matched_once_and_by_all_their_names(spark):
    known = [("R1", "Łęg", "Żółwin"), ("R1", "Łęg", "Żółwino"), ("R1", None, "Bór"), ("R2", "Łęg", "Żółwin"), ("R1", "Łęg", None)]
    assert match(spark, [("R1", "LEG", "ZOWIN"), ("R1", "LEG", "ZOWINO"), ("R1", None, "BOR"), ("R1", "LEG", "BOR"), ("R1", "LEG", None)],
                 known) == ["T0", "T1", "T2", None, None]
    # More entries of one name than places: each place is given once, also to names that are only near.
    assert match(spark, [("R1", "LEG", "ZOLWIN")] * 3, known) == ["T0", "T1", None]
    assert match(spark, [], known) == [] and match(spark, [("R1", "LEG", "X")], []) == [None]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choices("AB", k=rng.randint(0, 6))) for _ in range(90)})
    table = spark.createDataFrame([("w", 1, n) for n in names], "_where STRING, _copy INT, _name STRING")
    found = {(r["_entry"], r["_place"]) for r in places.similar_names(table, table).collect()}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        cuts = {long[:i] + long[i + 1:] for i in range(len(long))}
        return a == b or short in cuts or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)

    assert found == {(a, b) for a in names for b in names if near(a, b)}
