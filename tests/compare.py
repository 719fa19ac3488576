"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("wage_obs", "releases", "price_obs", "indicator_obs", "territories")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # First to more places, so that values half-way between two don't depend on their last bits.
        return round(round(v, places + 4), places) + 0.0
    if isinstance(v, bool):
        return v
    return v


def as_multiset(rows, places=4):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(df, folder, sql, places=4):
    """The Spark DataFrame and the SQL give the same columns and the same rows.

    Doubles are compared after rounding to ``places`` decimals; row order is ignored.
    """
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = as_multiset(got, places), as_multiset(expected, places)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")


def rank_distance(sorted_vals, x, eps=1e-9):
    """Distance from the middle rank (n - 1) / 2 to the rank span of ``x`` among the values.

    A value in the list spans the positions of its copies; a value between two
    neighbours sits half-way between their positions.
    """
    below = sum(1 for v in sorted_vals if v < x - eps)
    at_most = sum(1 for v in sorted_vals if v <= x + eps)
    lo, hi = (below, at_most - 1) if at_most > below else (below - 0.5, below - 0.5)
    middle = (len(sorted_vals) - 1) / 2
    return max(0.0, lo - middle, middle - hi)
