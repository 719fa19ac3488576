"""Hot groups: one group of copies holding a third of all lines, checked by brute force.

The lines are made up for the test: a few series, several releases revising the
same periods, odd values, and one line copied many times.
"""

import datetime

from seriesflow.operators import cleaning, current as current_ops

LINE_DDL = ("release_id BIGINT, line_no INT, variable STRING, territory STRING, breakdown STRING, "
            "unit STRING, year INT, month INT, value STRING, loaded_at TIMESTAMP_NTZ")
RELEASE_DDL = "release_id BIGINT, loaded_at TIMESTAMP_NTZ, kind STRING"


def _lines():
    t = datetime.datetime(2024, 1, 1)
    rows = []
    for rel in (1, 2, 3):
        for s, (terr, brk) in enumerate([("TR00", "a"), (" TR01 ", "a"), ("TR01", "b")]):
            for m in range(1, 13):
                value = f"{1000 + rel * 10 + s},{m}" if (rel + m) % 5 else ("NA" if m % 2 else "1.5")
                rows.append((rel, s * 100 + m, "wage", terr, brk, "zl", 2023, m, value, t))
    hot = (2, 500, "wage", " TR01 ", "a", "zl", 2023, 5, "4321,5", t)   # the period again, later line
    rows += [hot] * (len(rows) // 2)          # one group of copies: a third of all lines
    rows.append((3, 999, "wage", "TR00", "a", "zl", 2023, None, "7", t))   # no month
    rows.append((3, 998, "wage", "TR00", "a", "zl", None, 1, "7", t))      # no year
    return rows


def _releases():
    # release 3 landed before release 2: landing time, not release_id, orders them
    return [(1, datetime.datetime(2024, 1, 1), "history"), (2, datetime.datetime(2024, 3, 1), "monthly"),
            (3, datetime.datetime(2024, 2, 1), "monthly")]


def _number(text):
    t = None if text is None else text.strip()
    if t is None or t in ("", "NA", "NaN"):
        return True, None
    body = t[1:] if t.startswith("-") else t
    parts = body.split(",")
    ok = 1 <= len(parts) <= 2 and all(p.isdigit() and p.isascii() for p in parts)
    return ok, (float(t.replace(",", ".")) if ok else None)


def _brute_current(lines, releases):
    landed = {r: at for r, at, _ in releases}
    best = {}
    for rel, line_no, var, terr, brk, unit, year, month, value, _ in set(lines):
        ok, number = _number(value)
        if year is None or month is None or not (1 <= month <= 12) or not ok:
            continue
        key = (var, terr.strip(), brk, unit, year, month)
        order = (landed[rel], rel, line_no)
        if key not in best or order > best[key][0]:
            best[key] = (order, number)
    return sorted((*k, v, o[1], o[2]) for k, (o, v) in best.items())


def test_current_values_with_a_hot_copy_group(spark):
    lines, releases = _lines(), _releases()
    assert len({(r[0], r[1]) for r in lines}) == len(set(lines))   # equal line ids are copies
    wage_obs = spark.createDataFrame(lines, LINE_DDL)
    rel = spark.createDataFrame(releases, RELEASE_DDL)
    clean = cleaning.clean_lines(cleaning.validated_lines(wage_obs, dedupe=False))
    got = sorted(tuple(r) for r in current_ops.current_values(clean, rel).collect())
    assert got == _brute_current(lines, releases)


def test_distinct_lines_and_key_audit_with_a_hot_copy_group(spark):
    lines = _lines()
    wage_obs = spark.createDataFrame(lines, LINE_DDL)
    assert cleaning.validated_lines(wage_obs).count() == len(set(lines))
    audit = {(r["territory"], r["year"], r["month"]): (r["count"], r["releases"])
             for r in cleaning.key_violations(wage_obs).collect() if r["breakdown"] == "a"}
    hot_copies = sum(1 for r in lines if r[1] == 500 and r[0] == 2)
    # (TR01, a, 2023-05): once by releases 1 and 3, by release 2 once plus the hot copies
    assert audit[("TR01", 2023, 5)] == (hot_copies + 3, 3)


def test_only_lines_with_a_repeated_number_are_marked(spark):
    """Made-up lines sent once to four times, two that differ under one number, and two without a number."""
    t = datetime.datetime(2024, 1, 1)
    rows = [(1, n, "wage", "TR00", "a", "zl", 2023, 1, str(n), t) for n in range(200) for _ in range(1 + (n in (7, 70, 190)) + 2 * (n in (70, 130)))]
    rows += [(2, 5, "wage", "TR00", "a", "zl", 2023, 1, value, t) for value in "12"]
    rows += [(2, None, "wage", "TR00", "a", "zl", 2023, 1, "3", t)] * 2
    wage_obs = spark.createDataFrame(rows, LINE_DDL)
    assert sorted(map(str, cleaning.distinct_lines(wage_obs).collect())) == sorted(map(str, wage_obs.distinct().collect()))
    marked = {r["_block"]: r["_repeated"] for r in cleaning.repeated_line_numbers(wage_obs.where("line_no < 128 or release_id = 2")).collect()}
    assert len(marked) == 3 and 1 << 7 in marked.values() and 1 << 5 in marked.values()


def test_release_changes_send_no_names(spark):
    """Periods are told apart, also where a key is null, without shuffling their names."""
    t = datetime.datetime(2024, 1, 1)
    rows = [(1, 1, "wage", "TR00", None, "a", 2023, 1, "1", t), (2, 1, "wage", "TR00", "a", None, 2023, 1, "1", t),
            (2, 2, "wage", "TR00", None, "a", 2023, 1, "2", t), (3, 1, "wage", "TR00", None, "a", 2023, 1, "1", t),
            (3, 1, "wage", "TR00", None, "a", 2023, 1, "1", t)]   # made up; the last line twice
    clean = cleaning.clean_lines(cleaning.validate_rows(spark.createDataFrame(rows, LINE_DDL)))
    changes = current_ops.release_changes(clean, spark.createDataFrame(_releases(), RELEASE_DDL))
    # Release 3 landed before release 2.
    assert sorted(map(tuple, changes.collect())) == [(2, 1, 1, 0), (3, 0, 0, 1)]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "variable" in line]


def test_many_repeated_lines_do_not_shuffle_the_others(spark):
    """Two million made-up lines, all sent twice."""
    lines = spark.range(2_200_000).selectExpr("id AS release_id", "1 AS line_no", "explode(array('a', 'a')) AS value")
    plan = cleaning.distinct_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
