"""Jobs over the current table: annual summaries, year comparisons, changes and trends.

Every job reads the tables of ``folder`` and returns a lazy DataFrame; doubles are
reported to six decimals. Each ``*_SQL`` constant states the same result in DuckDB
SQL over views named like the tables, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS
from seriesflow.operators import comparisons, current as current_ops, summaries, trends
from seriesflow.operators.numbered import SERIES_NUMBER
from seriesflow.plans import inputs
from seriesflow.plans.inputs import ANNUAL_MEANS_SQL, CLEAN_LINES_SQL, CURRENT_VALUES_SQL
from seriesflow.plans.workspace import rounded
from seriesflow.sources.tables import read_table

K = ", ".join(SERIES_KEYS)


def latest_year(spark: SparkSession, folder: str) -> DataFrame:
    """Latest year of each series and the number of months it has in that year."""
    return inputs.per_series(spark, folder, summaries.latest_year)


LATEST_YEAR_SQL = f"""WITH {CURRENT_VALUES_SQL}
SELECT {K}, max(year) AS latest_year, count(*) FILTER (WHERE year = ly) AS n_months
FROM (SELECT *, max(year) OVER (PARTITION BY {K}) AS ly FROM current) GROUP BY ALL"""


def annual_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of the monthly values per series and year."""
    return rounded(inputs.annual_means(spark, folder))


ANNUAL_MEAN_SQL = f"""WITH {ANNUAL_MEANS_SQL}
SELECT {K}, year, round(mean_value, 6) AS mean_value, n_values FROM annual"""


def annual_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of the monthly values per series and year."""
    return rounded(summaries.annual_median(inputs.current_values(spark, folder)))


ANNUAL_MEDIAN_SQL = f"""WITH {CURRENT_VALUES_SQL}
SELECT {K}, year, round(median(value), 6) AS median_value FROM current GROUP BY ALL"""


def latest_year_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each series in its own latest year."""
    return comparisons.latest_year_rows(inputs.current_values(spark, folder))


LATEST_YEAR_ROWS_SQL = f"""WITH {CURRENT_VALUES_SQL}
SELECT {K}, year, month, value FROM (
  SELECT *, max(year) OVER (PARTITION BY {K}) AS ly FROM current) WHERE year = ly"""


def previous_year_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each series in the year before its latest year."""
    return comparisons.previous_year_rows(inputs.current_values(spark, folder))


PREVIOUS_YEAR_ROWS_SQL = f"""WITH {CURRENT_VALUES_SQL}
SELECT {K}, year, month, value FROM (
  SELECT *, max(year) OVER (PARTITION BY {K}) AS ly FROM current) WHERE year = ly - 1"""


def monthly_mean_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per month of each series' latest year over all clean lines, revisions included."""
    latest = summaries.monthly_mean_latest(inputs.numbered_lines(spark, folder), SERIES_NUMBER)
    return rounded(inputs.with_names(spark, folder, latest))


MONTHLY_MEAN_LATEST_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT {K}, year, month, round(avg(value), 6) AS mean_value, count(*) AS n_rows FROM (
  SELECT *, max(year) OVER (PARTITION BY {K}) AS ly FROM clean WHERE month IS NOT NULL)
WHERE year = ly GROUP BY ALL"""

_PAIRS_SQL = f""",
marked AS (SELECT *, max(year) OVER (PARTITION BY {K}) AS ly FROM current),
pairs AS (
  SELECT {K}, month, max(ly) AS year,
         max(value) FILTER (WHERE year = ly) AS cur, max(value) FILTER (WHERE year = ly - 1) AS prev
  FROM marked WHERE year IN (ly, ly - 1) GROUP BY ALL
  HAVING count(*) FILTER (WHERE year = ly) > 0 AND count(*) FILTER (WHERE year = ly - 1) > 0
)"""


def common_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months present in both the latest year and the year before, per series."""
    return comparisons.common_months(inputs.current_values(spark, folder))


COMMON_MONTHS_SQL = f"""WITH {CURRENT_VALUES_SQL}{_PAIRS_SQL}
SELECT {K}, month FROM pairs"""


def common_month_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of comparable months per series, zero when none."""
    return comparisons.common_month_count(inputs.current_values(spark, folder))


COMMON_MONTH_COUNT_SQL = f"""WITH {CURRENT_VALUES_SQL}{_PAIRS_SQL}
SELECT s.variable, s.territory, s.breakdown, s.unit, count(p.month) AS months
FROM (SELECT DISTINCT {K} FROM current) s
LEFT JOIN pairs p USING ({K}) GROUP BY ALL"""


def yoy_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Latest year against the year before, month by month, with growth and label."""
    return rounded(comparisons.yoy_monthly_growth(inputs.current_values(spark, folder)))


YOY_MONTHLY_GROWTH_SQL = f"""WITH {CURRENT_VALUES_SQL}{_PAIRS_SQL},
g AS (SELECT *, CASE WHEN prev <> 0 THEN (cur - prev) / prev * 100 END AS growth_pct FROM pairs)
SELECT {K}, year, month, round(cur, 6) AS current_value, round(prev, 6) AS previous_value,
       round(growth_pct, 6) AS growth_pct, printf('%.2f%%', growth_pct) AS growth_label
FROM g"""


def order_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' annual means numbered in ascending year order, sorted."""
    annual = inputs.annual_means(spark, folder).drop("n_values")
    return rounded(summaries.order_by_period(annual))


ORDER_BY_PERIOD_SQL = f"""WITH {ANNUAL_MEANS_SQL}
SELECT {K}, year, round(mean_value, 6) AS mean_value,
       CAST(row_number() OVER (PARTITION BY {K} ORDER BY year) AS INTEGER) AS position
FROM annual ORDER BY {K}, year"""


def compare_years(spark: SparkSession, folder: str, year: int = 2024, base_year: int = 2020) -> DataFrame:
    """Month-by-month growth of ``year`` against ``base_year`` for every series."""
    return rounded(comparisons.compare_years(inputs.current_values(spark, folder), year, base_year))


COMPARE_YEARS_SQL = f"""WITH {CURRENT_VALUES_SQL},
p AS (
  SELECT {K}, month, max(value) FILTER (WHERE year = 2024) AS v, max(value) FILTER (WHERE year = 2020) AS b
  FROM current WHERE year IN (2024, 2020) GROUP BY ALL
  HAVING count(*) FILTER (WHERE year = 2024) > 0 AND count(*) FILTER (WHERE year = 2020) > 0
)
SELECT {K}, month, round(v, 6) AS value, round(b, 6) AS base_value,
       round(CASE WHEN b <> 0 THEN (v - b) / b * 100 END, 6) AS growth_pct FROM p"""


def annual_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of each series' annual mean against the year before."""
    return rounded(trends.annual_change(inputs.annual_means(spark, folder)))


_CHANGE_SQL = f""",
chg AS (
  SELECT {K}, year, mean_value,
         CASE WHEN lag(year) OVER w = year - 1 THEN lag(mean_value) OVER w END AS prev
  FROM annual WINDOW w AS (PARTITION BY {K} ORDER BY year)
),
change AS (SELECT {K}, year, CASE WHEN prev <> 0 THEN (mean_value - prev) / prev * 100 END AS change_pct FROM chg)"""

ANNUAL_CHANGE_SQL = f"""WITH {ANNUAL_MEANS_SQL}{_CHANGE_SQL}
SELECT {K}, year, round(change_pct, 6) AS change_pct FROM change"""


def wage_growth_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Annual change of each variable's mean over series, split into regional contributions."""
    return rounded(trends.growth_decomposition(inputs.annual_means(spark, folder)))


WAGE_GROWTH_DECOMPOSITION_SQL = f"""WITH {ANNUAL_MEANS_SQL},
r AS (SELECT variable, unit, year, substr(territory, 1, 4) AS region, sum(mean_value) AS s, count(*) AS n
      FROM annual WHERE mean_value IS NOT NULL GROUP BY ALL),
t AS (SELECT variable, unit, year, sum(mean_value) AS ts, count(*) AS tn
      FROM annual WHERE mean_value IS NOT NULL GROUP BY ALL),
p AS (SELECT coalesce(c.variable, q.variable) AS variable, coalesce(c.unit, q.unit) AS unit,
             coalesce(c.year, q.year + 1) AS year, coalesce(c.region, q.region) AS region,
             c.s, c.n, q.s AS ps
      FROM r c FULL OUTER JOIN r q ON q.variable = c.variable AND q.unit = c.unit
        AND q.year + 1 = c.year AND q.region = c.region)
SELECT p.variable, p.unit, p.year, p.region,
       round(coalesce(p.n, 0) / cur.tn, 6) AS share,
       round(p.s / p.n, 6) AS region_mean,
       round(CASE WHEN pt.ts <> 0 THEN (coalesce(p.s, 0) / cur.tn - coalesce(p.ps, 0) / pt.tn)
                                       / (pt.ts / pt.tn) * 100 END, 6) AS contribution_pct,
       round(CASE WHEN pt.ts <> 0 THEN (cur.ts / cur.tn - pt.ts / pt.tn) / (pt.ts / pt.tn) * 100 END, 6)
         AS total_change_pct
FROM p JOIN t cur ON cur.variable = p.variable AND cur.unit = p.unit AND cur.year = p.year
       JOIN t pt ON pt.variable = p.variable AND pt.unit = p.unit AND pt.year + 1 = p.year"""


def annual_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of each series' annual means, with R² and direction."""
    return rounded(trends.annual_trend(inputs.annual_means(spark, folder)))


_FIT_SQL = f""",
fit AS (
  SELECT {K}, count(*) AS n, regr_slope(mean_value, year) AS s, regr_r2(mean_value, year) AS r2,
         regr_intercept(mean_value, year) AS i, max(year) AS last_year,
         var_pop(year) AS vx, var_pop(mean_value) AS vy
  FROM annual WHERE mean_value IS NOT NULL GROUP BY ALL
),
okfit AS (SELECT *, n >= 2 AND vx > 0 AND vy > 0 AS ok FROM fit)"""

ANNUAL_TREND_SQL = f"""WITH {ANNUAL_MEANS_SQL}{_FIT_SQL}
SELECT {K}, n, round(CASE WHEN ok THEN s END, 6) AS slope, round(CASE WHEN ok THEN r2 END, 6) AS r2,
       CASE WHEN NOT ok THEN NULL WHEN s > 0 THEN 'rising' WHEN s < 0 THEN 'falling' ELSE 'flat' END AS direction
FROM okfit"""


def trend_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' trend line extended to the year after its last fitted year."""
    return rounded(trends.trend_projection(inputs.annual_means(spark, folder)))


TREND_PROJECTION_SQL = f"""WITH {ANNUAL_MEANS_SQL}{_FIT_SQL}
SELECT {K}, last_year + 1 AS year, round(i + s * (last_year + 1), 6) AS projected_mean
FROM okfit WHERE ok"""


def indicator_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each series' annual change with each national indicator."""
    change = trends.annual_change(inputs.annual_means(spark, folder))
    indicators = read_table(spark, folder, "indicator_obs")
    return rounded(trends.indicator_correlation(change, indicators))


INDICATOR_CORRELATION_SQL = f"""WITH {ANNUAL_MEANS_SQL}{_CHANGE_SQL},
pairs AS (
  SELECT c.variable, c.territory, c.breakdown, c.unit, i.indicator, c.change_pct AS y, i.value AS x
  FROM change c JOIN indicator_obs i ON i.year = c.year
  WHERE c.change_pct IS NOT NULL AND i.territory = 'TR00' AND i.value IS NOT NULL
)
SELECT {K}, indicator, count(*) AS pairs,
       round(CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
                  THEN covar_samp(y, x) / sqrt(var_samp(x) * var_samp(y)) END, 6) AS correlation
FROM pairs GROUP BY ALL"""


def lookup_first(spark: SparkSession, folder: str) -> DataFrame:
    """First current row of the national enterprise-sector wage, by breakdown and period."""
    return rounded(current_ops.lookup_first(
        inputs.current_values(spark, folder), ["breakdown", "year", "month"],
        variable="average monthly gross wage – enterprise sector", territory="TR00", unit="zł"))


LOOKUP_FIRST_SQL = f"""WITH {CURRENT_VALUES_SQL}
SELECT {K}, year, month, round(value, 6) AS value, release_id, line_no FROM current
WHERE variable = 'average monthly gross wage – enterprise sector' AND territory = 'TR00' AND unit = 'zł'
ORDER BY breakdown, year, month LIMIT 1"""


def series_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Months present, with a value and missing per series and year."""
    return summaries.series_completeness(inputs.current_values(spark, folder))


SERIES_COMPLETENESS_SQL = f"""WITH {CURRENT_VALUES_SQL}
SELECT {K}, year, count(*) AS months_present, count(value) AS months_with_value,
       12 - count(*) AS months_missing, count(value) = 12 AS complete
FROM current GROUP BY ALL"""


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing months inside each series' own span."""
    return inputs.per_series(spark, folder, summaries.series_gaps)


SERIES_GAPS_SQL = f"""WITH {CURRENT_VALUES_SQL},
span AS (SELECT {K}, min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM current GROUP BY ALL),
allm AS (SELECT {K}, unnest(range(lo, hi + 1)) AS m FROM span)
SELECT {K}, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month FROM allm a
WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.variable = a.variable AND c.territory = a.territory
  AND c.breakdown = a.breakdown AND c.unit = a.unit AND c.year * 12 + c.month - 1 = a.m)"""


def yoy_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Every month against the same month a year earlier, for all years."""
    return rounded(comparisons.yoy_all_months(inputs.current_values(spark, folder)))


YOY_ALL_MONTHS_SQL = f"""WITH {CURRENT_VALUES_SQL}
SELECT c.variable, c.territory, c.breakdown, c.unit, c.year, c.month, round(c.value, 6) AS value,
       round(p.value, 6) AS previous_value,
       round(CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value * 100 END, 6) AS growth_pct
FROM current c JOIN current p ON p.variable = c.variable AND p.territory = c.territory
  AND p.breakdown = c.breakdown AND p.unit = c.unit AND p.month = c.month AND p.year = c.year - 1"""


def moving_average_12m(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month mean of each series."""
    return rounded(summaries.moving_average_12m(inputs.current_values(spark, folder)))


MOVING_AVERAGE_12M_SQL = f"""WITH {CURRENT_VALUES_SQL}
SELECT {K}, year, month, round(CASE WHEN count(value) OVER w >= 12 THEN avg(value) OVER w END, 6) AS ma12,
       count(value) OVER w AS n
FROM current
WINDOW w AS (PARTITION BY {K} ORDER BY year * 12 + month RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""


def columns(df: DataFrame, names) -> DataFrame:
    """``df`` with exactly ``names`` in that order."""
    return df.select(*[F.col(n) for n in names])
