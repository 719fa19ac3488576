"""The shared inputs of the jobs: validated lines, clean lines, current values, indexes.

Each function builds a lazy DataFrame from the tables of a data folder; nothing is
computed until a job acts on the result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seriesflow.functions import stripped
from seriesflow.operators import cleaning, current, numbered, summaries
from seriesflow.operators.prices import NATIONAL_CPI_VARIABLE, NATIONAL_TERRITORY, index_series
from seriesflow.sources.tables import read_table


def validated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validated_lines(read_table(spark, folder, "wage_obs"))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lines(validated_lines(spark, folder))


def releases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "releases")


def unmerged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines for a merge by latest release; copies of a line cannot change which line
    is latest, so the distinct step is skipped and only the columns needed are read."""
    return cleaning.clean_lines(cleaning.validated_lines(read_table(spark, folder, "wage_obs"), dedupe=False))


def current_values(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_values(unmerged_lines(spark, folder), releases(spark, folder))


def current_values_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The current values for results that take them row by row or year by year."""
    return current.current_values_by_year(unmerged_lines(spark, folder), releases(spark, folder))


def per_series(spark: SparkSession, folder: str, operator: Callable[..., DataFrame], together: bool = False) -> DataFrame:
    """``operator(current, keys)`` over the current values, for operators that work series by series.

    The operator sees each series under a number, so its shuffles carry no names; its result
    has the names again. ``together``: it uses the values more than once.
    """
    months = numbered.current_months(unmerged_lines(spark, folder), releases(spark, folder), together=together)
    return with_names(spark, folder, operator(months, numbered.SERIES_NUMBER))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines, each once, with the number of their series."""
    return numbered.with_series_number(clean_lines(spark, folder))


def with_names(spark: SparkSession, folder: str, result: DataFrame) -> DataFrame:
    """``result`` with names in place of the numbers of its series."""
    return numbered.with_names(result, read_table(spark, folder, "wage_obs").withColumn("territory", stripped("territory")))


def annual_means(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.annual_mean(current_values(spark, folder))


def annual_index(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.annual_index_mean(read_table(spark, folder, "price_obs"))


def national_index(spark: SparkSession, folder: str) -> DataFrame:
    """(year, index_value) of the national consumer price index."""
    return index_series(annual_index(spark, folder), NATIONAL_CPI_VARIABLE,
                        NATIONAL_TERRITORY).drop("territory")


# Reference SQL (DuckDB) for the same inputs, over views named like the tables.
VALIDATED_LINES_SQL = """
validated AS (
  SELECT release_id, line_no, variable, trim(territory) AS territory, breakdown, unit, year, month,
         CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(,[0-9]+)?')
              THEN CAST(replace(trim(value), ',', '.') AS DOUBLE) END AS value,
         loaded_at, territory AS territory_landed, value AS value_landed,
         CASE WHEN year IS NULL THEN 'year'
              WHEN month IS NOT NULL AND (month < 1 OR month > 12) THEN 'month'
              WHEN NOT (value IS NULL OR trim(value) IN ('', 'NA', 'NaN')
                        OR regexp_full_match(trim(value), '-?[0-9]+(,[0-9]+)?')) THEN 'value'
         END AS reason
  FROM (SELECT DISTINCT * FROM wage_obs)
)"""

CLEAN_LINES_SQL = VALIDATED_LINES_SQL + """,
clean AS (
  SELECT release_id, line_no, variable, territory, breakdown, unit, year, month, value, loaded_at
  FROM validated WHERE reason IS NULL
)"""

CURRENT_VALUES_SQL = CLEAN_LINES_SQL + """,
current AS (
  SELECT variable, territory, breakdown, unit, year, month, value, release_id, line_no FROM (
    SELECT c.variable, c.territory, c.breakdown, c.unit, c.year, c.month, c.value, c.release_id, c.line_no,
           row_number() OVER (PARTITION BY c.variable, c.territory, c.breakdown, c.unit, c.year, c.month
                              ORDER BY r.loaded_at DESC, c.release_id DESC, c.line_no DESC) AS rn
    FROM clean c JOIN releases r ON r.release_id = c.release_id
    WHERE c.month IS NOT NULL)
  WHERE rn = 1
)"""

ANNUAL_MEANS_SQL = CURRENT_VALUES_SQL + """,
annual AS (
  SELECT variable, territory, breakdown, unit, year, avg(value) AS mean_value, count(value) AS n_values
  FROM current GROUP BY ALL
)"""

ANNUAL_INDEX_SQL = """
annual_index AS (
  SELECT variable, territory, year,
         avg(CASE WHEN regexp_full_match(trim(index_value), '-?[0-9]+(,[0-9]+)?')
                  THEN CAST(replace(trim(index_value), ',', '.') AS DOUBLE) END) AS index,
         count(CASE WHEN regexp_full_match(trim(index_value), '-?[0-9]+(,[0-9]+)?') THEN 1 END) AS n
  FROM price_obs
  WHERE lower(trim(basis)) = 'previous year = 100'
    AND (index_value IS NULL OR trim(index_value) IN ('', 'NA', 'NaN')
         OR regexp_full_match(trim(index_value), '-?[0-9]+(,[0-9]+)?'))
  GROUP BY ALL
),
national AS (
  SELECT year, index AS index_value FROM annual_index
  WHERE variable = 'consumer goods and services – total' AND territory = 'TR00'
)"""
