"""Per-series summaries by year and month: means, medians, coverage and smoothing.

Inputs are one row per series and month (the current table) unless stated, so a
series holds at most one row per month and per-series windows stay small. Inputs
of raw lines are first reduced per period with partial aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS
from seriesflow.functions import month_index


def latest_year(current: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Greatest year of each series (null values included) and its number of months."""
    per_year = current.groupBy(*keys, "year").agg(F.count("*").alias("n"))
    return per_year.groupBy(*keys).agg(
        F.max("year").alias("latest_year"), F.max_by("n", "year").alias("n_months"))


def annual_mean(current: DataFrame, keys=SERIES_KEYS, value="value") -> DataFrame:
    """Unweighted mean of the non-null monthly values per series and year.

    A partial year is averaged over the months it has; a year whose values are all
    null keeps a row with a null mean.
    """
    return current.groupBy(*keys, "year").agg(
        F.avg(value).alias("mean_value"), F.count(value).alias("n_values"))


def annual_median(current: DataFrame, keys=SERIES_KEYS, value="value") -> DataFrame:
    """Exact median of the non-null monthly values per series and year.

    An even count averages the two middle values. A group holds at most twelve
    values, so the exact aggregate's buffer stays small at any data size.
    """
    return current.groupBy(*keys, "year").agg(F.median(value).alias("median_value"))


def monthly_mean_latest(clean: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Mean per month of each series' latest year over all lines, revisions included.

    Lines are first summed per period (map-side, before the shuffle); the latest
    year is then found on one row per period, so a period sent many times costs no
    more than one row per task.
    """
    per_period = (clean.where(F.col("month").isNotNull())
                  .groupBy(*keys, "year", "month")
                  .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"),
                       F.count("*").alias("n_rows")))
    latest = F.max("year").over(Window.partitionBy(*keys))
    rows = per_period.withColumn("_latest", latest).where(F.col("year") == F.col("_latest"))
    return rows.select(*keys, "year", "month",
                       F.try_divide(F.col("_sum"), F.col("_n")).alias("mean_value"), "n_rows")


def order_by_period(annual: DataFrame, keys=SERIES_KEYS, period="year") -> DataFrame:
    """Numbers each series' rows 1, 2, ... in ascending period and sorts the output."""
    w = Window.partitionBy(*keys).orderBy(period)
    return annual.withColumn("position", F.row_number().over(w)).orderBy(*keys, period)


def series_completeness(current: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Months present, with a value and missing per series and year; complete = 12 values."""
    return (current.groupBy(*keys, "year")
            .agg(F.count("*").alias("months_present"), F.count("value").alias("months_with_value"))
            .withColumn("months_missing", F.lit(12) - F.col("months_present"))
            .withColumn("complete", F.col("months_with_value") == 12))


def series_gaps(current: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Months without a row between each series' first and last month.

    A year is one row with a bit per present month. It lists its absent months from its first
    one up to the first month of the series' next year. Output grows with the number of gaps only.
    """
    years = current.groupBy(*keys, "year").agg(
        F.min("month").alias("_from"), F.max("month").alias("_to"), F.bit_or(F.expr("shiftleft(1, month)")).alias("_present"))
    first, last = month_index(month="_from"), month_index(month="_to")
    w = Window.partitionBy(*keys).orderBy("year")
    following = month_index(F.lead("year").over(w), F.lead("_from").over(w))
    rows = years.withColumn("_end", F.coalesce(following, last + 1) - 1)
    absent = F.filter(F.sequence(first, F.col("_end")), lambda m: F.when(m > last, True).otherwise(
        F.call_function("bit_get", "_present", m - month_index(month=F.lit(0))) == 0))
    gaps = rows.select(*keys, F.explode(absent).alias("_g"))
    return gaps.select(*keys, F.floor(F.col("_g") / 12).cast("int").alias("year"),
                       (F.col("_g") % 12 + 1).cast("int").alias("month"))


def moving_average_12m(current: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Trailing twelve-calendar-month mean; null until twelve values are present."""
    w = Window.partitionBy(*keys).orderBy(month_index()).rangeBetween(-11, 0)
    n = F.count("value").over(w)
    return current.select(*keys, "year", "month",
                          F.when(n >= 12, F.avg("value").over(w)).alias("ma12"),
                          n.alias("n"))
