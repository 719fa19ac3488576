"""Seasonal adjustment and short-term forecasts of monthly series.

Classical multiplicative decomposition: the trend is a centred 2x12 moving average,
each calendar month's seasonal factor is the mean ratio of value to trend over the
years, normalised so a series' twelve factors average 1, and the adjusted value is
value / factor. Forecasts extend a least-squares line through the seasonally adjusted
history, in which older months weigh less, and put the seasonal factors back. Every step is a window or a
grouping keyed by series, so it runs on the series partitioning without a shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS
from seriesflow.functions import month_index, safe_ratio
from seriesflow.operators.comparisons import yoy_all_months

# Months after which a value counts half as much in the forecast line.
FORECAST_HALF_LIFE = 12
FORECAST_HORIZON = 12


def centred_trend(current: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Adds ``_m`` (month index) and ``trend``, the centred 2x12 moving average.

    The trend needs all thirteen months around a month to have values; it is null
    otherwise (in particular in the first and last six months of a series).
    """
    rows = current.withColumn("_m", month_index())
    by_month = Window.partitionBy(*keys).orderBy("_m")
    inner = by_month.rangeBetween(-5, 5)
    v = F.col("value")
    before = F.max(v).over(by_month.rangeBetween(-6, -6))
    after = F.max(v).over(by_month.rangeBetween(6, 6))
    full = (F.count(v).over(inner) == 11) & before.isNotNull() & after.isNotNull()
    trend = F.when(full, (F.sum(v).over(inner) + (before + after) / 2) / 12)
    return rows.withColumn("trend", trend)


def seasonal_factors(with_trend: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Normalised seasonal factor per series and calendar month (K, month, factor)."""
    ratios = with_trend.withColumn("_ratio", safe_ratio("value", "trend"))
    raw = ratios.groupBy(*keys, "month").agg(F.avg("_ratio").alias("_raw"))
    series = Window.partitionBy(*keys)
    complete = F.count("_raw").over(series) == 12
    factor = F.when(complete, safe_ratio(F.col("_raw"), F.avg("_raw").over(series)))
    return raw.select(*keys, "month", factor.alias("seasonal_factor"))


def factors_by_month():
    """Aggregate of a series' seasonal factors, January's first."""
    return F.array(*[F.max(F.when(F.col("month") == m, F.col("seasonal_factor"))) for m in range(1, 13)]).alias("_factors")


def seasonal_adjustment(current: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Monthly values with trend, seasonal factor and seasonally adjusted value.

    A series gets factors only when every calendar month has at least one ratio to
    the trend; otherwise its factors and adjusted values are null.
    """
    keys = list(keys)
    with_trend = centred_trend(current, keys)
    # One row per series, so that the join needs no shuffle by month.
    factors = seasonal_factors(with_trend, keys).groupBy(*keys).agg(factors_by_month())
    out = with_trend.join(factors, keys, "left").withColumn("seasonal_factor", F.get("_factors", F.col("month") - 1))
    return out.select(*keys, "year", "month", "value", "trend", "seasonal_factor",
                      safe_ratio("value", "seasonal_factor").alias("adjusted_value"))


def wage_forecast(current: DataFrame, keys=SERIES_KEYS, horizon: int = FORECAST_HORIZON,
                  half_life: int = FORECAST_HALF_LIFE) -> DataFrame:
    """Forecasts of the next ``horizon`` months after each series' last month.

    A least-squares line is fitted to all seasonally adjusted values (raw values where
    the series has no seasonal factors), each weighing half as much as one ``half_life``
    months later, and re-seasonalised with the month's factor. Series with fewer than
    two values get no forecast.
    """
    keys = list(keys)
    adjusted = seasonal_adjustment(current, keys).withColumn("_m", month_index())
    adjusted = adjusted.withColumn("_last", F.max("_m").over(Window.partitionBy(*keys)))
    y = F.coalesce(F.col("adjusted_value"), F.col("value"))
    x = (F.col("_m") - F.col("_last")).cast("double")
    w = F.pow(F.lit(0.5), -x / half_life)
    sums = adjusted.where(y.isNotNull()).groupBy(*keys).agg(
        F.max("_last").alias("_last"), F.count("*").alias("_n"), F.sum(w).alias("_w"), F.sum(w * x).alias("_wx"),
        F.sum(w * y).alias("_wy"), F.sum(w * x * x).alias("_wxx"), F.sum(w * x * y).alias("_wxy"),
        factors_by_month(),
    ).where(F.col("_n") >= 2)
    slope = F.coalesce(F.try_divide(F.col("_w") * F.col("_wxy") - F.col("_wx") * F.col("_wy"),
                                    F.col("_w") * F.col("_wxx") - F.col("_wx") * F.col("_wx")), F.lit(0.0))
    # The line's level in the last month.
    level = (F.col("_wy") - slope * F.col("_wx")) / F.col("_w")
    steps = sums.select(*keys, "_last", "_factors", slope.alias("_b"), level.alias("_a"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    target = F.col("_last") + F.col("horizon")
    out = steps.select(*keys, "horizon", "_factors", (F.col("_a") + F.col("_b") * F.col("horizon")).alias("_level"),
                         F.floor(target / 12).cast("int").alias("year"),
                         (target % 12 + 1).cast("int").alias("month"))
    forecast = F.col("_level") * F.coalesce(F.get("_factors", F.col("month") - 1), F.lit(1.0))
    return out.select(*keys, "year", "month", "horizon", forecast.alias("forecast"))


def forecast_backtest(current: DataFrame, last_year: int, last_month: int, keys=SERIES_KEYS) -> DataFrame:
    """Forecasts for the year after a month, made without it, beside what came and a naive guess.

    One row per series and month that has a value in that year and one a year earlier, which
    is the naive guess. Series may end up to a year before the last month, so forecasts reach
    two years ahead.
    """
    period = [*keys, "year", "month"]
    ahead = (F.col("year") - last_year) * 12 + F.col("month") - last_month
    forecasts = wage_forecast(current.where(ahead <= 0), keys, horizon=2 * FORECAST_HORIZON)
    actual = yoy_all_months(current, keys).where(
        ahead.between(1, 12) & F.col("value").isNotNull() & F.col("previous_value").isNotNull())
    # Grouped rather than joined, so that series with a null in their key are matched too.
    both = forecasts.select(*period, "forecast").unionByName(
        actual.select(*period, F.col("value").alias("actual"), F.col("previous_value").alias("naive")),
        allowMissingColumns=True)
    return both.groupBy(*period).agg(*[F.max(c).alias(c) for c in ("forecast", "actual", "naive")]).where(
        "actual is not null")
