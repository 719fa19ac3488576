"""Jobs for seasonally adjusted series and forecasts of the next twelve months."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators import seasonal
from seriesflow.plans import inputs
from seriesflow.plans.workspace import rounded


def seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonally adjusted monthly series, next to raw values, trend and factors."""
    return rounded(inputs.per_series(spark, folder, seasonal.seasonal_adjustment, together=True))


def wage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of the next twelve months of each series from its history."""
    return rounded(inputs.per_series(spark, folder, seasonal.wage_forecast, together=True))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts made from the months up to 2024-04 against the year that followed."""
    return rounded(inputs.per_series(
        spark, folder, lambda current, keys: seasonal.forecast_backtest(current, 2024, 4, keys), together=True))
