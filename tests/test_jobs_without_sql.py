"""Jobs whose result no SQL states exactly: checked against their stated tolerances."""

import math

import pytest
from pyspark.sql import functions as F

from seriesflow.operators import seasonal
from seriesflow.plans import seasonal as seasonal_jobs
from tests.conftest import data_folder
from tests.fixtures import current_frame

FOLDERS = ["sf0.01", "odd"]


def _seasonal_rows(months=84, slope=2.0):
    shape = [0.95, 0.97, 1.0, 1.01, 1.0, 1.02, 0.99, 0.98, 1.0, 1.01, 1.02, 1.05]
    norm = sum(shape) / 12
    rows = []
    for t in range(months):
        y, m = 2015 + t // 12, t % 12 + 1
        rows.append((y, m, (1000.0 + slope * t) * shape[m - 1] / norm))
    return rows, [s / norm for s in shape]


def test_seasonal_adjustment_recovers_factors(spark):
    rows, shape = _seasonal_rows()
    out = seasonal.seasonal_adjustment(current_frame(spark, rows)).collect()
    factors = {r["month"]: r["seasonal_factor"] for r in out}
    for m in range(1, 13):
        assert factors[m] == pytest.approx(shape[m - 1], rel=2e-3)
    for r in out:
        t = (r["year"] - 2015) * 12 + r["month"] - 1
        assert r["adjusted_value"] == pytest.approx(1000.0 + 2.0 * t, rel=3e-3)


def test_forecast_beats_naive_on_held_out_year(spark):
    rows, _ = _seasonal_rows(96)
    history, held_out = rows[:-12], rows[-12:]
    forecast = {(r["year"], r["month"]): r["forecast"]
                for r in seasonal.wage_forecast(current_frame(spark, history)).collect()}
    assert len(forecast) == 12
    err = [abs(forecast[(y, m)] - v) / v for y, m, v in held_out]
    naive = [abs(history[-12 + i][2] - v) / v for i, (_, _, v) in enumerate(held_out)]
    assert max(err) < 0.01
    assert sum(err) < sum(naive)
    assert all(math.isfinite(e) for e in err)


def test_seasonal_jobs_on_odd_tables_give_finite_factors_and_twelve_horizons(spark):
    folder = data_folder("odd")
    adjusted = seasonal_jobs.seasonal_adjustment(spark, folder)
    assert adjusted.columns == ["variable", "territory", "breakdown", "unit", "year", "month", "value",
                                "trend", "seasonal_factor", "adjusted_value"]
    factors = [r[0] for r in adjusted.select("seasonal_factor").where(F.col("seasonal_factor").isNotNull()).collect()]
    assert factors and all(math.isfinite(f) and f > 0 for f in factors)
    forecast = seasonal_jobs.wage_forecast(spark, folder)
    horizons = forecast.groupBy("variable", "territory", "breakdown", "unit").agg(
        F.count("*").alias("n"), F.min("horizon").alias("lo"), F.max("horizon").alias("hi")).collect()
    assert horizons and all((r["n"], r["lo"], r["hi"]) == (12, 1, 12) for r in horizons)


def test_forecasts_of_a_known_year_beat_last_years_values(spark):
    tested = seasonal_jobs.forecast_backtest(spark, data_folder("sf0.001")).where("actual <> 0")
    errors = tested.selectExpr("median(abs(forecast - actual) / abs(actual)) forecast",
                               "median(abs(naive - actual) / abs(actual)) naive").first()
    assert errors.forecast < errors.naive
