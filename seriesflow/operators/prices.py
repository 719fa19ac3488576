"""Price indexes: attaching them to values, deflating, and chaining them into price levels.

An index "previous year = 100" removes one year of inflation when divided out; the
chained price level (base year = 100) expresses values in base-year prices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS
from seriesflow.functions import safe_ratio
from seriesflow.operators.joins import broadcast_if_small

# Price category and territory of the national consumer price index.
NATIONAL_CPI_VARIABLE = "consumer goods and services – total"
NATIONAL_TERRITORY = "TR00"
BASE_YEAR = 2015


def index_series(annual_index: DataFrame, variable: str, territory: str | None = None) -> DataFrame:
    """(territory, year, index_value) of one price category, optionally one territory."""
    rows = annual_index.where(F.col("variable") == variable)
    if territory is not None:
        rows = rows.where(F.col("territory") == territory)
    return rows.select("territory", "year", F.col("index").alias("index_value"))


def join_price_index(current: DataFrame, index: DataFrame, on=("year",)) -> DataFrame:
    """Inner join of monthly values to an index that has one row per ``on`` key.

    Years without an index row drop out; an index row with a null index is kept. The
    index has one row per year (and region), so it is broadcast behind a size check
    and the monthly values are not shuffled for the join.
    """
    on = list(on)
    idx = broadcast_if_small(index.select(*on, "index_value"))
    return current.join(idx, on, "inner")


def deflate(df: DataFrame) -> DataFrame:
    """real_value = value / index_value * 100; null when either is null or the index is 0."""
    return df.withColumn("real_value", safe_ratio("value", "index_value") * F.lit(100.0))


def nominal_vs_real(deflated: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Annual means of nominal and deflated values, in one aggregation after the join."""
    return deflated.groupBy(*keys, "year").agg(
        F.avg("value").alias("nominal_mean"), F.avg("real_value").alias("real_mean"))


def chain_price_level(index: DataFrame, group=("variable", "territory"), base_year=BASE_YEAR,
                      require_base_row=True, index_col="index") -> DataFrame:
    """Price level with ``base_year`` = 100, chained from a previous-year = 100 index.

    After the base year the level multiplies by index/100 each year; before it, it
    divides by the index of the year after. The level is null when any index on the
    chain to the base year is missing or null, and, with ``require_base_row``, when
    the series has no base-year row. Input: one row per group and year. The window
    runs per price series, which holds one row per year.
    """
    group = list(group)
    y, idx = F.col("year"), F.col(index_col)
    by_year = Window.partitionBy(*group).orderBy("year")
    up = by_year.rangeBetween(Window.unboundedPreceding, 0)
    down = by_year.rangeBetween(1, Window.unboundedFollowing)
    up_factor = F.when(y > base_year, idx / 100)
    down_factor = F.when(y <= base_year, safe_ratio(F.lit(100.0), idx))
    level_up = F.when(F.count(up_factor).over(up) == y - base_year,
                      F.product(up_factor).over(up) * 100)
    level_down = F.when(F.count(down_factor).over(down) == F.lit(base_year) - y,
                        F.product(down_factor).over(down) * 100)
    level = (F.when(y == base_year, F.lit(100.0))
             .when(y > base_year, level_up)
             .otherwise(level_down))
    if require_base_row:
        has_base = F.max((y == base_year).cast("int")).over(Window.partitionBy(*group)) == 1
        level = F.when(has_base, level)
    return index.withColumn("price_level", level.cast("double"))


def constant_price_series(annual: DataFrame, price_index: DataFrame, keys=SERIES_KEYS,
                          base_year=BASE_YEAR) -> DataFrame:
    """Annual means in base-year prices, for years that have a row of the price index.

    ``price_index`` is one price series, one row per year: (territory, year,
    index_value) as ``index_series`` gives for the national index, or just (year,
    index_value). With a territory the chain's window is partitioned by it; without
    one the series is chained as a whole, which is one small row per year.
    """
    if "territory" not in price_index.columns:
        price_index = price_index.withColumn("territory", F.lit(None).cast("string"))
    levels = chain_price_level(price_index, group=("territory",), base_year=base_year,
                               require_base_row=False, index_col="index_value")
    levels = broadcast_if_small(levels.select("year", "price_level"))
    return annual.join(levels, "year").select(
        *keys, "year", "price_level",
        (safe_ratio("mean_value", "price_level") * F.lit(100.0)).alias("real_mean"))


def region_of(territory="territory"):
    """Region code of a territory: its first four characters (the country is TR00)."""
    return F.substring(F.col(territory), 1, 4)


def regional_nominal_vs_real(current: DataFrame, annual_index: DataFrame, keys=SERIES_KEYS,
                             variable=NATIONAL_CPI_VARIABLE) -> DataFrame:
    """Nominal and real annual means, each series deflated by its own region's index."""
    regional = index_series(annual_index, variable).withColumnRenamed("territory", "_region")
    joined = join_price_index(current.withColumn("_region", region_of()), regional,
                              on=("_region", "year"))
    return nominal_vs_real(deflate(joined), keys)



def real_wage_level(annual: DataFrame, annual_index: DataFrame, keys=SERIES_KEYS,
                    variable=NATIONAL_CPI_VARIABLE, base_year=BASE_YEAR) -> DataFrame:
    """Annual means in base-year prices of each series' own region.

    Each region's consumer price index is chained into a price level (base year =
    100; null when the chain to the base year has a gap or the region has no base
    year), and a series' annual mean is divided by the level of its region and
    year. Years without an index row for the region drop out. The levels are one
    row per region and year, so they are broadcast behind a size check and the
    annual means are not shuffled for the join.
    """
    regional = index_series(annual_index, variable)
    levels = chain_price_level(regional, group=("territory",), base_year=base_year,
                               require_base_row=True, index_col="index_value")
    levels = broadcast_if_small(levels.select(F.col("territory").alias("_region"), "year", "price_level"))
    joined = annual.withColumn("_region", region_of()).join(levels, ["_region", "year"])
    return joined.select(
        *keys, "year", F.col("mean_value").alias("nominal_mean"), "price_level",
        (safe_ratio("mean_value", "price_level") * F.lit(100.0)).alias("real_mean"))


def regional_price_gap(annual_index: DataFrame, national=NATIONAL_TERRITORY,
                       base_year=BASE_YEAR) -> DataFrame:
    """Each region's chained price level against the national level of the same category.

    Levels are chained per price category and territory (base year = 100). For
    every region and year that has a national level of the same category,
    ``gap_pct`` is how far the regional level lies above the national one, in
    percent: positive where prices rose faster than nationally since the base year.
    The national levels are one row per category and year, broadcast behind a size
    check.
    """
    levels = chain_price_level(annual_index, base_year=base_year)
    is_national = F.col("territory") == national
    nat = broadcast_if_small(levels.where(is_national).select(
        "variable", "year", F.col("price_level").alias("national_level")))
    regional = levels.where(~is_national).join(nat, ["variable", "year"])
    gap = safe_ratio("price_level", "national_level") * F.lit(100.0) - F.lit(100.0)
    return regional.select("variable", F.col("territory").alias("region"), "year",
                           F.col("price_level").alias("regional_level"), "national_level",
                           gap.alias("gap_pct"))


def real_wage_setbacks(real: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Stretches of years in which a series (``year``, ``real_mean``) stays below its earlier peak.

    Every year that reaches the highest value so far opens a stretch of its own, which the
    lower years after it belong to; the year that opens the next stretch is the recovery.
    """
    in_order = Window.partitionBy(*keys).orderBy("year")
    highest = F.max("real_mean").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = real.where("real_mean is not null").withColumn(
        "_peak", F.coalesce(F.col("real_mean") >= highest, F.lit(True)))
    stretches = rows.withColumn("_stretch", F.count_if("_peak").over(in_order)).groupBy(*keys, "_stretch").agg(
        F.min("year").alias("peak_year"), F.max("real_mean").alias("peak_real"),
        F.min(F.when(~F.col("_peak"), F.struct("real_mean", "year"))).alias("_low"))
    following = F.lead("peak_year").over(Window.partitionBy(*keys).orderBy("_stretch"))
    loss = F.when(F.col("peak_real") > 0, (F.col("low_real") - F.col("peak_real")) / F.col("peak_real") * 100)
    return (stretches.withColumn("recovered_year", following).where("_low is not null")
            .withColumn("low_real", F.col("_low.real_mean"))
            .select(*keys, "peak_year", "peak_real", F.col("_low.year").alias("low_year"), "low_real",
                    loss.alias("loss_pct"), "recovered_year"))
