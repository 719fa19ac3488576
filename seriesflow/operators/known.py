"""What was known when: indicators as they stood when a file was published."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS
from seriesflow.operators.joins import broadcast_if_small
from seriesflow.operators.prices import region_of


def known_indicators(releases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per release, region and indicator the newest year published by then, and its value.

    Publications and releases are put in order of time once, and a running maximum carries
    the newest year forward. Columns: release_id, _region, indicator, _known (year, value).
    """
    published = indicators.where("value is not null").select(
        F.col("territory").alias("_region"), "indicator", "published_at", F.lit(None).cast("bigint").alias("release_id"),
        F.struct("year", "value").alias("_row"))
    # As many as there are regions times indicators, whatever the number of years and files.
    places = [F.struct(F.lit(r[0]).alias("region"), F.lit(r[1]).alias("indicator"))
              for r in published.select("_region", "indicator").distinct().collect()]
    asking = releases.withColumn("_place", F.explode(F.array(*places).cast("array<struct<region: string, indicator: string>>")))
    asking = asking.select("_place.region", "_place.indicator", "published_at", "release_id",
                           F.lit(None).cast("struct<year: int, value: double>").alias("_row"))
    # Equal times belong together, so what is published at a release's own time is known.
    so_far = Window.partitionBy("_region", "indicator").orderBy("published_at").rangeBetween(Window.unboundedPreceding, 0)
    return (published.union(asking).withColumn("_known", F.max("_row").over(so_far))
            .where("release_id is not null").select("release_id", "_region", "indicator", "_known"))


def with_known_indicators(clean: DataFrame, releases: DataFrame, indicators: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Monthly-file lines beside each indicator of their region, as known when the file was published.

    One row per line with a month and indicator; indicator_year and indicator_value are null
    where nothing was published by then. Lines are never shuffled as long as releases and
    indicators are small: a territory with most of the lines costs no more than another.
    """
    monthly = releases.where("kind = 'monthly'").select("release_id", "published_at")
    names = F.array(*[F.lit(r[0]) for r in indicators.select("indicator").distinct().collect()]).cast("array<string>")
    known = known_indicators(monthly, indicators).select(
        "release_id", "_region", "indicator", F.col("_known.year").alias("indicator_year"),
        F.col("_known.value").alias("indicator_value"))
    lines = (clean.where("month is not null").join(broadcast_if_small(monthly.select("release_id")), "release_id", "left_semi")
             .withColumns({"_region": region_of(), "indicator": F.explode(names)}))
    return lines.join(broadcast_if_small(known), ["release_id", "_region", "indicator"], "left").select(
        "release_id", "line_no", *keys, "year", "month", "value", "indicator", "indicator_year", "indicator_value")
