"""Series grouped by how their values grow: those with similar changes year by year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS

GROUPS = 8
# Starts of the clustering; the one with the closest groups counts.
STARTS = 5


def growth_profiles(annual: DataFrame, first_year: int, last_year: int, value: str = "median_value", keys=SERIES_KEYS) -> DataFrame:
    """Each series with ``profile``, its percent changes from the year before in these years.

    The profile is null where a year is missing or follows a value of 0.
    """
    years = range(first_year - 1, last_year + 1)
    wide = annual.groupBy(*keys).agg(*[F.max(F.when(F.col("year") == y, F.col(value))).alias(f"_{y}") for y in years])
    changes = [F.try_divide(F.col(f"_{y}") - F.col(f"_{y - 1}"), F.col(f"_{y - 1}")) * 100 for y in years[1:]]
    complete = F.lit(True)
    for change in changes:
        complete = complete & change.isNotNull()
    return wide.select(*keys, F.when(complete, F.array(*changes)).alias("profile"))


def similar_growth_groups(profiles: DataFrame, groups: int = GROUPS, keys=SERIES_KEYS) -> DataFrame:
    """Numbers each series' group from 1, with the distance of its profile from the group's mean.

    Groups are found by k-means from several starts. Groups are numbered by their mean
    profiles, lowest first. Series without a profile have null in both columns; with fewer
    different profiles than groups, each of these is a group.
    """
    profiles = profiles.checkpoint()
    # Not persisted, as k-means then keeps its vectors itself, ready for use, instead of decoding rows in every step.
    points = profiles.where("profile is not null").select(*keys, "profile", array_to_vector("profile").alias("features"))
    different = points.select("profile").distinct().limit(groups + 1).count()
    if different == 0:
        return profiles.select(*keys, F.lit(None).cast("int").alias("growth_group"), F.lit(None).cast("double").alias("distance"))
    if different == 1:
        placed = points.select(*keys, "profile", F.lit(0).alias("prediction"))
    else:
        models = [KMeans(k=min(groups, different), seed=seed, maxIter=200, tol=1e-4).fit(points) for seed in range(STARTS)]
        placed = min(models, key=lambda m: m.summary.trainingCost).transform(points)
    placed = placed.select(*keys, "profile", "prediction").checkpoint()
    size = len(placed.first()["profile"])
    means = placed.groupBy("prediction").agg(F.array(*[F.avg(F.col("profile")[i]) for i in range(size)]).alias("centre"))
    # One row per group.
    centres = sorted((r["centre"], r["prediction"]) for r in means.collect())
    numbered = placed.sparkSession.createDataFrame(
        [(p, n, c) for n, (c, p) in enumerate(centres, 1)], "prediction INT, growth_group INT, centre ARRAY<DOUBLE>")
    squares = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    found = placed.join(F.broadcast(numbered), "prediction").select(*keys, "growth_group", F.sqrt(squares).alias("distance"))
    return found.union(profiles.where("profile is null").select(
        *keys, F.lit(None).cast("int").alias("growth_group"), F.lit(None).cast("double").alias("distance")))
