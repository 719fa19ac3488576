"""Municipal values rolled up to the territories around them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import percent_change
from seriesflow.operators.joins import broadcast_if_small


def enclosing_territories(territories: DataFrame) -> DataFrame:
    """Municipalities with residents: territory, _weight, and _1 to _3, the units around them from the inside out.

    The chain ends at a unit without a parent or without a row of its own.
    """
    parents = territories.select(F.col("territory").alias("_t"), F.col("parent").alias("_p"))
    chain = territories.where("level = 'municipality' and population > 0").select(
        "territory", F.col("population").alias("_weight"), F.col("parent").alias("_1"))
    for k in (1, 2):
        step = broadcast_if_small(parents.toDF(f"_t{k}", f"_{k + 1}"))
        chain = chain.join(step, F.col(f"_{k}") == F.col(f"_t{k}"), "left")
    return chain.select("territory", "_weight", "_1", "_2", "_3")


def municipal_rollup(annual: DataFrame, territories: DataFrame) -> DataFrame:
    """Means of municipal annual means, weighted by residents, beside the mean published for each unit.

    Every annual mean is sent to its own unit as the published value, and a municipality's
    also to the units around it, each once. One aggregation then brings both together, summed in each
    task first, so the country costs no more than a small unit.
    """
    rows = annual.where("mean_value is not null").join(
        broadcast_if_small(enclosing_territories(territories)), "territory", "left")
    own = F.array(F.struct(F.col("territory").alias("unit_code"), F.lit(None).cast("bigint").alias("weight")))
    around = F.transform(F.array_distinct(F.array_compact(F.array("_1", "_2", "_3"))),
                         lambda code: F.struct(code.alias("unit_code"), F.col("_weight").alias("weight")))
    sent = rows.select("variable", "breakdown", "unit", "year", "mean_value", F.explode(F.concat(own, around)).alias("_to"))
    weight = F.col("_to.weight")
    sums = sent.groupBy("variable", F.col("_to.unit_code").alias("territory"), "breakdown", "unit", "year").agg(
        F.count(weight).alias("municipalities"), F.sum(weight).alias("population"),
        F.sum(F.col("mean_value") * weight).alias("_total"),
        F.max(F.when(weight.isNull(), F.col("mean_value"))).alias("published_mean"))
    mean = F.col("_total") / F.col("population")
    return sums.where("municipalities > 0").select(
        "variable", "territory", "breakdown", "unit", "year", "municipalities", "population", mean.alias("weighted_mean"),
        "published_mean", percent_change("published_mean", mean).alias("gap_pct"))
