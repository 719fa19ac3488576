"""Quartiles that follow a growing table: one mergeable summary per file and group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values a summary keeps per level. Ranks are then off by 0.15% of the values or less in 99
# of 100 cases, whatever their number; a summary takes up to 50 kB.
SUMMARY_SIZE = 2000
# Releases whose summaries a group's row holds at once.
RELEASES_IN_BLOCK = 256
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summaries_by_release(values: DataFrame, keys) -> DataFrame:
    """Number and summary of the non-null values of each release and group."""
    return values.where("value is not null").groupBy("release_id", *keys).agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_double("value", F.lit(SUMMARY_SIZE)).alias("summary"))


def running_summaries(files: DataFrame, keys, first: int = 0) -> DataFrame:
    """Number and quartiles of all values up to each release, from position ``first`` on.

    ``files`` has the summary of each release and group by itself, with its position, the
    releases' order. Blocks of releases are summed up first, so that a group's row holds the
    summaries of one block and what came before it, however many releases there are. One row
    per row of ``files`` from ``first`` on. Groups with a null in their key are kept.
    """
    block = F.floor((F.col("position") - first) / RELEASES_IN_BLOCK)
    files = files.withColumn("block", F.greatest(block, F.lit(-1)).cast("int"))
    sums = files.groupBy(*keys, "block").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("summary").alias("summary"))
    before = sums.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("block", "n_values", "summary"))).alias("sums"))
    before = before.select(*keys, F.inline(F.aggregate("sums", F.array().cast(BLOCKS), add_block))).where("n_values > 0")
    steps = (files.where("block >= 0").select(*keys, "block", "position", "release_id", "n_values", "summary")
             .unionByName(before.select(*keys, "block", F.lit(-1).alias("position"), F.lit(None).cast("bigint").alias("release_id"),
                                        "n_values", "summary")))
    in_order = F.array_sort(F.collect_list(F.struct("position", "release_id", "n_values", "summary")))
    start = F.struct(F.lit(0).cast("bigint").alias("n_values"), F.lit(None).cast("binary").alias("summary"), F.array().cast(STEPS).alias("steps"))
    return (steps.groupBy(*keys, "block").agg(in_order.alias("steps"))
            .select(*keys, F.inline(F.aggregate("steps", start, add_release, lambda done: done["steps"])))
            .where("release_id is not null"))


BLOCKS = "array<struct<block: int, n_values: bigint, summary: binary, own_n: bigint, own: binary>>"
STEPS = f"array<struct<release_id: bigint, n_values: bigint, {', '.join(f'{name}: double' for name in QUARTILES)}>>"


def merged(summary, other):
    """The summary of both, either of which may be null."""
    return F.coalesce(F.kll_sketch_merge_double(summary, other), summary, other)


def add_block(done, row):
    """Appends a block with the number and summary of all values before it."""
    last = F.try_element_at(done, F.lit(-1))
    return F.concat(done, F.array(F.struct(
        row["block"].alias("block"), F.coalesce(last["n_values"] + last["own_n"], F.lit(0)).alias("n_values"),
        merged(last["summary"], last["own"]).alias("summary"), row["n_values"].alias("own_n"), row["summary"].alias("own")))).cast(BLOCKS)


def add_release(done, row):
    """Adds a release's values to those so far, and a step with the quartiles of all of them."""
    n_values, summary = done["n_values"] + row["n_values"], merged(done["summary"], row["summary"])
    quartiles = [F.kll_sketch_get_quantile_double(summary, F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    step = F.struct(row["release_id"].alias("release_id"), n_values.alias("n_values"), *quartiles)
    return F.struct(n_values.alias("n_values"), summary.alias("summary"),
                    F.concat(done["steps"], F.array(step)).cast(STEPS).alias("steps"))
