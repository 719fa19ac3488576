"""Quartiles of published wages after every file, kept without reading older files again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import cleaning
from seriesflow.operators.joins import broadcast_if_small
from seriesflow.operators.running import QUARTILES, running_summaries, summaries_by_release
from seriesflow.plans import inputs
from seriesflow.plans.storage import application_order
from seriesflow.plans.workspace import job_folder
from seriesflow.sources.stores import read_if_exists
from seriesflow.sources.tables import read_table

GROUP = ("variable", "unit", "year")
GROUP_SCHEMA = "variable STRING, unit STRING, year INT, release_id BIGINT, n_values BIGINT"
SUMMARY_SCHEMA = f"{GROUP_SCHEMA}, summary BINARY, run INT"
QUARTILE_SCHEMA = f"{GROUP_SCHEMA}, {', '.join(f'{name} DOUBLE' for name in QUARTILES)}, run INT"


def quartiles_after_release(spark: SparkSession, folder: str, stop_after: int | None = None) -> DataFrame:
    """Quartiles per variable, unit and year over all values published up to each release.

    Each release's own summaries are stored once, so only the lines of new releases are read,
    all in one pass. The quartiles after each new release are computed from the summaries and
    stored, so a later release changes no earlier row. A run's releases count when they are
    logged, after all else is in place, so a stopped run is repeated (``stop_after`` ends this
    one after so many releases). Where a release turns up that landed before some already
    added, the quartiles after it are computed again.
    """
    base = job_folder(spark, "quartiles_after_release", folder)
    order = application_order(inputs.releases(spark, folder))
    runs = logged_runs(spark, base)
    first = next((i for i, release in enumerate(order) if release not in runs), len(order))
    last = len(order) if stop_after is None else min(len(order), first + stop_after)
    if first < last:
        add_releases(spark, folder, base, order[:last], first, runs)
        runs = logged_runs(spark, base)
    newest = spark.createDataFrame([(r, runs[r][-1]) for r in order[:last]], "release_id BIGINT, run INT")
    return stored(spark, f"{base}/quartiles", QUARTILE_SCHEMA).join(broadcast_if_small(newest), ["release_id", "run"], "left_semi").select(
        "release_id", *GROUP, "n_values", *QUARTILES)


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def logged_runs(spark: SparkSession, base: str) -> dict[int, list[int]]:
    """The runs that added each release, in order: the first has its summaries, the last its quartiles."""
    runs: dict[int, list[int]] = {}
    for release, run in sorted(map(tuple, stored(spark, f"{base}/runs", "release_id BIGINT, run INT").collect())):
        runs.setdefault(release, []).append(run)
    return runs


def add_releases(spark: SparkSession, folder: str, base: str, order: list[int], first: int, runs: dict[int, list[int]]) -> None:
    """Stores the quartiles after the releases ``order[first:]``, and the summaries of those that are new."""
    run = 1 + max((r[-1] for r in runs.values()), default=0)
    new = F.broadcast(spark.createDataFrame([(r,) for r in order[first:] if r not in runs], "release_id BIGINT"))
    lines = read_table(spark, folder, "wage_obs").join(new, "release_id", "left_semi")
    values = cleaning.clean_lines(cleaning.validated_lines(lines)).where("month is not null")
    summaries_by_release(values, GROUP).write.mode("overwrite").parquet(f"{base}/summaries/run={run}")
    positions = spark.createDataFrame([(r, runs.get(r, [run])[0], i) for i, r in enumerate(order)], "release_id BIGINT, run INT, position INT")
    files = stored(spark, f"{base}/summaries", SUMMARY_SCHEMA).join(broadcast_if_small(positions), ["release_id", "run"])
    running_summaries(files, GROUP, first).write.mode("overwrite").parquet(f"{base}/quartiles/run={run}")
    spark.createDataFrame([(r, run) for r in order[first:]], "release_id BIGINT, run INT").coalesce(1).write.mode("append").parquet(f"{base}/runs")
