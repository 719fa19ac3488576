"""Merging releases into current values, and what each release changed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS
from seriesflow.operators.joins import broadcast_if_small

CURRENT_COLUMNS = (*SERIES_KEYS, "year", "month", "value", "release_id", "line_no")
MONTHS = range(1, 13)


def release_order(releases: DataFrame, *extra: str) -> DataFrame:
    """release_id with the landing time that orders releases, narrow and size-checked.

    A release holds many lines, so joining lines to releases on release_id is skewed
    by construction (a bulk history file may hold most lines). Releases are one row
    per file, so this side is normally broadcast; past the bound, adaptive execution
    splits the skewed partitions of the shuffle join.
    """
    cols = [F.col("release_id"), F.col("loaded_at").alias("release_loaded_at"), *map(F.col, extra)]
    return broadcast_if_small(releases.select(*cols))


def with_release_order(lines: DataFrame, releases: DataFrame, *extra: str) -> DataFrame:
    """Lines of known releases, with ``release_loaded_at`` (and ``extra`` release columns)."""
    return lines.join(release_order(releases, *extra), "release_id")


def latest_line(order_cols=("release_loaded_at", "release_id", "line_no"), value="value"):
    """Aggregate picking the (value, release_id, line_no) of the greatest line order."""
    return F.max(F.struct(*order_cols, value)).alias("_latest")


def keep_latest(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per series and month from lines carrying ``release_loaded_at``.

    The line of the latest release wins: greatest landing time, then release_id,
    then line_no. Keeping the latest is idempotent and order-free, so lines may be
    merged in any order and any number of times with the same result.
    """
    merged = rows.groupBy(*keys, "year", "month").agg(latest_line())
    return merged.select(*keys, "year", "month",
                         F.col("_latest.value").alias("value"),
                         F.col("_latest.release_id").alias("release_id"),
                         F.col("_latest.line_no").alias("line_no"),
                         F.col("_latest.release_loaded_at").alias("release_loaded_at"))


def current_values(clean: DataFrame, releases: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per series and month: the line of the latest release wins.

    Releases are ordered by their landing time, ties by release_id, then by line_no
    within a release. The winning value is kept even when it is null. Lines without a
    month, or whose release is unknown, are left out. The merge is a partial
    aggregate: each task keeps its latest line per period before the shuffle, so
    revisions and copies of a period never pile up in one task.
    """
    rows = with_release_order(clean.where(F.col("month").isNotNull()), releases)
    return keep_latest(rows, keys).drop("release_loaded_at")


def release_ranks(releases: DataFrame) -> DataFrame:
    """release_id with its place in landing order, ties by release_id; one row per landed file."""
    ids = releases.orderBy("loaded_at", "release_id").select("release_id").collect()
    ranks = [(r["release_id"], n) for n, r in enumerate(ids)]
    return F.broadcast(releases.sparkSession.createDataFrame(ranks, "release_id BIGINT, _rank BIGINT"))


def line_order():
    """One number that orders lines by the ``_rank`` of their release, then by line_no."""
    return F.expr("shiftleft(_rank, 32) + coalesce(line_no, -2147483648)")


def current_values_by_year(clean: DataFrame, releases: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The rows of ``current_values``, merged with the months of a year in one row.

    A task holds and sends the names of a series once per year instead of once per month.
    Results that group the values by series next are better served by ``current_values``.
    """
    ranks = release_ranks(releases)
    lines = clean.where(F.col("month").isNotNull()).join(ranks, "release_id").select(
        *keys, "year", "month", "value", line_order().alias("_order"))
    order = {m: F.when(F.col("month") == m, F.col("_order")) for m in MONTHS}
    years = lines.groupBy(*keys, "year").agg(
        *[F.max_by("value", order[m]).alias(f"_value_{m}") for m in MONTHS],
        *[F.max(order[m]).alias(f"_order_{m}") for m in MONTHS])
    months = years.select(*keys, "year", F.explode(F.array(*[
        F.struct(F.lit(m).alias("month"), F.col(f"_value_{m}").alias("value"), F.col(f"_order_{m}").alias("_order"))
        for m in MONTHS])).alias("_line")).where("_line._order is not null")
    latest = months.select(*keys, "year", "_line.*", F.expr("shiftright(_line._order + 2147483648, 32)").alias("_rank"))
    latest = latest.withColumn("line_no", F.expr("nullif(cast(_order - shiftleft(_rank, 32) as int), -2147483648)"))
    return latest.join(ranks, "_rank").select(*keys, "year", "month", "value", "release_id", "line_no")


def append_missing(existing: DataFrame, incoming: DataFrame,
                   on=(*SERIES_KEYS, "year", "month")) -> DataFrame:
    """existing plus the incoming rows whose key is absent from it; existing never changes.

    Appending the same incoming rows again gives the same table. Key columns must be
    non-null.
    """
    on = list(on)
    new_rows = incoming.join(existing.select(*on), on, "left_anti")
    return existing.unionByName(new_rows.select(*existing.columns))


def lookup_first(df: DataFrame, order_by, **equals) -> DataFrame:
    """The first row matching all equalities in the given order, or no row."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond).orderBy(*order_by).limit(1)


def late_arrivals(clean: DataFrame, releases: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Monthly-file lines published after the calendar month following their period.

    A line for period (y, m) is due in files published in the month after it;
    ``months_late`` counts months from that due month to the publication month.
    """
    rel = broadcast_if_small(
        releases.where(F.col("kind") == "monthly").select("release_id", "published_at"))
    rows = clean.where(F.col("month").isNotNull()).join(rel, "release_id")
    due = F.col("year") * 12 + F.col("month")  # month index of the month after the period
    published = F.year("published_at") * 12 + F.month("published_at") - 1
    return (rows.withColumn("months_late", (published - due).cast("int"))
            .where(F.col("months_late") >= 1)
            .select("release_id", "line_no", *keys, "year", "month", "months_late"))


def revision_stats(clean: DataFrame, releases: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """How often and by how much each series' published values were revised.

    Per period, ``first`` is the value of the earliest line (release landing time,
    release_id, line_no) and ``last`` that of the latest. Series with at least one
    period sent in two or more distinct lines get a row.
    """
    rows = with_release_order(
        clean.where(F.col("month").isNotNull() & F.col("value").isNotNull()), releases)
    order = F.struct("release_loaded_at", "release_id", "line_no", "value")
    periods = (rows.groupBy(*keys, "year", "month")
               .agg(F.min(order).alias("_first"), F.max(order).alias("_last"),
                    F.count("*").alias("lines"))
               .where(F.col("lines") >= 2)
               .select(*keys, F.col("_first.value").alias("first"), F.col("_last.value").alias("last")))
    revised = F.col("first") != F.col("last")
    pct = F.when(revised & (F.col("first") != 0),
                 F.abs(F.col("last") - F.col("first")) / F.abs(F.col("first")) * 100)
    return periods.groupBy(*keys).agg(
        F.count_if(revised).alias("revised_periods"),
        F.avg(pct).alias("mean_abs_revision_pct"))


def release_changes(clean: DataFrame, releases: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per monthly release: periods it added, periods it revised, periods it resent unchanged.

    Releases apply in landing order (then release_id). A release's line for a period is
    its greatest line_no; it is compared with the period's value after all earlier
    releases. A null and a number differ. Copies of a line change nothing. Only counts are
    returned, so a period travels as two independent 64-bit hashes of its key.
    """
    key = [part for c in (*keys, "year", "month") for part in (F.col(c), F.col(c).isNull())]
    period = ("_period", "_check")
    rows = with_release_order(clean.where(F.col("month").isNotNull()), releases).select(
        F.xxhash64(F.lit("a"), *key).alias("_period"), F.xxhash64(F.lit("b"), *key).alias("_check"),
        "release_loaded_at", "release_id", "line_no", "value")
    per_release = (rows.groupBy(*period, "release_loaded_at", "release_id")
                   .agg(F.max_by("value", "line_no").alias("value")))
    w = Window.partitionBy(*period).orderBy("release_loaded_at", "release_id")
    prior = per_release.select(
        "release_id", "value",
        F.lag("release_id").over(w).alias("prior_release"),
        F.lag("value").over(w).alias("prior_value"))
    is_new = F.col("prior_release").isNull()
    is_revised = ~is_new & ~F.col("value").eqNullSafe(F.col("prior_value"))
    counts = prior.groupBy("release_id").agg(
        F.count_if(is_new).alias("new_periods"),
        F.count_if(is_revised).alias("revised_periods"),
        F.count_if(~is_new & ~is_revised).alias("unchanged"))
    monthly = releases.where(F.col("kind") == "monthly").select("release_id")
    out = monthly.join(counts, "release_id", "left")
    return out.select("release_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("new_periods", "revised_periods", "unchanged")])


def release_lags(clean: DataFrame, releases: DataFrame) -> DataFrame:
    """Per monthly release: its latest period and how long publication and landing took.

    ``days_after_period_end`` counts days from the last day of the release's latest
    period to its publication date; ``hours_to_land`` the hours from publication to
    landing. The latest period is a partial aggregate per release, so a release
    holding most lines is reduced map-side; a release without dated lines keeps
    null periods.
    """
    latest = (clean.where(F.col("month").isNotNull()).groupBy("release_id")
              .agg(F.max(F.col("year") * 12 + F.col("month") - 1).alias("_m")))
    monthly = releases.where(F.col("kind") == "monthly").select(
        "release_id", "source_file", "published_at", "loaded_at")
    rows = monthly.join(latest, "release_id", "left")
    year = F.floor(F.col("_m") / 12).cast("int")
    month = (F.col("_m") % 12 + 1).cast("int")
    period_end = F.last_day(F.make_date(year, month, F.lit(1)))
    hours = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("loaded_at")) / F.lit(3.6e9)
    return rows.select(
        "release_id", "source_file", year.alias("period_year"), month.alias("period_month"),
        F.datediff(F.to_date("published_at"), period_end).alias("days_after_period_end"),
        hours.alias("hours_to_land"))
