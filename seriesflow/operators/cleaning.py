"""Validation of landed lines, key audits and cleaning of the price index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow import SERIES_KEYS
from seriesflow.functions import (
    stripped,
    is_missing_text,
    is_number_text,
    normalize_basis,
    parse_decimal_comma,
)
from seriesflow.operators.joins import broadcast_if_small

CLEAN_COLUMNS = (
    "release_id", "line_no", "variable", "territory", "breakdown", "unit",
    "year", "month", "value", "loaded_at",
)
CLEAN_SCHEMA = ("release_id BIGINT, line_no INT, variable STRING, territory STRING, breakdown STRING, unit STRING, "
                "year INT, month INT, value DOUBLE, loaded_at TIMESTAMP_NTZ")
REJECT_COLUMNS = ("release_id", "line_no", "territory", "year", "month", "value", "reason")

# Size up to which the marks of repeated lines are sent to every executor. Beyond it every line is
# shuffled whole, which costs far more than this memory.
REPEATED_BYTES = 512 * 1024 * 1024

# Presentation basis of an index relative to the year before, after trimming and lower-casing.
PREVIOUS_YEAR_BASIS = "previous year = 100"


def rejection_reason(year="year", month="month", value="value"):
    """First failed rule of a landed line ('year', 'month', 'value'), null when it passes."""
    y, m, v = F.col(year), F.col(month), F.col(value)
    return (
        F.when(y.isNull(), F.lit("year"))
        .when(m.isNotNull() & ~m.between(1, 12), F.lit("month"))
        .when(~(is_number_text(v) | is_missing_text(v)), F.lit("value"))
    )


def validate_rows(wage_obs: DataFrame) -> DataFrame:
    """Landed lines with their validation outcome, row by row and without a shuffle.

    Columns: the landed columns with ``territory`` and ``value`` cleaned (value as
    DOUBLE), plus ``territory_landed`` and ``value_landed`` as landed and ``reason``.
    """
    return wage_obs.select(
        "release_id", "line_no", "variable",
        stripped("territory").alias("territory"),
        "breakdown", "unit", "year", "month",
        parse_decimal_comma("value").alias("value"),
        "loaded_at",
        F.col("territory").alias("territory_landed"),
        F.col("value").alias("value_landed"),
        rejection_reason().alias("reason"),
    )


def repeated_line_numbers(wage_obs: DataFrame) -> DataFrame:
    """Which line numbers of a release occur more than once: (_block, _repeated), a bit per line.

    A block is 64 line numbers of a release. A number that occurs an even number of times is
    missing from the exclusive or. Where that doesn't explain the count of lines, the whole
    block is marked, so a line may be marked in vain but none is missed.
    """
    bit = F.expr("shiftleft(1L, line_no & 63)")
    blocks = wage_obs.where("release_id is not null and line_no is not null").groupBy(
        line_block().alias("_block")).agg(F.count("*").alias("n"), F.bit_or(bit).alias("seen"), F.bit_xor(bit).alias("odd"))
    return blocks.select("_block", F.expr("""
        CASE WHEN n = bit_count(seen) THEN 0L
             WHEN n = bit_count(seen) + bit_count(seen & ~odd) THEN seen & ~odd
             ELSE seen END""").alias("_repeated")).where("_repeated <> 0")


def line_block():
    return F.xxhash64("release_id", F.shiftright("line_no", 6))


def distinct_lines(wage_obs: DataFrame) -> DataFrame:
    """The distinct rows of ``wage_obs``, of which only those with a repeated line number are shuffled."""
    repeated = broadcast_if_small(repeated_line_numbers(wage_obs).checkpoint(), REPEATED_BYTES)
    lines = wage_obs.withColumn("_block", line_block()).join(repeated, "_block", "left")
    once = F.expr("release_id is not null and line_no is not null "
                  "and (_repeated is null or _repeated & shiftleft(1L, line_no & 63) = 0)")
    return (lines.where(once).select(*wage_obs.columns)
            .unionAll(lines.where(~once).select(*wage_obs.columns).distinct()))


def validated_lines(wage_obs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Landed lines with their validation outcome; repeated lines kept once.

    Callers that merge lines by latest release (where copies cannot change the result)
    pass ``dedupe=False`` to skip that and let unused columns be pruned from the scan.

    Nothing here shuffles the lines by series. Every later grouping (the distinct
    here, the merge into current values, audits) combines rows map-side before its
    shuffle, so a series, a period or a group of copies holding a large share of all
    lines is reduced to one row per task before it is sent anywhere. Columns as in
    ``validate_rows``.
    """
    return validate_rows(distinct_lines(wage_obs) if dedupe else wage_obs)


def clean_lines(validated: DataFrame) -> DataFrame:
    """Lines that pass validation, with trimmed territory and a numeric value."""
    return validated.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Lines that fail validation, with their fields as landed and the first reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        "release_id", "line_no",
        F.col("territory_landed").alias("territory"),
        "year", "month",
        F.col("value_landed").alias("value"),
        "reason",
    )


def key_violations(wage_obs: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Natural keys (series, year, month) seen more than once or with a null period part.

    Counts every landed row, copies included; ``releases`` is the number of distinct
    files that sent the key. Rows are counted map-side per key and release before
    any shuffle, so a key landed many times is reduced in every task first.
    """
    rows = wage_obs.select(*[stripped(k).alias(k) if k == "territory" else F.col(k) for k in keys],
                           "year", "month", "release_id")
    per_release = rows.groupBy(*keys, "year", "month", "release_id").agg(F.count("*").alias("n"))
    per_key = per_release.groupBy(*keys, "year", "month").agg(
        F.sum("n").alias("count"), F.count("*").alias("releases"))
    return per_key.where(
        (F.col("count") > 1) | F.col("year").isNull() | F.col("month").isNull())


def release_reconciliation(releases: DataFrame, wage_obs: DataFrame) -> DataFrame:
    """Declared row count of each release against its landed, repeated and rejected lines.

    Lines are first reduced to one row per (release_id, line_no); the per-release
    totals are then partial aggregates, so a release holding most lines does not
    concentrate rows in one task.
    """
    per_line = (wage_obs
                .select("release_id", "line_no", rejection_reason().isNotNull().alias("failed"))
                .groupBy("release_id", "line_no")
                .agg(F.count("*").alias("copies"), F.max("failed").alias("failed")))
    per_release = per_line.groupBy("release_id").agg(
        F.count("*").alias("landed_lines"),
        (F.sum("copies") - F.count("*")).alias("repeated_lines"),
        F.count_if("failed").alias("rejected_lines"),
    )
    out = releases.select("release_id", "source_file", "declared_rows").join(
        per_release, "release_id", "left")
    counts = ("landed_lines", "repeated_lines", "rejected_lines")
    out = out.select(
        "release_id", "source_file", "declared_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return out.withColumn(
        "matches",
        F.when(F.col("declared_rows").isNotNull(),
               F.col("declared_rows") == F.col("landed_lines")),
    )


def previous_year_index_rows(price_obs: DataFrame, basis: str = PREVIOUS_YEAR_BASIS) -> DataFrame:
    """Price index rows presented relative to the year before (``basis``, compared loosely)."""
    return price_obs.where(normalize_basis("basis") == normalize_basis(F.lit(basis)))


def annual_index_mean(price_obs: DataFrame, basis: str = PREVIOUS_YEAR_BASIS) -> DataFrame:
    """One index per (variable, territory, year): the mean of its non-null values.

    Rows whose index text is neither missing nor a decimal-comma number are dropped;
    repeated rows all count. ``n`` is the number of non-null values.
    """
    rows = previous_year_index_rows(price_obs, basis).where(
        is_number_text("index_value") | is_missing_text("index_value"))
    return (rows.withColumn("index", parse_decimal_comma("index_value"))
            .groupBy("variable", "territory", "year")
            .agg(F.avg("index").alias("index"), F.count("index").alias("n")))


def price_key_violations(price_obs: DataFrame) -> DataFrame:
    """Index years given more than once, and whether their published texts disagree."""
    return (previous_year_index_rows(price_obs)
            .groupBy("variable", "territory", "year")
            .agg(F.count("*").alias("count"),
                 F.count_distinct("index_value").alias("distinct_values"))
            .where(F.col("count") > 1)
            .withColumn("conflicting", F.col("distinct_values") > 1))
