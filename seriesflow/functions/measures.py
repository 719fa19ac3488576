"""Arithmetic on measures: ratios, percent changes and their labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def percent_change(current, previous) -> Column:
    """(current - previous) / previous * 100, null when either is null or previous is 0."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def percent_label(pct) -> Column:
    """A percentage as text with exactly two decimals and a '%' sign; null stays null.

    ``format_number`` with a pattern rounds the exact binary value half to even and
    adds no grouping separators, so 2.675 gives '2.67%' and 0.125 gives '0.12%'.
    """
    return F.concat(F.call_function("format_number", _col(pct), F.lit("0.00")), F.lit("%"))


def plain_decimal_text(x) -> Column:
    """A double as plain decimal text (shortest digits, no exponent, no grouping)."""
    return F.call_function("format_number", _col(x), F.lit("0." + "#" * 24))


def month_index(year="year", month="month") -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return _col(year) * F.lit(12) + _col(month) - F.lit(1)
