"""Column expressions shared by the operators."""

from seriesflow.functions.measures import (
    month_index,
    percent_change,
    percent_label,
    plain_decimal_text,
    safe_ratio,
)
from seriesflow.functions.parsing import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    is_missing_text,
    is_number_text,
    stripped,
    normalize_basis,
    parse_decimal_comma,
)

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "is_missing_text",
    "is_number_text",
    "stripped",
    "month_index",
    "normalize_basis",
    "parse_decimal_comma",
    "percent_change",
    "percent_label",
    "plain_decimal_text",
    "safe_ratio",
]
