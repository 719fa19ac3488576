"""Parsing of measures published as text with a decimal comma."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in the published files.
MISSING_TOKENS = ("NA", "NaN")

# The whole text: an optional minus sign, digits, and optionally a comma and digits.
NUMBER_PATTERN = r"^-?[0-9]+(,[0-9]+)?\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


# White space that may surround published text, no-break spaces included.
WHITE_SPACE = " \t\n\r\f\v\u00a0\u2007\u202f"


def stripped(text) -> Column:
    """The text without white space at either end."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def is_missing_text(text) -> Column:
    """True when stripped text is null, empty or one of the missing-value tokens."""
    t = stripped(text)
    return t.isNull() | (t == "") | t.isin(*MISSING_TOKENS)


def is_number_text(text) -> Column:
    """True when stripped text is a number written with a decimal comma."""
    # Most texts are plain numbers, so only the others are stripped.
    return _col(text).rlike(NUMBER_PATTERN) | stripped(text).rlike(NUMBER_PATTERN)


def parse_decimal_comma(text) -> Column:
    """The number in decimal-comma text, or null when the text is missing or malformed.

    Callers decide what malformed text means (reject the line, drop the row) with
    ``is_missing_text`` and ``is_number_text``; this expression never raises.
    """
    def number(t: Column) -> Column:
        return F.replace(t, F.lit(","), F.lit(".")).cast("double")

    return (F.when(_col(text).rlike(NUMBER_PATTERN), number(_col(text)))
            .when(stripped(text).rlike(NUMBER_PATTERN), number(stripped(text))))


def normalize_basis(basis) -> Column:
    """Presentation basis trimmed and lower-cased, for comparing with 'previous year = 100'."""
    return F.lower(stripped(basis))
