"""seriesflow: Spark jobs for periodic economic series such as wages and price indexes.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so a single job handles any number of series on a cluster.
"""

SERIES_KEYS = ("variable", "territory", "breakdown", "unit")
"""Columns that identify one published series."""

__all__ = ["SERIES_KEYS"]
