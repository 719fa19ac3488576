"""Reading the landed Parquet tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

TABLES = ("wage_obs", "releases", "price_obs", "indicator_obs", "territories")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
