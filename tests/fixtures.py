"""Small invented series for golden tests (values are made up for the tests)."""

from pyspark.sql import SparkSession

SERIES = ("pay", "A", "all", "zł")

# (year, month, value) of one invented monthly series: partial years, an even and an
# odd count, shared months that do not start in January.
MONTHLY = [
    (2020, 1, 100.0), (2020, 2, 110.5), (2020, 3, 149.5),
    (2021, 1, 120.0), (2021, 2, 130.0), (2021, 3, 150.0), (2021, 4, 200.0),
    (2022, 2, 143.0), (2022, 3, 142.5), (2022, 5, 164.5),
]

# Annual index, previous year = 100, with falling prices in 2020.
INDEX = [(2019, 102.0), (2020, 96.0), (2021, 125.0)]

CURRENT_DDL = ("variable STRING, territory STRING, breakdown STRING, unit STRING, "
               "year INT, month INT, value DOUBLE, release_id BIGINT, line_no INT")


def current_frame(spark: SparkSession, rows=MONTHLY, series=SERIES):
    data = [(*series, y, m, v, 1, i + 2) for i, (y, m, v) in enumerate(rows)]
    return spark.createDataFrame(data, CURRENT_DDL)


def index_frame(spark: SparkSession, rows=INDEX):
    return spark.createDataFrame(rows, "year INT, index_value DOUBLE")


def by_key(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}
