"""Where jobs keep the tables they write."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Decimals kept in reported doubles; engines that sum in another order agree to them.
REPORT_DECIMALS = 6


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of ``job`` for input folder ``source``: stable across runs, one per input."""
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/seriesflow/{job}/{key}"


def rounded(df: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Rounds every DOUBLE column to ``decimals`` places for reporting."""
    cols = [F.round(F.col(f.name), decimals).alias(f.name) if isinstance(f.dataType, DoubleType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)
