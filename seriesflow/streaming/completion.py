"""When each published file has landed in full, told while its lines still stream in.

Lines and files are read as one stream, so that both move on together and a stopped run
resumes with both. Each micro-batch stores how many lines landed at which time, under its
own number; a replayed batch replaces its counts. Lines may come before their file or long
after it, so nothing is ever dropped for being late.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.operators.joins import broadcast_if_small
from seriesflow.plans.workspace import job_folder
from seriesflow.sources.stores import overwrite_partitions, read_if_exists
from seriesflow.streaming.current import BATCH_BYTES, run_to_end, wage_obs_stream

RELEASE_SCHEMA = "release_id BIGINT, loaded_at TIMESTAMP_NTZ, declared_rows BIGINT"
COUNT_SCHEMA = ("release_id BIGINT, loaded_at TIMESTAMP_NTZ, lines BIGINT, published BOOLEAN, declared_rows BIGINT, "
                "batch_id BIGINT")


def landings(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Lines and files as one table or stream: what landed when, and what each file declares."""
    return lines.select("release_id", "loaded_at", F.lit(False).alias("published"), F.lit(None).cast("bigint").alias("declared_rows")
                        ).unionByName(releases.select("release_id", "loaded_at", F.lit(True).alias("published"), "declared_rows"))


def landed_counts(landed: DataFrame) -> DataFrame:
    """Lines per file and time of landing; a file has one more row, in which ``published`` is true."""
    return landed.groupBy("release_id", "loaded_at", "published").agg(
        F.count_if(~F.col("published")).alias("lines"), F.max("declared_rows").alias("declared_rows"))


def release_completion(counts: DataFrame) -> DataFrame:
    """Per file the lines landed so far, and when they first were as many as it declares.

    Counts of the same time from several batches add up. Lines are first counted per second
    and file; only the second in which a file became complete is looked at more closely, so
    a file with most of the lines is never put in order as a whole. complete_at is null while
    lines are missing and where nothing or less than one line is declared. Lines of unknown
    files are left out.
    """
    files = counts.where("published").groupBy("release_id").agg(F.max("declared_rows").alias("declared_rows"))
    # Time zones don't matter to the text of a time, which sorts like the time itself.
    lines = counts.where("not published").withColumn("_second", F.col("loaded_at").cast("string").substr(1, 19))
    in_order = Window.partitionBy("release_id").orderBy("_second")
    seconds = (lines.groupBy("release_id", "_second").agg(F.sum("lines").alias("_n"))
               .withColumn("_so_far", F.sum("_n").over(in_order)))
    reached = (seconds.join(broadcast_if_small(files), "release_id")
               .where("declared_rows >= 1 and _so_far >= declared_rows and _so_far - _n < declared_rows")
               .select("release_id", "_second", (F.col("declared_rows") - F.col("_so_far") + F.col("_n")).alias("_missing")))
    within = Window.partitionBy("release_id").orderBy("loaded_at")
    complete = (lines.join(broadcast_if_small(reached), ["release_id", "_second"])
                .groupBy("release_id", "loaded_at", "_missing").agg(F.sum("lines").alias("_n"))
                .withColumn("_so_far", F.sum("_n").over(within)).where("_so_far >= _missing")
                .groupBy("release_id").agg(F.min("loaded_at").alias("complete_at")))
    landed = lines.groupBy("release_id").agg(F.sum("lines").alias("landed_rows"))
    return files.join(landed, "release_id", "left").join(complete, "release_id", "left").select(
        "release_id", "declared_rows", F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"), "complete_at")


def follow_landings(spark: SparkSession, landed: DataFrame, base: str) -> DataFrame:
    """Runs a stream of ``landings`` to its present end; the completion of all files seen under ``base``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(landed_counts(batch).withColumn("batch_id", F.lit(batch_id)), f"{base}/counts", ["batch_id"])

    run_to_end(landed, f"{base}/checkpoint", store)
    counts = read_if_exists(spark, f"{base}/counts", COUNT_SCHEMA)
    return release_completion(spark.createDataFrame([], COUNT_SCHEMA) if counts is None else counts)


def stream_release_completion(spark: SparkSession, folder: str) -> DataFrame:
    """When each file of ``folder`` had landed in full, from its lines and files as streams."""
    releases = (spark.readStream.schema(RELEASE_SCHEMA).option("maxBytesPerTrigger", BATCH_BYTES)
                .parquet(f"{folder.rstrip('/')}/releases.parque[t]"))
    return follow_landings(spark, landings(wage_obs_stream(spark, folder), releases),
                           job_folder(spark, "stream_release_completion", folder))


STREAM_RELEASE_COMPLETION_SQL = """
SELECT r.release_id, r.declared_rows, count(w.release_id) AS landed_rows,
       CASE WHEN r.declared_rows >= 1 THEN list_sort(list(w.loaded_at))[r.declared_rows] END AS complete_at
FROM releases r LEFT JOIN wage_obs w ON w.release_id = r.release_id GROUP BY r.release_id, r.declared_rows"""
