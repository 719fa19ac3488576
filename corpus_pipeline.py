"""From raw documents to token ids for training.

Every stage is a function of (spark, docs, folder) that returns what it keeps. Models are
trained on the folder's own labels. ``run`` writes each stage's result to the shared
checkpoint folder and reads it back, so a lost executor costs one stage at most.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import bpe, jobs, mixing, near_duplicates, quality, toxicity
from seriesflow.operators.joins import broadcast_if_small
from seriesflow.plans.workspace import shared_root
from seriesflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that score as toxic."""
    model = toxicity.train_on_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.keep_ordinary(docs, model)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those of low quality."""
    weights = quality.train_on_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality.keep_good(docs, weights)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Rows that share an id are told apart by their text. Rows that share both count as one.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("_repeated"))
    if repeated.isEmpty():
        return without_copies(docs)
    marked = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text").join(
        broadcast_if_small(repeated), F.col("doc_id") == F.col("_repeated"), "left")
    # Digests of 63 bits stand in for repeated ids, below all others.
    key = F.when(F.col("_repeated").isNull(), F.col("doc_id")).otherwise(
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) - F.lit(2 ** 63 - 1) - 1)
    keyed = marked.select("_row", key.alias("doc_id"), "text")
    alone, shared = keyed.where("doc_id is null or doc_id >= 0"), keyed.where("doc_id < 0").dropDuplicates(["doc_id"])
    return without_copies(alone.union(shared).checkpoint()).select("_row.*")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents whose id, which no other has, is the smallest of its class."""
    extra = near_duplicates.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(broadcast_if_small(extra), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose tokens have the target shares of source, language and topic."""
    # The row travels as one column, so that its own columns may have any names.
    counted = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "lang", mixing.topic().alias("topic"),
                          mixing.word_count().alias("n_tokens"))
    chances = mixing.with_chance(counted, jobs.MIXTURE, "n_tokens", jobs.MIXTURE_PART)
    return chances.where(mixing.drawn("chance")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens and ids (little-endian 32-bit)."""
    return bpe.encode_documents(docs, jobs.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_copies),
    ("mixture", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    target = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
