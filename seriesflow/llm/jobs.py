"""Jobs ``job(spark, folder) -> DataFrame`` that apply the operators to whole tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import bpe, html_text, mixing, near_duplicates, quality, repeated_text, toxicity, vectors, whitening, wordpiece

#: Vocabulary file, below the folder that TOKENIZER_DIR names, for token ids and counts.
WORD_VOCABULARY = "word_bpe_49k.json"

#: Shares of all tokens that a training mixture is to have; the rest goes to what isn't named.
MIXTURE = {
    "source": {"src0": 0.2},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "topic": {"legal": 0.05, "contact": 0.15},
}
#: Part of all tokens that the mixture keeps.
MIXTURE_PART = 0.6


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), vocabulary_path())
    return bpe.decode_documents(encoded, vocabulary_path()).selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256) ids_sha256", "sha2(decoded, 256) decoded_sha256")


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return wordpiece.count_pieces(read_table(spark, folder, "documents"), vocabulary_path())


def labels_to_learn_from(spark: SparkSession, folder: str) -> DataFrame:
    """Labels without the quarter of the documents that is held out to measure accuracy."""
    return read_table(spark, folder, "labels").where(~held_out("doc_id"))


def held_out(column: str) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its held-out flag and predicted label."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_on_documents(documents, labels_to_learn_from(spark, folder))
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its form, its source and the language within the source."""
    documents = read_table(spark, folder, "documents")
    weights = quality.train_on_documents(documents, labels_to_learn_from(spark, folder))
    return quality.score_documents(documents, weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= quality.LEAST_QUALITY).alias("kept"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's shingle set and the class of near duplicates it is in."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be in the training mixture, and whether it is."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", mixing.topic().alias("topic"), mixing.word_count().alias("n_tokens"))
    return (mixing.with_chance(documents, MIXTURE, "n_tokens", MIXTURE_PART)
            .withColumn("chosen", mixing.drawn("chance")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    return html_text.extract_pages(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vectors.nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The leading uncorrelated components of every vector."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text an earlier document has too, and a digest of the rest."""
    return repeated_text.remove_repeated(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "octet_length(kept) + aggregate(removed, 0L, (n, s) -> n + s.stop - s.start) n_bytes",
        "aggregate(removed, 0L, (n, s) -> n + s.stop - s.start) n_removed", "cast(size(removed) as bigint) n_spans",
        "sha2(kept, 256) kept_sha256")
