"""Text quality from each document's own form and from the company it keeps.

A logistic classifier over the form of a text (letters, signs, repetition, length) gives
each document a probability of being good. Sites and their sections then get posteriors by
empirical Bayes: a section's mean is shrunk toward its site's, a site's toward that of all
documents, the more so the fewer documents it has and the less sites differ. A document's
score is its own evidence with the odds of its section against the average in place of
the odds of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .batches import slices
from .logistic import fit_logistic, probability

#: Bound on the labelled documents of each class that are brought together for training.
TRAINING_DOCUMENTS = 3_000
#: Documents that score below this are rejected.
LEAST_QUALITY = 0.4
#: Smallest and largest number of documents that a prior may weigh.
PRIOR_DOCUMENTS = (2.0, 10_000.0)

_LETTERS, _CAPITALS, _DIGITS, _BARS, _SIGNS, _SPACES = range(6)
_KINDS = np.full(256, _LETTERS, np.uint8)
for _byte in range(128):
    _char = chr(_byte)
    _KINDS[_byte] = (_SPACES if _char.isspace() else _CAPITALS if _char.isupper() else _DIGITS if _char.isdigit()
                     else _BARS if _char == "|" else _LETTERS if _char.isalpha() or _char in ".,'-" else _SIGNS)


def text_form(text: str | None) -> list[float]:
    """Shares of capitals, digits, bars and signs, repetition of words and lines, and lengths."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(_KINDS[data], minlength=6)
    size = max(1, len(data) - counts[_SPACES])
    words = (text or "").split()
    lines = (text or "").split("\n")
    shares = counts[[_CAPITALS, _DIGITS, _BARS, _SIGNS]] / size
    return [*np.sqrt(shares), 1 - len(set(words)) / max(1, len(words)), 1 - len(set(lines)) / len(lines),
            np.log1p(len(words)) / 5, min(size / max(1, len(words)), 20) / 5]


def document_scores(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Probability of each text to be good, by its form alone."""
    return probability(np.array([text_form(t) for t in texts]).reshape(-1, len(weights) - 1), weights)


def train_on_documents(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the form classifier, from labelled documents (``labels``: doc_id, quality).

    Up to TRAINING_DOCUMENTS of each class are taken, in an order that a hash of the id
    decides. Without both classes all documents are taken for good.
    """
    known = labels.where("doc_id is not null and quality is not null").selectExpr(
        "doc_id", "cast(quality as int) quality")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("quality = 1").orderBy(*order).limit(TRAINING_DOCUMENTS).union(
        known.where("quality = 0").orderBy(*order).limit(TRAINING_DOCUMENTS))
    rows = (documents.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id").select("text", "quality").toPandas())
    if rows.quality.nunique() < 2:
        return np.array([5.0, *[0.0] * len(text_form(""))])
    known_share = {r.quality: r.n for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    weights = fit_logistic(np.array([text_form(t) for t in rows.text]), rows.quality.to_numpy(float), penalty=0.01)
    taken = rows.quality.value_counts()
    weights[0] += np.log(known_share[1] / known_share[0]) - np.log(taken[1] / taken[0])
    return weights


def site_posteriors(scores: DataFrame) -> DataFrame:
    """Posterior quality of every section, from scored documents (site, section, score).

    Returns site, section and ``odds``: the logarithm of the section's odds of holding good
    documents against the odds of all documents. Sites are summed before they are compared,
    so one that holds a large share of all documents costs no more than another.
    """
    def spread(total: str, count: str) -> Column:
        """Weight of a prior, in documents, from how much the means under it differ."""
        mean = F.sum(total) / F.sum(count)
        between = F.sum(F.pow(F.col(total), 2) / F.col(count)) / F.sum(count) - F.pow(mean, 2)
        noise = mean * (1 - mean) * F.count("*") / F.sum(count)
        return F.least(F.lit(PRIOR_DOCUMENTS[1]), F.greatest(
            F.lit(PRIOR_DOCUMENTS[0]), mean * (1 - mean) / F.greatest(between - noise, F.lit(1e-9))))

    # Kept, as it is used several times: texts are scored once for it.
    sections = scores.groupBy("site", "section").agg(F.sum("score").alias("good"), F.count("*").alias("n")).checkpoint()
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"),
                                         spread("good", "n").alias("section_prior"))
    world = sites.agg((F.sum("site_good") / F.sum("site_n")).alias("mean"),
                      spread("site_good", "site_n").alias("site_prior"))
    site_mean = (F.col("site_good") + F.col("site_prior") * F.col("mean")) / (F.col("site_n") + F.col("site_prior"))
    section_mean = (F.col("good") + F.col("section_prior") * site_mean) / (F.col("n") + F.col("section_prior"))

    def log_odds(p: Column) -> Column:
        bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
        return F.log(bounded / (1 - bounded))

    one = world.first()  # two numbers
    return (sections.join(sites, "site")
            .withColumns({"mean": F.lit(one["mean"] or 0.5), "site_prior": F.lit(one["site_prior"] or 1.0)})
            .select("site", "section", (log_odds(section_mean) - log_odds(F.col("mean"))).alias("odds")))


def with_site_odds(documents: DataFrame, weights: np.ndarray, site: str, section: str) -> tuple[DataFrame, str]:
    """The documents with the odds of their section in one more column, and its name.

    ``site`` and ``section`` are columns; a null counts as a site or section of its own.
    """
    place = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (site, section)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = document_scores(batch.column("text").to_pylist(), weights)
            yield pa.RecordBatch.from_arrays([batch.column("site"), batch.column("section"), pa.array(scores)],
                                             ["site", "section", "score"])

    scores = documents.select(place[0].alias("site"), place[1].alias("section"), "text").mapInArrow(
        score, "site string, section string, score double")
    used = {name.lower() for name in documents.columns}
    names = [next(n for k in range(len(used) + 1) if (n := f"{base}_{k}") not in used)
             for base in ("site", "section", "odds")]
    posteriors = broadcast_if_small(site_posteriors(scores).toDF(*names))
    joined = documents.join(posteriors, (place[0] == F.col(names[0])) & (place[1] == F.col(names[1])), "left")
    return joined.drop(*names[:2]), names[2]


def combined(texts: list[str | None], odds: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability to be good from a text's form and the odds of its section."""
    own = document_scores(texts, weights)
    shift = np.exp(-np.nan_to_num(odds.to_numpy(zero_copy_only=False).astype(float)))
    return own / (own + (1 - own) * shift)


def score_documents(documents: DataFrame, weights: np.ndarray, site: str = "source",
                    section: str = "lang") -> DataFrame:
    """doc_id and the probability that the document is good.

    Null and empty texts are scored by their (empty) form; repeated rows stay repeated.
    """
    joined, odds = with_site_odds(documents, weights, site, section)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = combined(batch.column("text").to_pylist(), batch.column("odds"), weights)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return (joined.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col(odds).alias("odds"))
            .mapInArrow(score, "doc_id bigint, score double"))


def keep_good(documents: DataFrame, weights: np.ndarray, site: str = "source", section: str = "lang") -> DataFrame:
    """The documents that score LEAST_QUALITY or more, with all their columns."""
    joined, odds = with_site_odds(documents, weights, site, section)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = combined(batch.column("text").to_pylist(), batch.column(odds), weights)
            yield batch.filter(pa.array(scores >= LEAST_QUALITY)).drop_columns([odds])

    return joined.select(*documents.columns, odds).mapInArrow(keep, documents.schema)
