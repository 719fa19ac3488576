"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained on labelled documents: one on ordinary text, one on
what toxic documents say and ordinary ones hardly do, as beginnings of words. A text is cut into short windows
and each window is compressed twice, with the ordinary dictionary alone and with the toxic
one before it. How many windows the toxic dictionary makes shorter, by how many bytes,
is calibrated to a probability on the labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices
from .logistic import fit_logistic, probability

#: Bound on the labelled documents of each class that are brought together for training.
TRAINING_DOCUMENTS = 3_000
WINDOW_BYTES = 48
#: Windows overlap by this much, so that no short word is cut in both.
OVERLAP_BYTES = 10
ORDINARY_BYTES = 16_000
#: Characters of a word's beginning, the space before it included. The compressor finds no
#: shorter matches. A beginning tells toxic text if it is STEM_RATIO times as frequent there and
#: in STEM_SHARE of the toxic documents. A document adds STEM_REPEATS occurrences at most, so
#: that none decides alone.
SHORTEST_STEM, LONGEST_STEM = 6, 16
STEM_RATIO = 12.0
STEM_SHARE = 0.03
STEM_REPEATS = 8
#: Savings per window, in bytes, from which windows are counted.
SAVED_BYTES = (1, 2, 3, 4, 5, 7)
#: Both dictionaries end with this line and every window begins with it, so that each window
#: is shorter when compressed and lengths compare byte by byte.
LINE = bytes(range(1, 33)) * 2
#: Scores from this on mean that a document is toxic.
TOXIC_SCORE = 0.3


def normalised(text: str | None) -> str:
    """Lower-case words with single spaces between and around them; empty without words."""
    words = (text or "").lower().split()
    return f" {' '.join(words)} " if words else ""


class ToxicityModel:
    """Dictionaries and calibration, small enough to travel with each task."""

    def __init__(self, ordinary: bytes, toxic: bytes, rate: float):
        self.ordinary, self.toxic, self.rate = ordinary, toxic, rate
        self.weights = np.array([np.log(rate / (1 - rate)), *[0.0] * (len(SAVED_BYTES) + 1)])

    def compressors(self) -> list[Callable[[bytes], bytes]]:
        """One that knows ordinary text, and one that knows toxic words besides."""
        made = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            settings = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_GREEDY, min_match=SHORTEST_STEM, window_log=17, hash_log=15, chain_log=15,
                search_log=4, write_content_size=False, write_checksum=False, write_dict_id=False)
            dictionary = zstandard.ZstdCompressionDict(content + LINE, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
        return made

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text: logarithms of the numbers of windows by savings, and of all windows."""
        rows = np.zeros((len(texts), len(SAVED_BYTES) + 1))
        if not self.toxic:
            return rows
        plain, knowing = self.compressors()
        step = WINDOW_BYTES - OVERLAP_BYTES
        for row, text in zip(rows, texts):
            data = normalised(text).encode("utf-8", "replace")
            windows = [LINE + data[i:i + WINDOW_BYTES] for i in range(0, max(1, len(data) - OVERLAP_BYTES), step)]
            saved = np.array([len(plain(w)) - len(knowing(w)) for w in windows])
            row[:] = *((saved >= n).sum() for n in SAVED_BYTES), len(windows)
        return np.log1p(rows)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return probability(self.evidence(texts), self.weights)


def without_near_copies(texts: list[str]) -> list[str]:
    """The texts, one of each group that shares most of its word triples.

    Copies of one toxic document would otherwise make all of its wording look toxic.
    """
    seen, kept = set(), []
    for text in texts:
        words = text.split()
        triples = np.array([crc32(" ".join(words[i:i + 3]).encode("utf-8", "replace"))
                            for i in range(max(1, len(words) - 2))], dtype=np.uint64)
        keys = {(k, int((triples * np.uint64(odd) % np.uint64(2**32)).min()))
                for k, odd in enumerate((2654435761, 2246822519, 3266489917, 668265263))}
        if not keys & seen:
            kept.append(text)
        seen |= keys
    return kept


def stems(texts: list[str]) -> tuple[Counter, Counter]:
    """How often the texts hold each beginning of a word, and in how many texts it is."""
    found, holding = Counter(), Counter()
    for text in texts:
        own = Counter()
        for word, n in Counter(text.split()).items():
            for end in range(SHORTEST_STEM, min(len(word) + 2, LONGEST_STEM) + 1):
                own[f" {word} "[:end]] += n
        found.update({stem: min(n, STEM_REPEATS) for stem, n in own.items()})
        holding.update(own.keys())
    return found, holding


def telling_stems(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Beginnings of words that tell toxic texts from ordinary ones, the most frequent last.

    Occurrences are compared, not texts: a word that ordinary texts of one language hold now
    and then still tells, if toxic ones repeat it. Each goes on for as long as at least half
    of its occurrences do. Writing without spaces has few words, so little is learnt from it.
    """
    (found, holding), (usual, _) = stems(toxic), stems(ordinary)
    least = max(3, STEM_SHARE * len(toxic))
    telling = {stem for stem, n in found.items() if holding[stem] >= least
               and n / len(toxic) >= STEM_RATIO * (usual[stem] + 0.5) / len(ordinary)}
    longer = {}
    for stem in sorted(telling, key=lambda s: (found[s], s)):
        if 2 * found[stem] >= found[stem[:-1]]:
            longer[stem[:-1]] = stem
    chosen = set()
    for stem in telling:
        if stem[:-1] not in telling:
            while stem in longer:
                stem = longer[stem]
            chosen.add(stem)
    return sorted(chosen, key=lambda s: (found[s], s))


def dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on the samples; the samples themselves if they are few."""
    if sum(map(len, samples)) <= ORDINARY_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(ORDINARY_BYTES, samples, k=64, d=6).as_bytes()


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """A model from labelled texts; without both classes it scores every text alike."""
    labels = np.array(toxic, dtype=float)
    rate = (labels.sum() + 0.5) / (len(labels) + 10)
    bad, good = (without_near_copies([normalised(t) for t, x in zip(texts, toxic) if x == kind]) for kind in (1, 0))
    if not bad or not good:
        return ToxicityModel(b"", b"", rate)
    samples = [text[i:i + 2000].encode("utf-8", "replace") for text in good for i in range(0, len(text), 2000)]
    model = ToxicityModel(dictionary(samples), "".join(telling_stems(bad, good)).encode("utf-8", "replace"), rate)
    model.weights = fit_logistic(model.evidence(texts), labels)
    return model


def train_on_documents(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on labelled documents (``labels``: doc_id, toxic).

    Up to TRAINING_DOCUMENTS of each class are taken, in an order that a hash of the id
    decides, which bounds what the driver holds; rows without a label or text are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").selectExpr("doc_id", "cast(toxic as int) toxic")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("toxic = 1").orderBy(*order).limit(TRAINING_DOCUMENTS).union(
        known.where("toxic = 0").orderBy(*order).limit(TRAINING_DOCUMENTS))
    share = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rows = (documents.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas())
    model = train(rows.text.tolist(), rows.toxic.tolist())
    # The classes are taken in other proportions than they have; the intercept makes up for it.
    taken = rows.toxic.value_counts()
    if len(taken) == 2:
        model.weights[0] += np.log(share[1] / share[0]) - np.log(taken[1] / taken[0])
    return model


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability that the whole text is toxic.

    Null and empty texts get the score of a text without evidence; repeated rows stay
    repeated; other columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(batch.column("text").to_pylist()))], ["doc_id", "score"])

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def keep_ordinary(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below TOXIC_SCORE, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(model.scores(batch.column("text").to_pylist()) < TOXIC_SCORE))

    return documents.mapInArrow(keep, documents.schema)
