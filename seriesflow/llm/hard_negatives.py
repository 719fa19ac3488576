"""Hard negatives for contrastive training, from exact integer scores.

A hard negative looks nearly as close to an anchor as a true match does, but has another
label. Scores are inner products of integer vectors. They are computed modulo a few small
primes, where products of float32 matrices are exact, and put together again by Chinese
remaindering, so that ties and limits are decided without rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import matrix

#: Moduli. Residues lie within half of a prime, so DIMENSIONS products of two add up to less
#: than 2**24 and are exact in float32. All nine primes together exceed 2**64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
DIMENSIONS = 1_024
#: Vectors are scaled by this before they are rounded down to integers.
SCALE = 256
#: Largest squared length of an integer vector, so that every score fits 64 bits.
LARGEST_SQUARE = 2.0 ** 62
#: Vectors in a block, anchors that are held against a block together, and at once.
BLOCK_VECTORS = 16_384
BLOCK_ANCHORS = 32_768
ANCHORS_AT_ONCE = 256


def residues(x: np.ndarray, prime: int) -> np.ndarray:
    """Integers modulo a prime, between minus and plus half of it, as float32."""
    rest = x % prime
    return np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)


def product_modulo(a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
    """Inner products of the rows of two matrices of residues, modulo the prime."""
    total = np.zeros((len(a), len(b)), np.int32)
    for k in range(0, a.shape[1], DIMENSIONS):
        total += (a[:, k:k + DIMENSIONS] @ b[:, k:k + DIMENSIONS].T).astype(np.int32) % prime
    return total % prime


def reconstruct(parts: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """The signed integers with the given remainders, which lie within half of the primes' product."""
    value, weight = np.zeros(parts[0].shape, np.int64), 1
    for part, prime in zip(parts, primes):
        digit = (part - value % prime) * pow(weight, -1, prime) % prime
        value += np.where(digit > prime // 2, digit - prime, digit) * weight
        weight *= prime
    return value


def moduli(a: np.ndarray, b: np.ndarray) -> tuple[int, ...]:
    """As many primes as the largest possible score of two integer matrices needs."""
    largest = [float(np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0))) for x in (a, b)]
    needed, count, weight = 2 * largest[0] * largest[1] * (1 + 1e-9) + 1, 1, PRIMES[0]
    while weight <= needed:
        weight *= PRIMES[count]
        count += 1
    return PRIMES[:count]


def exact_scores(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """Inner products of each row of ``a`` with all rows of ``b``, row by row."""
    primes = moduli(a, b)
    held = [residues(b, p) for p in primes]
    for k in range(0, len(a), ANCHORS_AT_ONCE):
        some = a[k:k + ANCHORS_AT_ONCE]
        yield from reconstruct([product_modulo(residues(some, p), x, p) for p, x in zip(primes, held)], primes)


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores, highest first, ties by place."""
    places = np.flatnonzero(allowed)
    if len(places) > count:
        least = np.partition(scores[places], len(places) - count)[len(places) - count]
        above, equal = places[scores[places] > least], places[scores[places] == least]
        places = np.concatenate([above, equal[:count - len(above)]])
    return places[np.lexsort((places, -scores[places]))]


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and ``x``, the vector's integer components, of the rows that can be compared.

    Left out are rows without an id, label or vector, with a null or non-finite component,
    and those too long for their scores to fit 64 bits.
    """
    whole = vectors.selectExpr("cast(vec_id as bigint) vec_id", "cast(label as bigint) label",
                               "cast(embedding as array<double>) embedding")
    whole = whole.where("vec_id is not null and label is not null and "
                        "forall(embedding, c -> c is not null and abs(c) < double('infinity'))")
    scaled = F.transform("embedding", lambda c: F.floor(c * SCALE))
    return whole.select("vec_id", "label", scaled.alias("x")).where(
        F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c) < LARGEST_SQUARE)


def compare(anchors: DataFrame, vectors: DataFrame, size: int,
            choose: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Scores every anchor against all vectors of its length, block by block.

    ``choose`` gets an anchor's row, its scores, and the labels and ids of a block's vectors
    by ascending id. It yields pairs of a number and the places that it picks for it.
    Returns anchor_id, number, vec_id, score. ``size`` is the number of vectors.
    """
    blocks, anchor_blocks = 1 + size // BLOCK_VECTORS, 1 + size // BLOCK_ANCHORS
    # The columns get new names of their own, as both sides may come from one table.
    place = ["size(x) width", "vec_id as vec_id", "label as label", "x as x", "xxhash64(x) digest"]

    def distinct_ids(table: pa.Table) -> pa.Table:
        """Rows by ascending id; of several with one id, the first by label and digest."""
        table = table.sort_by([(name, "ascending") for name in ("vec_id", "label", "digest")])
        return table.take(pa.array(np.unique(table.column("vec_id").to_numpy(), return_index=True)[1]))

    def block(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left) and len(right):
            left, right = distinct_ids(left), distinct_ids(right)
            width = left.column("width")[0].as_py()
            labels, ids = right.column("label").to_numpy(), right.column("vec_id").to_numpy()
            scores = exact_scores(matrix(left.column("x"), width), matrix(right.column("x"), width))
            for anchor, row in zip(left.drop_columns(["x"]).to_pylist(), scores):
                for number, picked in choose(anchor, row, labels, ids):
                    found.append((np.full(len(picked), anchor["vec_id"]), np.full(len(picked), number), ids[picked], row[picked]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "number", "vec_id", "score"])

    asking = anchors.selectExpr(*place, *[c for c in anchors.columns if c not in ("vec_id", "label", "x")],
                                f"pmod(xxhash64(vec_id), {anchor_blocks}) anchor_block",
                                f"explode(sequence(0, {blocks - 1})) block")
    held = vectors.selectExpr(*place, f"cast(pmod(xxhash64(vec_id), {blocks}) as int) block",
                              f"explode(sequence(0L, {anchor_blocks - 1}L)) anchor_block")
    keys = ["width", "anchor_block", "block"]
    return (asking.groupBy(*keys).cogroup(held.groupBy(*keys))
            .applyInArrow(block, "anchor_id bigint, number bigint, vec_id bigint, score bigint"))


def first(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` highest scores of each anchor and number, ties by smaller vec_id, with their rank."""
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best matches, the vectors of other labels that score nearly as high.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id. An
    anchor's positives are its ``positives`` highest other rows of the same label. Negatives
    score at most as high as the positive and at least ``least_percent`` of it; a positive
    below 0 has none. Ties go to the smaller vec_id. Vectors are compared with those of
    their own length; rows with equal ids count once. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score, negative_score.
    """
    known = integer_vectors(vectors)
    size, asking = known.count(), known.where(anchors)

    def same_label(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        yield 0, best(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)

    def near_misses(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        other = labels != anchor["label"]
        for number, limit in enumerate(anchor["limits"]):
            # The least score is rounded up to an integer, so products can't exceed 64 bits.
            yield number, best(scores, other & (scores <= limit) & (scores >= -(-least_percent * limit // 100)), negatives)

    matches = first(compare(asking, known, size, same_label), positives).selectExpr(
        "anchor_id", "rank - 1L number", "vec_id positive_id", "score positive_score").checkpoint()
    limits = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.array_sort(F.collect_list(
        F.struct("number", "positive_score"))), lambda m: m["positive_score"]).alias("limits"))
    found = first(compare(asking.join(limits, "vec_id"), known, size, near_misses), negatives)
    return matches.join(found, ["anchor_id", "number"]).selectExpr(
        "anchor_id", "positive_id", "rank", "vec_id negative_id", "positive_score", "score negative_score")
