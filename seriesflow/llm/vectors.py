"""Nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a few pivots, nearest first. Vectors
that are near each other see them in much the same order. Each block of the index holds,
for every pivot, a list of the places that the pivot has in the orders of the block's
vectors. A search adds up, list by list, how far these places are from those of the query
(the footrule distance), and compares the best candidates by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots are taken from a sample of this many vectors, which a hash of the id chooses.
SAMPLED_VECTORS = 1_000
PIVOTS = 128
#: Vectors in a block of the index, and queries that are held against it at once.
BLOCK_VECTORS = 5_000
BLOCK_QUERIES = 2_000
#: Part of a block's vectors, and least number, that are compared exactly.
CANDIDATE_PART = 0.08
LEAST_CANDIDATES = 200


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (double) of the vectors that have a direction.

    Left out are null and zero vectors and those that hold a null, NaN or infinite number.
    """
    whole = vectors.selectExpr("cast(vec_id as bigint) vec_id", "cast(embedding as array<double>) embedding")
    return whole.where("vec_id is not null and exists(embedding, x -> x <> 0) and "
                       "forall(embedding, x -> x is not null and abs(x) < double('infinity'))")


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to PIVOTS different vectors of a sample of equally long ones."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_VECTORS).select("embedding").collect()
    return np.array(list(dict.fromkeys(tuple(row.embedding) for row in rows))[:PIVOTS])


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in the order that each vector sees them in."""
    squares = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(np.argsort(squares, axis=1, kind="stable"), axis=1, kind="stable").astype(np.uint8)


def build_index(vectors: DataFrame, pivots: np.ndarray, blocks: int) -> DataFrame:
    """The vectors, as long as the pivots, with the places of all pivots and the block they are kept in."""
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = places(matrix(batch.column("embedding"), pivots.shape[1]), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in seen], pa.binary())],
                                             [*batch.schema.names, "places"])

    return (vectors.mapInArrow(order, "vec_id bigint, embedding array<double>, places binary")
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def search(index: DataFrame, queries: DataFrame, width: int, blocks: int, query_blocks: int,
           nearest: int = 10) -> DataFrame:
    """The ``nearest`` vectors found for each query: query_id, rank, vec_id and score.

    ``queries`` are rows of an index; vectors have ``width`` numbers. The score is the Euclidean distance; ties go to the
    smaller vec_id. A query isn't its own neighbour, and rows with equal ids count once.
    """
    def compare(table: pa.Table) -> pa.Table:
        asked = table.column("asks").to_numpy()
        parts = []
        for wanted in (True, False):
            rows = table.filter(pa.array(asked == wanted))
            ids, first = np.unique(rows.column("vec_id").to_numpy(), return_index=True)
            rows = rows.take(pa.array(first))
            seen = np.frombuffer(b"".join(rows.column("places").to_pylist()), np.uint8).reshape(len(ids), -1 if len(ids) else 0)
            parts.append((ids, matrix(rows.column("embedding"), width), seen.astype(np.int16)))
        (query_ids, query_vectors, query_places), (ids, vectors, seen) = parts
        found: list[tuple[np.ndarray, ...]] = []
        if len(ids):
            lists = np.ascontiguousarray(seen.T)
            some = min(len(ids), max(LEAST_CANDIDATES, int(len(ids) * CANDIDATE_PART)))
            for query_id, vector, own in zip(query_ids, query_vectors, query_places):
                footrule = np.zeros(len(ids), np.int32)
                for postings, place in zip(lists, own):
                    footrule += np.abs(postings - place)
                near = np.flatnonzero(footrule <= np.partition(footrule, some - 1)[some - 1])
                near = near[ids[near] != query_id]
                scores = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], scores))[:nearest]
                found.append((np.full(len(best), query_id), ids[near[best]], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    columns = ["query_block", "block", "asks", "vec_id", "embedding", "places"]
    asking = queries.drop("block").withColumns({
        "query_block": F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"), "asks": F.lit(True)}).withColumn(
        "block", everywhere(blocks))
    held = index.withColumn("asks", F.lit(False)).withColumn("query_block", everywhere(query_blocks))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asking.select(columns).union(held.select(columns)).groupBy("query_block", "block")
            .applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, asks: str, nearest: int = 10) -> DataFrame:
    """Searches all vectors (vec_id, embedding) for the neighbours of those that meet ``asks``.

    Vectors of different lengths have no distance, so each length has an index of its own.
    """
    known = usable(vectors).withColumn("width", F.size("embedding"))
    found = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    for size in known.groupBy("width").agg(F.count("*").alias("all"), F.count_if(F.expr(asks)).alias("asking")).collect():
        if size["asking"]:
            blocks, query_blocks = 1 + size["all"] // BLOCK_VECTORS, 1 + size["asking"] // BLOCK_QUERIES
            own = known.where(F.col("width") == size["width"]).drop("width")
            index = build_index(own, choose_pivots(own), blocks).checkpoint()
            found = found.union(search(index, index.where(asks), size["width"], blocks, query_blocks, nearest))
    return found
