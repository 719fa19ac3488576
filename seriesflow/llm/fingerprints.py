"""Fingerprints of whole texts that stay alike when the text is edited.

A text is cut into chunks at places that its own characters decide, so that an edit moves
few cuts. Over each chunk goes a random walk that is the same for all texts: at every step
it notes the character it stands on and, as the step and the character decide, stays or
moves on by one. Walks over two versions of a chunk meet again soon after an edit, which
turns edit distance into a number of steps with other notes. A fingerprint keeps one note
in each of 64 slots, from the step with the smallest hash, as a hexadecimal digit.

Bands of slots, the same for all, bring similar fingerprints together for verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .batches import slices
from .components import components
from .shingles import mixed

SLOTS = 64
#: Characters that decide a cut, one cut in how many places, and the longest chunk.
ANCHOR, CUT_EVERY, LONGEST_CHUNK = 6, 256, 512
#: Likeness from which two documents are near duplicates, and how surely a pair that is just
#: as alike agrees in some band.
NEAR, FOUND = 0.6, 0.92
#: Unlike fingerprints agree in about one slot of this many, as some characters are frequent.
CHANCE = 7
#: Fingerprints that agree in a band by chance, on average; bands widen to keep below.
BY_CHANCE = 200
#: Fingerprints of a band that are compared at once, and rows that one task takes in.
BLOCK_FINGERPRINTS, TASK_ROWS = 1_000, 50_000

_STEPS = 4 * LONGEST_CHUNK
_RANDOM = mixed(np.arange(1, _STEPS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Whether the walk moves on, by step and kind of character.
_MOVES = (mixed(_RANDOM[:, None] + np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.int64)
#: A slot without a note.
_NONE = np.uint64(2**64 - 1)


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text; those of null and empty texts are all zeros."""
    data = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    sizes = np.array([len(d) for d in data])
    best = np.full(len(texts) * SLOTS, _NONE)
    if sizes.sum():
        codes = mixed(np.concatenate(data).astype(np.uint64) + np.uint64(1))
        first = np.cumsum(sizes) - sizes
        starts, ends, keys, owners = chunks(codes, first[sizes > 0], np.flatnonzero(sizes))
        kinds = np.concatenate([(codes & np.uint64(63)).astype(np.uint8), np.zeros(_STEPS, np.uint8)])
        walk(kinds, starts, ends, keys, owners * SLOTS, best)
    notes = np.where(best == _NONE, -1, (best & np.uint64(15)).astype(np.int8)).reshape(-1, SLOTS)
    filled = notes.copy()
    for shift in range(1, SLOTS):
        if (filled >= 0).all():
            break
        filled = np.where(filled < 0, np.roll(notes, -shift, axis=1), filled)
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[np.maximum(filled, 0)]
    return [row.tobytes().decode("ascii") for row in digits]


def chunks(codes: np.ndarray, first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends, keys and texts of chunks; ``first`` has where each text begins."""
    padded = np.concatenate([codes, np.zeros(ANCHOR, np.uint64)])
    anchors = np.zeros(len(codes), np.uint64)
    for k in range(ANCHOR):
        anchors = anchors * np.uint64(0x100000001B3) + padded[k:k + len(codes)]
    anchors ^= anchors >> np.uint64(29)
    cut = anchors % np.uint64(CUT_EVERY) == 0
    anchors[first] = 1
    cut[first] = True
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(codes)))
    parts = -(-lengths // LONGEST_CHUNK)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    keys = mixed(np.repeat(anchors[starts], parts) + number.astype(np.uint64))
    starts = np.repeat(starts, parts) + number * LONGEST_CHUNK
    return (starts, np.append(starts[1:], len(codes)), keys,
            texts[np.searchsorted(first, starts, side="right") - 1])


def walk(kinds: np.ndarray, at: np.ndarray, ends: np.ndarray, keys: np.ndarray, slots: np.ndarray,
         best: np.ndarray) -> None:
    """Walks over all chunks at once and leaves each slot's smallest hash, with its note, in ``best``.

    ``slots`` has the first slot of each chunk's text.
    """
    for step in range(_STEPS):
        going = at < ends
        if not going.all():
            at, ends, keys, slots = at[going], ends[going], keys[going], slots[going]
            if not len(at):
                break
        kind = kinds[at]
        value = mixed(keys + _RANDOM[step])
        np.minimum.at(best, slots + (value >> np.uint64(58)).astype(np.int64),
                      value << np.uint64(6) & ~np.uint64(15) | kind & np.uint64(15))
        at = at + _MOVES[step][kind]


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replaces text columns by their fingerprints: ``columns`` maps each to the new name.

    Other columns stay; repeated rows stay repeated.
    """
    kept = [name for name in texts.columns if name not in columns]
    schema = ", ".join([*(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in kept),
                        *(f"`{name}` string" for name in columns.values())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns)), max_bytes=3_000_000):
            made = [pa.array(fingerprints(batch.column(name).to_pylist()), pa.string()) for name in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *made],
                                             [*kept, *columns.values()])

    return texts.mapInArrow(add, schema)


def likeness(one: str, other: str) -> Column:
    """How alike two fingerprint columns are, from 0 (as by chance) to 1."""
    same = F.lit(0)
    for k in range(1, SLOTS + 1):
        same = same + (F.substring(one, k, 1) == F.substring(other, k, 1)).cast("int")
    return F.greatest(F.lit(0.0), (same / SLOTS - 1 / 16) / (1 - 1 / 16))


def bands(count: int) -> list[list[int]]:
    """The slots of each band, for a table with ``count`` distinct fingerprints.

    Wider bands bring fewer unlike fingerprints together, and take more of them to find as many pairs.
    """
    width = 4
    while width < SLOTS // 4 and count > BY_CHANCE * CHANCE ** width:
        width += 1
    needed = ceil(log(1 - FOUND) / log(1 - (1 / 16 + 15 / 16 * NEAR) ** width))
    disjoint = SLOTS // width
    orders = [np.random.default_rng(k).permutation(SLOTS) if k else np.arange(SLOTS)
              for k in range(-(-needed // disjoint))]
    return [orders[b // disjoint][b % disjoint::disjoint][:width].tolist() for b in range(needed)]


def near_classes(fingerprinted: DataFrame) -> DataFrame:
    """doc_id and class_id (smallest doc_id) of the documents that have a near duplicate.

    ``fingerprinted`` has doc_id and fingerprint. Equal fingerprints are compared as one. All
    that agree in a band are held against each other, a band with many of them block by block.
    """
    distinct = fingerprinted.where("doc_id is not null").groupBy("fingerprint").agg(
        F.min("doc_id").cast("bigint").alias("node"), (F.min("doc_id") < F.max("doc_id")).alias("copied")).checkpoint()
    count = distinct.count()
    banded = bands(count)
    band = F.array(*[F.concat_ws("", F.lit(f"{b}:"), *[F.substring("fingerprint", slot + 1, 1) for slot in slots])
                     for b, slots in enumerate(banded)])
    posted = distinct.select("node", F.unhex("fingerprint").alias("notes"), F.explode(band).alias("band"))
    large = posted.groupBy("band").count().where(F.col("count") > BLOCK_FINGERPRINTS).select(
        "band", "count", F.ceil(F.col("count") / BLOCK_FINGERPRINTS).cast("int").alias("blocks")).checkpoint()
    own = F.expr("cast(pmod(xxhash64(node), blocks) as int)")
    pairs = F.expr("transform(sequence(0, blocks - 1), k -> struct(least(k, own) as i, greatest(k, own) as j))")
    # Every fingerprint of a large band is sent once per block.
    copies = large.agg(F.sum(F.col("count") * (F.col("blocks") - 1))).first()[0] or 0
    tasks = 1 + (count * len(banded) + copies) // TASK_ROWS
    links = (posted.join(broadcast_if_small(large.drop("count")), "band", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", own).withColumn("pair", F.explode(pairs))
             .select(F.xxhash64("band", "pair").alias("part"), "own", "node", "notes")
             .groupBy(F.pmod("part", F.lit(tasks)).alias("task")).applyInArrow(compare_parts, "a bigint, b bigint"))
    roots = components(links).toDF("node", "root")
    classes = distinct.join(roots, "node", "left").where("copied or root is not null").select(
        "fingerprint", F.coalesce("root", "node").alias("class_id"))
    return fingerprinted.join(classes, "fingerprint").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def compare_parts(table: pa.Table) -> pa.Table:
    """Links between similar fingerprints within each part: one block of a band, or two."""
    parts, own, nodes = (table.column(name).to_numpy() for name in ("part", "own", "node"))
    notes = np.frombuffer(b"".join(table.column("notes").to_pylist()), np.uint64).reshape(-1, SLOTS // 16)
    order = np.argsort(parts, kind="stable")
    found = []
    for rows in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
        if len(rows) > 1:
            found += [(rows[i], rows[j]) for i, j in spanning_links(notes[rows], own[rows])]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": nodes[a], "b": nodes[b]})


def spanning_links(notes: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar fingerprints that connect all connected ones; of two blocks, only across."""
    other = np.zeros((len(notes), len(notes)), np.uint8)
    for word in notes.T:
        differing = word[:, None] ^ word
        differing |= differing >> np.uint64(2)
        differing |= differing >> np.uint64(1)
        other += np.bitwise_count(differing & np.uint64(0x1111111111111111))
    near = np.tri(len(notes), k=-1, dtype=bool) & (other <= int(SLOTS * (1 - NEAR) * 15 / 16 + 1e-9))
    if (blocks != blocks[0]).any():
        near &= blocks[:, None] != blocks
    parent, links = np.arange(len(notes)), []
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        earlier = np.flatnonzero(near[i])
        for root, first in zip(*np.unique(parent[earlier], return_index=True)):
            if root != parent[i]:
                links.append((i, int(earlier[first])))
                parent[parent == root] = parent[i]
    return links
