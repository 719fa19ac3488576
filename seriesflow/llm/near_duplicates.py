"""Documents whose word shingles have a Jaccard similarity of 0.75 or more, without loss.

Two similar sets share many shingles, and in any fixed order of all shingles they share
some of the first ones of each: with n shingles, the first n - ceil(0.75 n) + m hold m
shared ones. That allows for three steps, each exact:

1. Every document posts the first half of its shingles in hash order, where as many as a
   quarter of it must be shared. A document too few of whose posted shingles occur
   elsewhere has no partner. Only shingles travel here, never pairs.
2. The others order their shingles rarest first. Documents that share one of the first
   n - ceil(0.75 n) + 1 belong to one group; groups are found by connecting each document
   with one other per shingle.
3. Within a group each document lengthens its prefix as far as this lowers the estimated
   number of candidates, and as many more shared tokens are asked for. Candidates that
   aren't yet connected are compared in full.

A large group is cut into blocks and each pair of blocks is one task; what leaves a task
is at most one link per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .batches import slices
from .components import components
from .shingles import SLICE_BYTES, shingle_sets

#: Shingles that are brought together at once, when posting and when comparing.
POSTED_AT_ONCE = 1_000_000
BLOCK_SHINGLES = 1_500_000
#: Matches that a lengthened prefix may ask for.
MATCHES = (1, 2, 4, 8, 16, 32)
#: Candidates whose whole sets are compared with a document's in one step.
COMPARED_AT_ONCE = 16
_KNOWN = 0xFFFF  # place of a shingle without an owner
_NOBODY = np.iinfo(np.int64).min


def shared_at_least(n):
    """Least number of shingles that a set of ``n`` shares with a similar one."""
    return (3 * n + 3) // 4


def describe(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a digest of the set of every row; null where the set is empty."""
    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())],
                ["doc_id", "n_shingles", "digest"])

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        describe_batches, "doc_id bigint, n_shingles bigint, digest binary")


def repeated_shingles(documents: DataFrame, buckets: int) -> DataFrame:
    """How many posted shingles of a document occur elsewhere: doc_id, hits.

    Shingles that repeat within a task are settled there and leave it once.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, held = [], [], 0
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"))):
                if len(found) and doc_id is not None:
                    ids.append(doc_id)
                    sets.append(found[:len(found) - shared_at_least(len(found)) + (len(found) + 3) // 4])
                    held += len(sets[-1])
            if held >= POSTED_AT_ONCE or len(ids) > _KNOWN - 20_000:
                yield posted(np.array(ids), sets, buckets)
                ids, sets, held = [], [], 0
        if ids:
            yield posted(np.array(ids), sets, buckets)

    return (documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
            .mapInArrow(post, "origin bigint, bucket bigint, ids binary, owners binary, shingles binary")
            .groupBy("bucket").applyInArrow(count_repeated, "origin bigint, ids binary, hits binary")
            .groupBy("origin").applyInArrow(sum_hits, "doc_id bigint, hits bigint"))


def posted(ids: np.ndarray, sets: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket of shingles: their last five bytes and the documents they are from.

    ``origin`` tells these documents from those of other calls. Shingles found in several of
    the documents have no owner. Rows without shingles carry the documents that own those,
    once for each.
    """
    shingles = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    same = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    repeated, first = same[1:] | same[:-1], ~same[:-1]
    hits = owners[repeated]
    owners = np.where(repeated, _KNOWN, owners)[first].astype(np.uint16)
    shingles = shingles[first]
    bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]])
    rows = [(int(ids[0]) % buckets, ids.astype(np.int64).tobytes(), hits.astype(np.uint16).tobytes(), b"")]
    for a, b in zip(cuts[:-1], cuts[1:]):
        own, places = np.unique(owners[a:b], return_inverse=True)
        known = len(own) - 1 if own[-1] == _KNOWN else len(own)
        places = np.where(places == known, _KNOWN, places) if known < len(own) else places
        rows.append((int(bucket[a]), ids[own[:known]].astype(np.int64).tobytes(), places.astype(np.uint16).tobytes(),
                     shingles[a:b, None].view(np.uint8)[:, :5].tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(ids[0])] * len(rows), pa.int64()),
         *(pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3)))],
        ["origin", "bucket", "ids", "owners", "shingles"])


def count_repeated(table: pa.Table) -> pa.Table:
    """For each row of a bucket, its documents with the number of shingles that others have too."""
    rows = table.to_pylist()
    shingles, owners, origins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    found = []
    for k, row in enumerate(rows):
        places = np.frombuffer(row["owners"], np.uint16).astype(np.int64)
        ids = np.append(np.frombuffer(row["ids"], np.int64), _NOBODY)[np.where(places == _KNOWN, -1, places)]
        if row["shingles"]:
            padded = np.zeros((len(ids), 8), np.uint8)
            padded[:, :5] = np.frombuffer(row["shingles"], np.uint8).reshape(-1, 5)
            shingles.append(padded.view(np.uint64)[:, 0])
            owners.append(ids)
            origins.append(np.full(len(ids), k))
        else:
            found.append((k, ids))
    shingles, owners, origins = map(np.concatenate, (shingles, owners, origins))
    order = np.argsort(shingles, kind="stable")
    same = shingles[order][1:] == shingles[order][:-1]
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    repeated &= owners != _NOBODY
    owners, origins = owners[repeated], origins[repeated]
    cuts = np.searchsorted(origins, np.arange(len(rows) + 1))
    found += [(k, owners[cuts[k]:cuts[k + 1]]) for k in range(len(rows)) if cuts[k] < cuts[k + 1]]
    counted = [(rows[k]["origin"], *np.unique(ids, return_counts=True)) for k, ids in found]
    return pa.table({"origin": pa.array([x[0] for x in counted], pa.int64()),
                     "ids": pa.array([x[1].tobytes() for x in counted], pa.binary()),
                     "hits": pa.array([x[2].astype(np.int64).tobytes() for x in counted], pa.binary())})


def sum_hits(table: pa.Table) -> pa.Table:
    """Adds up the buckets' counts for the documents of one origin."""
    ids, hits = (np.frombuffer(b"".join(table.column(name).to_pylist()), np.int64) for name in ("ids", "hits"))
    ids, places = np.unique(ids, return_inverse=True)
    return pa.table({"doc_id": ids, "hits": np.bincount(places, hits, len(ids)).astype(np.int64)})


def sets_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row for each digest in ``wanted`` (id, digest): node, n and its shingles.

    Nodes are numbered once and kept in the checkpoint folder.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            keep = np.array([a == b for a, b in zip(digests, batch.column("digest").to_pylist())], bool)
            sets = [s.view(np.int64) for s, kept in zip(sets, keep) if kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest").filter(pa.array(keep)), pa.array(map(len, sets), pa.int64()),
                 pa.array(sets, pa.list_(pa.int64()))], ["digest", "n", "shingles"])

    chosen = documents.selectExpr("cast(doc_id as bigint) id", "text").join(broadcast_if_small(wanted), "id")
    return (chosen.select("text", "digest").mapInArrow(read, "digest binary, n bigint, shingles array<bigint>")
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())


def rare_prefix_groups(sets: DataFrame) -> DataFrame:
    """Groups within which all similar sets lie: vertex (a node) and root (its group)."""
    tokens = sets.select("node", "n", F.explode("shingles").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    # Shingles that no other set has come first in each prefix, so only their number matters.
    ranked = tokens.join(frequent, "token").selectExpr(
        "node", "token", "row_number() over (partition by node order by df, token) as place",
        "count(*) over (partition by node) - cast((3 * n + 3) div 4 as bigint) + 1 as length")
    prefixes = ranked.where("place <= length").select("node", "token").checkpoint()
    hubs = prefixes.groupBy("token").agg(F.min("node").alias("hub"))
    return components(prefixes.join(hubs, "token").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def linked_sets(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Enough links between similar sets to connect all that are connected: a, b."""
    members = sets.select("node", "shingles", "n").join(groups.withColumnRenamed("vertex", "node"), "node")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.expr("cast(pmod(xxhash64(node), blocks) as int)")
    pairs = F.expr("transform(sequence(0, blocks - 1), k -> struct(least(k, own) as i, greatest(k, own) as j))")
    return (members.join(sizes, "root").withColumn("own", own).withColumn("pair", F.explode(pairs))
            .select("root", "pair.i", "pair.j", "own", "node", "shingles")
            .groupBy("root", "i", "j").applyInArrow(compare_block, "a bigint, b bigint"))


def compare_block(table: pa.Table) -> pa.Table:
    """Links within one block of a group, or between two."""
    nodes = table.column("node").to_numpy()
    blocks = table.column("own").to_numpy()
    lists = table.column("shingles").combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    found = spanning_links([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])],
                           blocks if len(set(blocks.tolist())) > 1 else None)
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": nodes[a], "b": nodes[b]})


def spanning_links(sets: list[np.ndarray], blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets connected by similarity, as a forest.

    With ``blocks`` only sets of different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(tokens))
    ordered = [np.sort(part) for part in np.split(rank[places], np.cumsum(sizes)[:-1])]
    frequency = np.sort(counts)
    basic = sizes - shared_at_least(sizes) + 1
    # A longer prefix has more postings to read, but few documents share several of its tokens.
    matches = np.array([min((frequency[r[:b + m - 1]].sum() / m, m) for m in MATCHES if b + m - 1 <= len(r))[1]
                        for r, b in zip(ordered, basic)])
    # Sets are taken by size. Each token's postings lie together in that order, so those of earlier
    # sets are the ones before a set's own.
    by_size = np.argsort(sizes, kind="stable")
    lengths = (basic + matches - 1)[by_size]
    posted = np.concatenate([ordered[i][:n] for i, n in zip(by_size, lengths)])
    by_token = np.argsort(posted, kind="stable")
    postings = np.repeat(by_size, lengths)[by_token]
    ends = np.empty(len(posted), np.int64)
    ends[by_token] = np.arange(len(posted))
    starts = np.searchsorted(posted[by_token], posted)
    cuts = np.concatenate([[0], np.cumsum(lengths)])
    parent = np.arange(len(sets))
    seen, links = np.zeros(len(tokens), np.int32), []
    for i, first, last in zip(by_size.tolist(), cuts[:-1], cuts[1:]):
        earlier = np.flatnonzero(starts[first:last] < ends[first:last]) + first
        if not len(earlier):
            continue
        near = np.concatenate([postings[a:b] for a, b in zip(starts[earlier], ends[earlier])])
        candidates, shared = counted(near, len(sets))
        keep = ((shared >= np.minimum(matches[i], matches[candidates])) & (4 * sizes[candidates] >= 3 * sizes[i])
                & (parent[candidates] != parent[i]))
        if blocks is not None:
            keep &= blocks[candidates] != blocks[i]
        candidates = candidates[keep][np.argsort(-shared[keep], kind="stable")]
        seen[ordered[i]] = 1
        while len(candidates):
            compared, candidates = candidates[:COMPARED_AT_ONCE], candidates[COMPARED_AT_ONCE:]
            both = np.add.reduceat(seen[np.concatenate([ordered[j] for j in compared])],
                                   np.cumsum(sizes[compared]) - sizes[compared])
            for j in compared[100 * both >= 75 * (sizes[i] + sizes[compared] - both)].tolist():
                if parent[j] != parent[i]:
                    links.append((i, j))
                    parent[parent == parent[j]] = parent[i]
            candidates = candidates[parent[candidates] != parent[i]]
        seen[ordered[i]] = 0
    return links


def counted(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all below ``bound``, and how often each occurs."""
    if 8 * len(values) < bound:
        return np.unique(values, return_counts=True)
    counts = np.bincount(values)
    found = np.flatnonzero(counts)
    return found, counts[found]


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    component_id is the smallest doc_id that a document is connected with by chains of
    similar documents, itself included. Rows with equal sets are connected, repeated rows
    stay repeated, and a text without words is alone. Other columns are not read.
    """
    described = describe(documents).checkpoint()
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    hits = repeated_shingles(documents, 1 + total // 1_000_000).groupBy("doc_id").agg(F.sum("hits").alias("hits"))
    # A partner may be smaller by a quarter, and posts as much less.
    wanted = (described.where("digest is not null").join(hits, "doc_id").where("hits >= (3 * n_shingles + 15) div 16")
              .groupBy("digest").agg(F.min("doc_id").alias("id")).checkpoint())
    sets = sets_of(documents, wanted)
    links = linked_sets(sets, rare_prefix_groups(sets))
    # Repeated rows may have given a digest two nodes, which are then linked.
    roots = (components(links).withColumnRenamed("vertex", "node").join(sets.select("node", "digest"), "node")
             .groupBy("digest").agg(F.min("root").alias("root")))
    first = described.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    joined = first.join(roots, "digest", "left").checkpoint()
    least = joined.where("root is not null").groupBy("root").agg(F.min("first_id").alias("least_id"))
    classes = joined.join(least, "root", "left").select("digest", F.coalesce("least_id", "first_id").alias("class_id"))
    return described.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id"))
