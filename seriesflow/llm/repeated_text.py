"""Removal of long passages that an earlier document has too, byte by byte and exact.

Every LENGTH bytes of a text form a window. Windows are found again by suffix arrays that
are kept in levels: passages arrive in batches by ascending document, each batch is sorted
into a suffix array of its own and looked up in all earlier ones, and levels of similar
size are merged, so that there are few of them and each window moves seldom.

Only text that may be repeated goes there. Each window is known by the least hash of the
shorter strings in it, which neighbouring windows mostly share; they form a passage. The
documents are cut into blocks by ascending id, and blocks first exchange short digests of
the hashes. A passage whose digest no other document has is unique. The others are sent to
the part of the index that their hash belongs to, each different one once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mixed

#: Bytes that must be repeated.
LENGTH = 50
#: Bytes of the strings whose least hash stands for a window, put together from 16 and 10.
GRAM = 26
#: Bytes of text in a block, about, and windows that are hashed at once.
BLOCK_BYTES = 8_000_000
CHUNK = 1 << 17
#: Most windows in a passage.
PASSAGE_WINDOWS = 64
#: Windows from which a suffix array is made.
BATCH_WINDOWS = 500_000

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_FACTORS = mixed(np.arange(300, 305, dtype=np.uint64)) | np.uint64(1)


def window_hashes(data: np.ndarray) -> np.ndarray:
    """For every window in ``data`` the least hash of its strings of GRAM bytes."""
    h = _BYTES[data]
    for step, factor in zip((1, 2, 4, 8, GRAM - 16), _FACTORS):
        h = h[:-step] * factor + h[step:]
    h = mixed(h)
    for step in (1, 2, 4, 8, LENGTH - GRAM - 15):
        h = np.minimum(h[:-step], h[step:])
    return h


class Block:
    """The texts of a range of documents one after the other, in an order that only they decide."""

    def __init__(self, documents: pa.Table):
        ids = pc.fill_null(documents.column("doc_id"), -2 ** 63)
        table = pa.table([ids, documents.column("doc_id"), pc.fill_null(documents.column("text"), "").cast(pa.large_binary())],
                         ["order", "doc_id", "text"])
        table = table.sort_by([("order", "ascending"), ("text", "ascending")]).combine_chunks()
        ids, self.doc_ids = table.column("order").to_numpy(), table.column("doc_id")
        #: Number of each text's document; texts with one id belong to one document.
        self.documents = np.cumsum(np.diff(ids, prepend=ids[:1]) != 0)
        texts = table.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        self.offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:self.offsets[-1]]

    def passages(self) -> tuple[np.ndarray, ...]:
        """Start, number of windows, document and hash of every passage, in order."""
        found, last = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]], self.offsets[1:] - LENGTH
        borders = np.unique(np.concatenate([self.offsets, last + 1]))  # where the windows of a text begin and end
        for start in range(0, max(0, len(self.data) - LENGTH + 1), CHUNK):
            hashes = window_hashes(self.data[start:start + CHUNK + LENGTH - 1])
            change = np.ones(len(hashes), bool)
            change[1:] = hashes[1:] != hashes[:-1]
            a, b = np.searchsorted(borders, [start, start + len(hashes)])
            change[borders[a:b] - start] = True
            at = np.flatnonzero(change)
            found.append([at + start, np.diff(at, append=len(hashes)), hashes[at]])
        starts, counts, hashes = (np.concatenate(x) for x in zip(*found))
        rows = np.searchsorted(self.offsets, starts, side="right") - 1
        whole = starts <= last[rows] if len(rows) else np.zeros(0, bool)
        starts, counts, hashes, rows = (x[whole] for x in (starts, counts, hashes, rows))
        pieces = -(-counts // PASSAGE_WINDOWS)
        before = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PASSAGE_WINDOWS
        return (np.repeat(starts, pieces) + before, np.minimum(np.repeat(counts, pieces) - before, PASSAGE_WINDOWS),
                self.documents[np.repeat(rows, pieces)], np.repeat(mixed(hashes), pieces))


def digests(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the index that each hash belongs to, and 32 bits that tell it from others there."""
    return (hashes % np.uint64(parts) << np.uint64(32)) | (hashes >> np.uint64(32))


def strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Pieces of ``data`` as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])])


def by_part(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each different number in an ascending array, and where it stands."""
    firsts = np.flatnonzero(np.diff(parts, prepend=parts[:1] + 1)) if len(parts) else []
    for a, b in zip(firsts, [*firsts[1:], len(parts)]):
        yield int(parts[a]), slice(int(a), int(b))


def announce(documents: pa.Table, parts: int) -> pa.Table:
    """A block's digests, each once: a row per part of the index."""
    own = np.unique(digests(Block(documents).passages()[3], parts))
    rows = [(part, own[at].astype(np.uint32).tobytes()) for part, at in by_part(own >> np.uint64(32))]
    return pa.table([pa.array([r[0] for r in rows], pa.int64()), pa.array([documents.column("block")[0].as_py()] * len(rows), pa.int64()),
                     pa.array([r[1] for r in rows], pa.binary())], ["part", "block", "tags"])


def shared(announced: pa.Table) -> pa.Table:
    """For each block a bit per digest that it announced, set if another block has it too."""
    tags = [np.frombuffer(t, np.uint32) for t in announced.column("tags").to_pylist()]
    joined = np.concatenate(tags)
    order = np.argsort(joined, kind="stable")
    same = np.diff(joined[order]) == 0
    again = np.zeros(len(joined), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    bits = [np.packbits(x).tobytes() for x in np.split(again, np.cumsum([len(t) for t in tags])[:-1])]
    return pa.table([announced.column("block"), announced.column("part"), pa.array(bits, pa.binary())], ["block", "part", "bits"])


CELL = "part bigint, block bigint, starts binary, documents binary, counts binary, text binary"


def send(documents: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    """A block's passages that other documents may have, a row per part of the index.

    A passage that an earlier document of the block has is known to be repeated. It goes
    along without its text.
    """
    rows: list[tuple] = []
    if len(documents):
        block, number = Block(documents), documents.column("block")[0].as_py()
        starts, counts, owners, hashes = block.passages()
        own, at = np.unique(digests(hashes, parts), return_inverse=True)
        answers = answers.sort_by("part")
        bits = [np.frombuffer(b, np.uint8) for b in answers.column("bits").to_pylist()]
        again = [np.unpackbits(b, count=place.stop - place.start) for b, (_, place) in zip(bits, by_part(own >> np.uint64(32)))]
        again = np.concatenate([*again, np.zeros(0, np.uint8)]).astype(bool)
        # Besides, those that several documents of this block have.
        first = np.full(len(own), len(block.documents))
        np.minimum.at(first, at, owners)
        again[at[owners != first[at]]] = True
        chosen = np.flatnonzero(again[at])
        chosen = chosen[np.argsort(own[at[chosen]] >> np.uint64(32), kind="stable")]
        starts, counts, owners, part = starts[chosen], counts[chosen], owners[chosen], own[at[chosen]] >> np.uint64(32)
        codes = strings(block.data, starts, counts + LENGTH - 1).dictionary_encode().indices.to_numpy()
        first = np.full(codes.max(initial=-1) + 1, len(block.documents))
        np.minimum.at(first, codes, owners)
        known = owners > first[codes]
        pack = zstandard.ZstdCompressor(level=1).compress
        for which in (known, ~known):
            a, b, c = starts[which], counts[which], owners[which]
            for k, place in by_part(part[which]):
                text = None if which is known else pack(strings(block.data, a[place], b[place] + LENGTH - 1).buffers()[2].to_pybytes())
                rows.append((k, number, a[place].astype(np.uint32).tobytes(), c[place].astype(np.uint32).tobytes(),
                             b[place].astype(np.uint8).tobytes(), text))
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                    ["part", "block", "starts", "documents", "counts", "text"])


class SuffixArrays:
    """Windows of the documents so far with the first document of each, in sorted levels."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.passages: dict[bytes, int] = {}

    def repeated(self, passages: list[bytes], documents: np.ndarray) -> np.ndarray:
        """Which passages an earlier document has as a whole; the others are remembered."""
        return np.array([self.passages.setdefault(p, d) < d for p, d in zip(passages, documents.tolist())], bool)

    def add(self, windows: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Adds windows by ascending document and returns which of them an earlier document has."""
        order = np.argsort(windows, kind="stable")
        ordered = windows[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        keys, first = ordered[new], documents[order][new]
        unknown = np.ones(len(keys), bool)
        for known, owners in self.levels:
            places = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hits = known[places] == keys
            first[hits] = owners[places[hits]]
            unknown &= ~hits
        result = np.empty(len(order), bool)
        result[order] = first[np.cumsum(new) - 1] < documents[order]
        if unknown.any():
            self.levels.append((keys[unknown], first[unknown]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            keys, first = (np.concatenate(x) for x in zip(self.levels.pop(-2), self.levels.pop()))
            order = np.argsort(keys, kind="stable")  # merges two sorted stretches
            self.levels.append((keys[order], first[order]))
        return result


def look_up(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finds the repeated windows among passages that arrive by ascending block.

    Returns rows of block, and starts and counts of runs of repeated windows.
    """
    index, waiting, size = SuffixArrays(), [], 0

    def answer() -> pa.RecordBatch:
        """Looks up what is waiting, as one batch."""
        rows = []
        blocks, starts, documents, counts, texts = (np.concatenate(x) for x in zip(*waiting))
        offsets = np.concatenate([[0], np.cumsum(counts + LENGTH - 1)])[:-1]
        # Blocks arrive in order, and within a block documents are put in order here.
        order = np.argsort(documents, kind="stable")
        places = np.repeat(offsets[order], counts[order]) + steps(counts[order])
        windows = np.ascontiguousarray(sliding_window_view(texts, LENGTH)[places]).view(f"S{LENGTH}").ravel()
        hits = index.add(windows, np.repeat(documents[order], counts[order]))
        where = np.repeat(starts[order], counts[order]) + steps(counts[order])
        edges = np.flatnonzero(np.diff(hits, prepend=False, append=False) | np.append(
            np.diff(where, prepend=where[:1] - 1) != 1, False) & np.append(hits, False))
        hit = np.append(hits, False)[edges]
        begin, end = edges[hit], np.append(edges[1:], len(hits))[hit]
        owner = np.repeat(blocks[order], counts[order])[begin]
        for block, at in by_part(owner):
            rows.append((block, where[begin[at]].astype(np.uint32).tobytes(), (end - begin)[at].astype(np.uint32).tobytes()))
        return covered(rows)

    for batch in cells:
        for cell in batch.to_pylist():
            starts, documents = (np.frombuffer(cell[c], np.uint32).astype(np.int64) for c in ("starts", "documents"))
            counts = np.frombuffer(cell["counts"], np.uint8).astype(np.int64)
            known = np.ones(len(starts), bool)
            if cell["text"] is not None:
                text = np.frombuffer(zstandard.ZstdDecompressor().decompress(cell["text"]), np.uint8)
                documents = documents + (cell["block"] << 32)
                lengths = counts + LENGTH - 1
                ends = np.cumsum(lengths)
                order = np.argsort(documents, kind="stable")
                whole = text.tobytes()
                pieces = [whole[a:b] for a, b in zip((ends - lengths)[order].tolist(), ends[order].tolist())]
                known[order] = index.repeated(pieces, documents[order])
                if not known.all():
                    new = ~known
                    waiting.append((np.full(new.sum(), cell["block"]), starts[new], documents[new], counts[new], text[np.repeat(new, lengths)]))
                    size += counts[new].sum()
            if known.any():
                yield covered([(cell["block"], starts[known].astype(np.uint32).tobytes(), counts[known].astype(np.uint32).tobytes())])
            if size >= BATCH_WINDOWS:
                yield answer()
                waiting, size = [], 0
    if waiting:
        yield answer()


def steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def covered(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                                       pa.array([r[2] for r in rows], pa.binary())], ["block", "starts", "counts"])


def remove(documents: pa.Table, repeated: pa.Table) -> pa.Table:
    """A block's documents without the bytes that repeated windows cover."""
    if not len(documents):
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.binary()), pa.array([], SPANS)], ["doc_id", "kept", "removed"])
    block = Block(documents)
    starts, counts = (np.frombuffer(b"".join(repeated.column(c).to_pylist()), np.uint32).astype(np.int64) for c in ("starts", "counts"))
    depth = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + counts + LENGTH - 1, -1)
    gone = np.cumsum(depth[:-1]) > 0
    kept = np.concatenate([[0], np.cumsum(~gone)])[block.offsets]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(kept) - 1, [
        None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(block.data[~gone]))])
    # Removed runs begin and end where the mask changes, and at the ends of texts.
    border = np.zeros(len(gone) + 1, bool)
    border[block.offsets] = True
    before, after = np.append(False, gone), np.append(gone, False)
    begin = np.flatnonzero(after & (~before | border))
    end = np.flatnonzero(before & (~after | border))
    rows = np.searchsorted(block.offsets, begin, side="right") - 1
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(kept))), pa.int32()), pa.StructArray.from_arrays(
        [pa.array((x - block.offsets[rows]).astype(np.int32)) for x in (begin, end)], ["start", "stop"]))
    return pa.table([block.doc_ids, texts.cast(pa.binary()), spans], ["doc_id", "kept", "removed"])


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def in_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """doc_id, text and the number of the document's block, and how many blocks there are.

    Blocks are ranges of ids with about as many documents each. They grow with the square
    root of very large corpora, so that what two of them exchange stays worth a row.
    """
    known = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // max(BLOCK_BYTES, 10 * isqrt(size))
    ids = known.select(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id"))
    bounds = np.array(sorted(r[0] for r in ids.repartitionByRange(blocks, "id").groupBy(F.spark_partition_id()).agg(
        F.min("id")).select("min(id)").collect())[1:], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), -2 ** 63).to_numpy()
            yield batch.append_column("block", pa.array(np.searchsorted(bounds, ids, side="right")))

    return known.mapInArrow(deal, "doc_id bigint, text string, block bigint"), blocks


def remove_repeated(documents: DataFrame) -> DataFrame:
    """Each text without the bytes of every LENGTH-byte string that a document with a smaller id has too.

    Overlapping strings all count, and they are looked for in the texts as given. Returns
    doc_id; kept, the UTF-8 bytes that stay, which may begin or end within a character; and
    removed, the runs of bytes taken out, as start and stop. Null texts count as empty, a
    null id as smaller than all others. Rows with equal ids keep a row each and don't count
    as earlier than each other.
    """
    dealt, parts = in_blocks(documents)
    blocks = dealt.groupBy("block")
    announced = blocks.applyInArrow(lambda t: announce(t, parts), "part bigint, block bigint, tags binary")
    answers = announced.groupBy("part").applyInArrow(shared, "block bigint, part bigint, bits binary")
    cells = blocks.cogroup(answers.groupBy("block")).applyInArrow(lambda a, b: send(a, b, parts), CELL)
    repeated = (cells.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("block")
                .mapInArrow(look_up, "block bigint, starts binary, counts binary"))
    return blocks.cogroup(repeated.groupBy("block")).applyInArrow(
        remove, "doc_id bigint, kept binary, removed array<struct<start: int, stop: int>>")
