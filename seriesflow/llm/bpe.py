"""Byte-pair encoding of whole texts with a public vocabulary, and decoding back.

A text is cut where the tokenizer itself always cuts, at spaces and line ends, and each
distinct word is encoded once per task. A long stretch without a cut is encoded as a tree:
leaves of bounded length are encoded in parallel, then neighbours are joined by encoding a
window around the join again, growing it until a token on either side agrees with what
each side had. Byte-pair encodings are valid exactly when every pair of neighbouring
tokens is, so the joined encoding is the one the whole stretch has.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .batches import slices

LEAF_CHARS = 4096
FIRST_WINDOW = 32
CACHED_WORDS = 200_000
#: The library's encodings take far more memory than their ids.
WORDS_AT_ONCE = 2_000

ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"


class Stretch:
    """Encoding of a part of a piece: token ids and the spans they cover."""

    def __init__(self, start: int, end: int, ids: list[int], spans: list[tuple[int, int]]):
        self.start, self.end, self.ids, self.spans = start, end, ids, spans
        self.ends = [e for _, e in spans]

    def position(self, token: int, span: tuple[int, int]) -> int | None:
        """Where this stretch has exactly ``token`` over ``span``; None if it hasn't."""
        k = bisect_left(self.ends, span[1])
        return k if k < len(self.ids) and self.spans[k] == span and self.ids[k] == token else None


class BpeCodec:
    """Encodes texts to little-endian 32-bit ids and decodes them.

    For vocabularies whose tokenizer drops white space and never joins words over it.
    """

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.tokenizer = Tokenizer.from_str(json.dumps(settings | {"truncation": None, "padding": None}))
        self.path = path
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.leaf_chars = leaf_chars
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[str, bytes] = {"": b""}

    @cached_property
    def merges_only(self) -> Tokenizer:
        """The tokenizer's merges without its cuts; only long stretches need it."""
        with open(self.path, encoding="utf-8") as file:
            settings = json.load(file)
        return Tokenizer.from_str(json.dumps(settings | {
            "truncation": None, "padding": None, "normalizer": None, "pre_tokenizer": None,
            "post_processor": None, "added_tokens": []}))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, as bytes."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        new = list(set().union(*split) - self.words.keys())
        short = [word for word in new if len(word) <= self.leaf_chars]
        for start in range(0, len(short), WORDS_AT_ONCE):
            part = short[start:start + WORDS_AT_ONCE]
            for word, encoding in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.words[word] = np.array(encoding.ids, "<u4").tobytes()
        long = {word: np.array(self.encode_unsplit(word), "<u4").tobytes()
                for word in new if len(word) > self.leaf_chars}
        self.words.update(long)
        encoded = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for word in long:
            del self.words[word]
        return encoded

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included: token strings joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_unsplit(self, text: str) -> list[int]:
        """Ids of a long text without spaces."""
        if any(token in text for token in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return [i for piece, _ in pieces for i in self.encode_piece(piece)]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece within which the tokenizer makes no cut."""
        cuts = [*range(0, len(piece), self.leaf_chars), len(piece)]
        parts = self.stretches(piece, list(zip(cuts, cuts[1:])))
        while len(parts) > 1:
            joined = [self.join(piece, a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return parts[0].ids

    def stretches(self, piece: str, spans: list[tuple[int, int]]) -> list[Stretch]:
        encodings = self.merges_only.encode_batch([piece[a:b] for a, b in spans], add_special_tokens=False)
        return [Stretch(a, b, e.ids, [(a + s, a + t) for s, t in e.offsets])
                for (a, b), e in zip(spans, encodings)]

    def join(self, piece: str, left: Stretch, right: Stretch) -> Stretch:
        """One encoding over two neighbouring stretches."""
        seam, width = left.end, FIRST_WINDOW
        while True:
            a, b = max(left.start, seam - width), min(right.end, seam + width)
            window = self.stretches(piece, [(a, b)])[0]
            first = last = None
            for k, (token, span) in enumerate(zip(window.ids, window.spans)):
                if span[1] <= seam and (at := left.position(token, span)) is not None:
                    first = (k, at)
                elif span[0] >= seam and last is None and (at := right.position(token, span)) is not None:
                    last = (k, at)
            if first is None and a == left.start:
                first = (0, 0)
            if last is None and b == right.end:
                last = (len(window.ids), len(right.ids))
            if first is not None and last is not None:
                (i, p), (j, q) = first, last
                return Stretch(left.start, right.end, left.ids[:p] + window.ids[i:j] + right.ids[q:],
                               left.spans[:p] + window.spans[i:j] + right.spans[q:])
            width *= 2


@lru_cache(maxsize=1)
def codec(path: str) -> BpeCodec:
    """The codec of a vocabulary file, kept by each Python worker."""
    return BpeCodec(path)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens and ids (little-endian 32-bit).

    A null or empty text has no tokens; repeated rows stay repeated; other columns are
    not read. ``vocabulary`` is a tokenizer file that every executor can open.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in slices(batches):
            ids = bpe.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds the decoded text to rows of doc_id, n_tokens and ids; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in slices(batches, "ids"):
            texts = [bpe.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return (encoded.select("doc_id", "n_tokens", "ids")
            .mapInArrow(decode, f"{ENCODED_SCHEMA}, decoded string"))
