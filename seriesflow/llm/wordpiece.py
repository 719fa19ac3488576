"""Counting greedy word pieces in time linear in the text.

The vocabulary is a trie whose nodes carry a failure link, as in string matching: where
no longer piece matches, the link leads to the node of what remains after the pieces
matched so far are popped, and a count beside it says how many those are. A word is
read once, byte by byte, and no piece is ever built.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import slices

CACHED_WORDS = 500_000
#: Runs of letters, single digits, and runs of anything else are words of their own.
WORD_PARTS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class PieceCounter(dict):
    """Number of greedy longest-match pieces of each white-space separated word.

    Pieces are bytes and may end within a character. A part of a word that the vocabulary
    cannot cover counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][byte]
            whole[node] = node > 0
        self.link: list[int | None] = [None] * len(whole)
        self.popped = [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if whole[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, count = self.link[parent], self.popped[parent]
                while at is not None and byte not in self.children[at]:
                    count += self.popped[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.popped[node] = self.children[at][byte], count

    def part(self, text: str) -> int:
        """Pieces of a text that is matched as one."""
        node, count = 0, 0
        for byte in text.encode("utf-8", "replace"):
            while (following := self.children[node].get(byte)) is None:
                if self.link[node] is None:
                    return 1
                count += self.popped[node]
                node = self.link[node]
            node = following
        while node:
            if self.link[node] is None:
                return 1
            count += self.popped[node]
            node = self.link[node]
        return count

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        count = sum(map(self.part, WORD_PARTS.findall(word)))
        if len(word) < 100:
            self[word] = count
        return count


@lru_cache(maxsize=1)
def counter(path: str) -> PieceCounter:
    """Counter over the pieces of a tokenizer file, kept by each Python worker."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    alphabet = byte_alphabet()
    suffix = settings["model"].get("end_of_word_suffix") or ""
    return PieceCounter(bytes(alphabet[char] for char in piece.removesuffix(suffix))
                        for piece in settings["model"]["vocab"])


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(rest)}


def count_pieces(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy word pieces of every whole text, lower-cased: doc_id, n_words, n_pieces.

    A null or empty text has none; repeated rows stay repeated; other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(vocabulary)
        for batch in slices(batches):
            words = [(text or "").lower().split() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(pieces.__getitem__, w)) for w in words], pa.int64())],
                ["doc_id", "n_words", "n_pieces"])

    return (documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
            .mapInArrow(count, "doc_id bigint, n_words bigint, n_pieces bigint"))
