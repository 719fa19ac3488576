"""Sets of word shingles of whole texts, as 64-bit hashes computed over bytes at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
#: Bytes of text that are hashed at once.
SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                    0x589965CC75374CC3], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base)])).astype(np.uint64)
                 for base in (_BASE, inverse))


#: A value for each byte; A-Z have those of a-z.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]


def word_hashes(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words in ``data``, no word reaching over a start in ``first``."""
    powers, inverse = _powers(max(SLICE_BYTES * 2, 1 << int(len(data)).bit_length()))
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[first] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers[:len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), starts


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text its distinct shingles, ascending.

    Words are runs of other characters than ASCII white space, A-Z lower-cased. A text
    with fewer than WORDS words has all of them as one shingle; one without words or a
    null has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return [np.zeros(0, np.uint64)] * len(texts)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    words, starts = word_hashes(data, offsets - offsets[0])
    bounds = np.searchsorted(starts, offsets - offsets[0])
    count = max(0, len(words) - WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for k, place in enumerate(_PLACES):
        shingles += words[k:k + count] * place
    shingles = mixed(shingles)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(shingles[a:b - WORDS + 1]))
        elif b > a:
            sets.append(mixed(np.sum(words[a:b] * _PLACES[:b - a], dtype=np.uint64, keepdims=True)
                              + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
