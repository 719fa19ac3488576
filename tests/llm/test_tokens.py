"""Token ids, decoding and piece counts against the tokenizer library and brute force."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from seriesflow.llm import bpe, jobs, wordpiece

# Texts made up for the test: special strings, odd white space, scripts and long stretches.
ODD_TEXTS = [
    None, "", " ", "a", "Don't stop\tTHE music 2024!!", "x <|endoftext|> y<|startoftext|>z",
    "ǰ J̌ İstanbul ΣΣ", "漢字 \U0001f600\U0001f600'll", "a​b \x1c c\r\nd  \n\n e",
    "ab" * 9000, "".join(random.Random(3).choices("abcdefgh'1.é", k=20000)), "é漢" * 7000,
]


def documents(spark, texts=ODD_TEXTS):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")


def test_ids_and_text_equal_the_library(spark):
    path = jobs.vocabulary_path()
    library = Tokenizer.from_file(path)
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark), path), path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        expected = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == expected
        assert row.n_tokens == len(expected)
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_joined_stretches_equal_one_encoding():
    codec = bpe.BpeCodec(jobs.vocabulary_path(), leaf_chars=16)
    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choices(["the", "ing", "a", "e", "s", "tion", "zz", "é"], k=rng.randint(10, 200)))
        assert codec.encode_unsplit(text) == codec.tokenizer.encode(text, add_special_tokens=False).ids


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(7)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(25)} - {"c"}
    counter = wordpiece.PieceCounter(map(str.encode, pieces))

    def greedy(text):
        count = 0
        while text:
            best = max((p for p in pieces if text.startswith(p)), key=len, default=None)
            if best is None:
                return 1
            text, count = text[len(best):], count + 1
        return count

    for _ in range(3000):
        word = "".join(rng.choices("abcd" if rng.random() < .1 else "abc", k=rng.randint(1, 14)))
        assert counter[word] == greedy(word), word


def test_words_with_characters_that_only_parts_of_cover():
    """Every byte is a piece of its own, so no word of any script is unknown."""
    counter = wordpiece.counter(jobs.vocabulary_path())
    pieces = [b"stra", b"\xc3", b"\x9f", b"e", b"\xc3\x9f"]
    small = wordpiece.PieceCounter(pieces[:4])
    assert (small["straße"], wordpiece.PieceCounter(pieces)["straße"], small["xße"]) == (4, 3, 1)
    for word in ("straße", "größe", "жизнь", "漢字漢字"):
        assert 1 < counter[word] <= len(word.encode())


def test_piece_counts_of_odd_and_empty_tables(spark):
    path = jobs.vocabulary_path()
    rows = {r.doc_id: r for r in wordpiece.count_pieces(documents(spark), path).collect()}
    assert (rows[0].n_pieces, rows[1].n_words, rows[2].n_pieces) == (0, 0, 0)
    assert rows[3].n_pieces == 1
    for count in (wordpiece.count_pieces, bpe.encode_documents):
        assert count(documents(spark).limit(0), path).count() == 0
