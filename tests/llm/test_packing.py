"""Packed token sequences against the tokenizer's own tokens and the least number of sequences."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercata.llm.packing import pack_documents, plan_sequences, training_sequences
from samples import documents

#: Made up for the test: everything that a tokenizer might treat differently at the edge of a word.
ODD = [
    "It's 12.5% of <|endoftext|> and <|ENDOFTEXT|>, isn'T it?I'd say so... o'clock.'s", "ÉTÉ été été Straße ΣΊΣΥΦΟΣ İi ſ K.", "a.b,c;d:e!f?g 'll.'re",
    "日本語。テスト 한국어 👩‍👩‍👧 x y z\x0b\x0c\x85w\x1cv", "«hé».«ß» ÿ×÷þ ª º µ", "...!!!??? .'s .5 5.a", "\r\n\t \r", "\x00 a\x00b", "½ ² Ⅷ ٣",
]


def plain_tokens(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("length", [50, 4096])
def test_pieces_have_the_tokens_of_their_documents_and_fill_sequences_without_gaps(stored, length):
    docs = [d[:2] for d in documents()] + [(2000 + k, text) for k, text in enumerate(ODD + [" ".join(ODD)])]
    tokens = {doc: plain_tokens(text) for doc, text in docs}
    pieces = pack_documents(stored(docs, "doc_id long, text string"), length=length).collect()
    expected = {
        (doc, k, k * length, len(part), crc32(np.array(part, "<u4").tobytes()))
        for doc, own in tokens.items() for k, part in enumerate(own[a : a + length] for a in range(0, len(own), length))
    }
    assert len(pieces) == len(expected) and {tuple(r)[:5] for r in pieces} == expected
    sequences = {}
    for r in sorted(pieces, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= length
    assert len(sequences) <= 1.01 * sum(map(len, tokens.values())) / length + 1


def test_every_recipe_is_used_as_often_as_pieces_allow():
    rng = random.Random(8)
    for limit in (1, 2, 7, 60, 300):
        for _ in range(20):
            counts = np.array([0] + [rng.choice([0, 0, 1, 2, 5, 10**9]) for _ in range(limit)])
            used = np.zeros(limit + 1, np.int64)
            recipes = plan_sequences(counts)
            for times, lengths in recipes:
                assert sum(lengths) <= limit and times > 0
                np.add.at(used, lengths, times)
            assert (used == counts).all() and len(recipes) <= 40 * limit


def test_two_pieces_replace_one_that_leaves_a_gap():
    # 6 + 3 leaves a token free, 6 + 2 + 2 none.
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert plan_sequences(counts) == [(1, [6, 2, 2]), (1, [3])]


def test_sequences_hold_the_tokens(stored):
    docs = [(k, text) for k, text in enumerate(["one two three", None, "", "four", "five six seven eight nine ten " * 5])]
    found = [r.tokens for r in training_sequences(stored(docs, "doc_id long, text string"), length=16).collect()]
    assert max(map(len, found)) == 16
    assert sorted(x for row in found for x in row) == sorted(x for _, text in docs for x in plain_tokens(text))


def test_odd_tables(stored, no_docs):
    assert pack_documents(no_docs).count() == 0
    given = stored([(1, "x", 5, "a"), (1, "x", 5, "a"), (None, None, None, None)], "doc_id long, text string, length int, piece string")
    assert sorted((str(r.doc_id), r.length, r.sequence_id, r.offset) for r in pack_documents(given).collect()) == [("1", 2, 0, 0), ("1", 2, 0, 2), ("None", 1, 0, 4)]
