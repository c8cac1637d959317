"""Packs the tokens of documents into as few training sequences of one length as it can.

A sequence is filled greedily with the longest pieces that still fit. What is left of it is then used better: its smallest
piece makes way for two that fit the wider gap more tightly, as long as there are such two.

Which piece goes where depends on lengths alone, and there are at most as many lengths as a sequence has tokens. So the plan
is made for lengths: each recipe says which lengths make up a sequence and how often it is used. Its size doesn't grow with the
corpus. Pieces are then numbered within their length across the cluster and take their places by number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from mercata.llm.storage import written
from mercata.llm.words import LOWER, Texts, slices
from mercata.operators.ranking import POSITION, numbered_rows

#: Words whose tokens a Python worker remembers.
REMEMBERED = 1_000_000
#: Words of lower-case Latin letters, which a tokenizer neither changes nor parts before it merges their bytes.
LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: Byte-level tokenizers show each byte as a character; those without a visible one of their own have the characters from 256 on.
SHOWN = {b: 256 + k for k, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
SPLIT = np.isin(np.arange(256), [10, 32])
STOPS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])
PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


def shown(word: str) -> str:
    return word.encode().decode("latin-1").translate(SHOWN)


class Encoder:
    """Gives the tokens of texts, asking the tokenizer once for each word.

    The tokenizer has to work on bytes and in lower case, and to part words at white space and where ASCII letters and digits meet stops.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> np.ndarray:
        """The number of each word: word k has the tokens bounds[k]:bounds[k + 1]."""
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = words
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        simple = list(map(bool, map(LETTERS.fullmatch, new)))
        other = iter(self.tokenizer.encode_batch_fast([word for word, known in zip(new, simple) if not known], add_special_tokens=False))
        merge = self.tokenizer.model.tokenize
        found = [[x.id for x in merge(word if word.isascii() else shown(word))] if known else next(other).ids for word, known in zip(new, simple)]
        self.tokens = np.append(self.tokens, np.fromiter(chain.from_iterable(found), np.uint32))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(np.fromiter(map(len, found), np.int64)))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: Texts, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, each followed by `end`; text i has those at bounds[i]:bounds[i + 1]."""
        data, bounds = texts.data, texts.bounds
        if b"<|" not in data.tobytes():
            # The names of special tokens depend on case, words don't.
            data = LOWER[data]
        begins = np.zeros(len(data) + 1, bool)
        stop, plain = STOPS[data], PLAIN[data]
        begins[1:-1] = SPLIT[data[:-1]] | stop[1:] & plain[:-1] | plain[1:] & stop[:-1]
        begins[bounds] = True
        begins[-1] = False
        start = np.flatnonzero(begins)
        solid = ~SPLIT[data]
        offsets = np.concatenate(([0], np.cumsum(solid)))[np.concatenate((start, [len(data)]))]
        letters = pa.py_buffer(np.ascontiguousarray(data[solid]))
        words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), letters).dictionary_encode()
        number = self.learn(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        # One more word, with the closing token alone, stands at the end of each text.
        pool, edges = np.append(self.tokens, np.uint32(end)), np.append(self.bounds, self.bounds[-1] + 1)
        first = np.searchsorted(start, bounds)
        number = np.insert(number, first[1:], len(edges) - 2)
        size = np.diff(edges)[number]
        place = np.concatenate(([0], np.cumsum(size)))
        return pool[np.arange(place[-1]) + np.repeat(edges[number] - place[:-1], size)], place[first + np.arange(len(first))]


@cache
def encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, which goes on remembering words from task to task."""
    return Encoder(definition)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end: int = 1, with_tokens: bool = False) -> DataFrame:
    """The tokens of each document (doc_id, text), cut every `length` tokens: rows (doc_id, piece, start, length, ids_crc32).

    `end` follows the tokens of a document, and is all that a null or empty text has. `tokenizer` is a file on the driver's disk, by default
    `word_bpe_49k.json` in the folder TOKENIZER_DIR. With `with_tokens` there is a column of tokens too.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for texts in slices(batch["text"], 4 << 20):
                tokens, bounds = encoder(definition.value).encode(texts, end)
                pieces = -(-np.diff(bounds) // length)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = bounds[owner] + piece * length
                stop = np.minimum(start + length, bounds[owner + 1])
                content = tokens.astype("<u4")
                sums = [crc32(content[a:b]) for a, b in zip(start, stop)]
                columns = [
                    batch["doc_id"].take(pa.array(owner + texts.first)), pa.array(piece, pa.int32()), pa.array(piece * length, pa.int64()),
                    pa.array(stop - start, pa.int64()), pa.array(sums, pa.int64()),
                ]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(start, bounds[-1]), pa.int32()), pa.array(tokens.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["tokens"] * with_tokens
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", tokens array<int>" * with_tokens
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Recipes for sequences, given how many pieces there are of each length from 0 to that of a sequence: (times, lengths)."""
    left = counts.astype(np.int64).copy()
    limit = len(left) - 1
    recipes = []

    def longest() -> np.ndarray:
        """For each gap the longest piece that is left and fits, 0 if none does."""
        return np.maximum.accumulate(np.where(left > 0, np.arange(limit + 1), 0))

    left[0] = 0
    fits = longest()
    while fits[limit]:
        chosen, gap = [], limit

        def take(length: int) -> None:
            nonlocal fits, gap
            chosen.append(length)
            left[length] -= 1
            gap -= length
            if left[length] == 0:
                fits = longest()

        while fits[gap]:
            take(int(fits[gap]))
        while gap:
            smallest = chosen[-1]
            first = np.arange(1, gap + smallest)
            first = first[left[first] > 0]
            second = fits[gap + smallest - first]
            # Two pieces of one length need two that are left.
            second = np.where((second == first) & (left[first] < 2), fits[np.maximum(second - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if not len(both) or both.max() <= smallest:
                break
            k = int(both.argmax())
            chosen.pop()
            left[smallest] += 1
            gap += smallest
            fits = longest()
            for length in sorted((int(first[k]), int(second[k])), reverse=True):
                take(length)
            chosen.sort(reverse=True)
        length, uses = np.unique(chosen, return_counts=True)
        more = int((left[length] // uses).min())
        left[length] -= more * uses
        fits = longest()
        recipes.append((more + 1, chosen))
    return recipes


class Places:
    """Where the pieces of each length go: number n of a length belongs to the stretch that its key falls into."""

    def __init__(self, recipes: list[tuple[int, list[int]]], limit: int):
        stretches = []
        used = np.zeros(limit + 1, np.int64)
        sequence = 0
        for times, lengths in recipes:
            offset = 0
            for length in lengths:
                stretches.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        self.before = np.concatenate(([0], np.cumsum(used)))[:-1]
        self.length, self.number, self.sequence, self.offset = np.array(sorted(stretches), np.int64).reshape(-1, 4).T
        self.first = self.before[self.length] + self.number

    def find(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces at these positions, counted from 0 in the order of length."""
        at = np.searchsorted(self.first, position, "right") - 1
        return self.sequence[at] + position - self.first[at], self.offset[at]


def pack_pieces(pieces: DataFrame, limit: int = 4096) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length and any other columns), so that few sequences of `limit` tokens hold them all.

    Sequences are filled without gaps from 0. Which of several pieces of one length goes where follows from doc_id and piece. Lengths have
    to be from 1 to `limit`.
    """
    pieces = written(pieces)
    found = pieces.groupBy("length").agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(limit + 1, np.int64)
    counts[found["length"].to_numpy()] = found["n"].to_numpy()
    given = pieces.columns
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan_sequences(counts), limit))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(batch[POSITION].to_numpy() - 1)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in given), pa.array(sequence), pa.array(offset)], [*given, "sequence_id", "offset"])

    ordered, _ = numbered_rows(pieces, [F.col("length"), F.asc_nulls_last("doc_id"), F.col("piece")])
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return ordered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end: int = 1) -> DataFrame:
    """Packs the tokens of all documents (doc_id, text) into sequences of at most `length` tokens.

    Returns rows (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one for each piece: only documents of more than `length` tokens
    are cut. Null and empty texts have the closing token alone. Repeated rows are packed each, an empty table gives no rows, and other columns are not read.
    """
    return pack_pieces(token_pieces(docs, tokenizer, length, end), length)


def training_sequences(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end: int = 1) -> DataFrame:
    """The packed sequences themselves: rows (sequence_id, tokens)."""
    packed = pack_pieces(token_pieces(docs, tokenizer, length, end, with_tokens=True), length)
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "tokens"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.tokens").alias("tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document of a folder that holds `documents` go."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
