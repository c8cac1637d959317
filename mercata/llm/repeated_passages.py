"""Removes passages that an earlier document already has.

A passage counts from `width` words on. To find shared passages without sending every window, only
anchors are compared first: shorter windows at those places of a document whose number modulo PERIOD is in COVER.
The differences of COVER's members give every number modulo PERIOD, so wherever a passage stands in two documents,
some anchor inside it is taken in both. Around the anchors that several documents share, all windows of full width are
then compared, and each belongs to the document with the smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from mercata.llm.sharing import RUN_BYTES, cut, shared_codes, short_codes
from mercata.llm.storage import shuffle_width, written
from mercata.llm.words import CACHED_BYTES, Texts, Words, covered, find_words, hash_spans, mix, slices, sum_rows, window_hashes

PERIOD = 7
COVER = (0, 1, 3)

WINDOWS = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("ids", pa.binary()), ("codes", pa.binary())])
WINDOWS_TYPE = "part int, settled boolean, ids binary, codes binary"


def anchors(codes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors, which leave room for PERIOD places in a window, and their first words."""
    found, at = window_hashes(codes, words, width - PERIOD + 1)
    taken = np.isin((at - np.repeat(words.row[:-1], words.per_row)[at]) % PERIOD, COVER)
    return found[taken], at[taken]


def anchors_of_texts(width: int) -> Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    def extract(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = find_words(texts)
        found, at = anchors(hash_spans(texts.data, words.start, words.end), words, width)
        return found, words.owner[at], words.per_row

    return extract


def window_blocks(part: np.ndarray, ids: np.ndarray, codes: np.ndarray, parts: int, settled: bool) -> list[dict]:
    order = np.argsort(part, kind="stable")
    ids, codes = ids[order], codes[order]
    return [{"part": k, "settled": settled, "ids": ids[at].tobytes(), "codes": codes[at].tobytes()} for k, at in cut(part[order], parts)]


def split_owners(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts windows by code and document; also says which belong to a smaller doc_id than this one."""
    order = np.lexsort((ids, codes))
    codes, ids = codes[order], ids[order]
    first = np.concatenate(([True], codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, bool)
    return codes, ids, ids != ids[np.flatnonzero(first)][np.cumsum(first) - 1]


def id_part(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def likely_windows(texts: Texts, shared: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows around shared anchors and the text each belongs to; `shared` holds the anchors of each text."""
    words = find_words(texts)
    codes = hash_spans(texts.data, words.start, words.end)
    found, at = anchors(codes, words, width)
    known = np.frombuffer(b"".join(shared.to_pylist()), np.uint32)
    near = np.maximum(at[pd.Series(short_codes(found)).isin(known).to_numpy()] - PERIOD + 1, 0)
    found, at = window_hashes(codes, words, width)
    likely = covered(near, PERIOD, len(codes))[at]
    return found[likely], words.owner[at[likely]] + texts.first


def send_windows(width: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows around shared anchors: one owner of each goes to the range of its code, and what it already takes from others is settled."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch["shared"]))
            ids = batch["doc_id"].to_numpy()
            for texts in slices(batch["text"], RUN_BYTES):
                windows = [likely_windows(part, batch["shared"].slice(part.first, len(part)), width) for part in texts.parts()]
                found, row = map(np.concatenate, zip(*windows))
                found, owner, taken = split_owners(found, ids[row])
                rows = window_blocks(id_part(owner[taken], parts), owner[taken], found[taken], parts, True)
                found, owner = found[~taken], owner[~taken]
                once = np.concatenate(([True], found[1:] != found[:-1])) if len(found) else np.zeros(0, bool)
                found, owner = found[once], owner[once]
                part = ((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                yield pa.RecordBatch.from_pylist(rows + window_blocks(part, owner, found, parts, False), WINDOWS)

    return send


def read_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids, codes = (b"".join(batch[k].to_pylist()) for k in ("ids", "codes"))
    return np.frombuffer(ids, np.int64), np.frombuffer(codes, np.uint64)


def settle_windows(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives each window of one range to the smallest doc_id and tells the others."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ones = []
        for batch in batches:
            yield batch.filter(batch["settled"])
            open_ones.append(read_windows(batch.filter(pa.compute.invert(batch["settled"]))))
        if open_ones:
            ids, codes = map(np.concatenate, zip(*open_ones))
            codes, ids, taken = split_owners(codes, ids)
            yield pa.RecordBatch.from_pylist(window_blocks(id_part(ids[taken], parts), ids[taken], codes[taken], parts, True), WINDOWS)

    return settle


def gather_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with the windows that earlier documents have."""
    found = [read_windows(batch) for batch in batches]
    if found:
        ids, codes = map(np.concatenate, zip(*found))
        order = np.argsort(ids, kind="stable")
        ids, first = np.unique(ids[order], return_index=True)
        rows = np.split(codes[order], first[1:]) if len(ids) else []
        for k in range(0, len(ids), 5000):
            yield pa.RecordBatch.from_arrays([pa.array(ids[k : k + 5000]), pa.array([x.tobytes() for x in rows[k : k + 5000]], pa.binary())], ["doc_id", "taken"])


def taken_words(texts: Texts, words: Words, taken: pa.Array, width: int) -> np.ndarray:
    """Which words lie in a window that an earlier document has; `taken` holds the windows of each text."""
    if taken.null_count == len(taken):
        return np.zeros(len(words.start), bool)
    found, at = window_hashes(hash_spans(texts.data, words.start, words.end), words, width)
    lists = [np.frombuffer(x or b"", np.uint64) for x in taken.to_pylist()]
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    own = lambda code, row: code ^ mix(row.astype(np.uint64) + np.uint64(1))
    known = pd.Series(own(found, words.owner[at])).isin(own(np.concatenate(lists), row)).to_numpy()
    return covered(at[known], width, len(words.start))


def join_kept(texts: Texts, words: Words, gone: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    kept = []
    for k in range(len(texts)):
        own = texts.data[texts.bounds[k] : texts.bounds[k + 1]].tobytes().split()
        kept.append(b" ".join(compress(own, (~gone[words.row[k] : words.row[k + 1]]).tolist())))
    return pa.array(kept, pa.binary()).cast(pa.string())


def cut_out(texts: Texts, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words that are gone and the white space behind these; all else stays as it was."""
    behind = np.minimum(np.append(words.start[1:], len(texts.data)), texts.bounds[1:][words.owner])
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[words.start[gone]] += 1
    edges[behind[gone]] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    bounds = np.concatenate(([0], np.cumsum(kept)))[texts.bounds]
    buffers = [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(texts.data[kept].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())


def cut_texts(width: int, join: Callable[[Texts, Words, np.ndarray], pa.Array]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"], CACHED_BYTES):
                rows = batch.slice(texts.first, len(texts))
                words = find_words(texts)
                gone = taken_words(texts, words, rows["taken"], width)
                counts = pa.array(words.per_row), pa.array(sum_rows(gone.astype(np.int64), words.row))
                yield pa.RecordBatch.from_arrays([rows["rest"], *counts, join(texts, words, gone)], ["rest", "n_words", "n_removed", "kept_text"])

    return remove


def find_and_cut(docs: DataFrame, width: int, join: Callable[[Texts, Words, np.ndarray], pa.Array]) -> DataFrame:
    """Rows (rest, n_words, n_removed, kept_text), where rest holds the columns of `docs` other than text."""
    parts = shuffle_width(docs)
    shared = written(shared_codes(docs, anchors_of_texts(width)).filter("n_shared > 0").select("doc_id", "shared").dropDuplicates(["doc_id"]))
    # The same shuffle of the texts serves both joins, so both must read the same columns of it.
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "text")).alias("rest")
    dealt = docs.select("doc_id", "text", rest).repartition(parts, "doc_id")
    near = dealt.join(shared.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "shared")
    settled = near.mapInArrow(send_windows(width, parts), WINDOWS_TYPE).repartitionById(parts, "part")
    settled = settled.mapInArrow(settle_windows(parts), WINDOWS_TYPE).repartitionById(parts, "part")
    taken = settled.mapInArrow(gather_windows, "doc_id long, taken binary")
    joined = dealt.join(taken.hint("shuffle_hash"), "doc_id", "left").select("rest", "text", "taken")
    out = StructType([joined.schema["rest"]]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(cut_texts(width, join), out)


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Removes from each document (doc_id, text) the words that lie in a run of `width` words which also starts in a document of smaller doc_id.

    Returns the other columns of `docs` with n_words, n_removed and kept_text, in which single spaces join the kept words;
    columns that had one of these names go. Runs are judged on the texts as given. Words are compared as they are, by 64-bit
    hashes of whole runs. `width` must be at least PERIOD. Null and empty texts keep an empty text, and rows with a null
    doc_id keep all words. Rows that repeat a doc_id do not take words from each other. `docs` has to come from stored files.
    """
    own = [c for c in docs.columns if c.lower() not in ("text", "n_words", "n_removed", "kept_text")]
    return find_and_cut(docs, width, join_kept).select(*(f"rest.`{c}`" for c in own), "n_words", "n_removed", "kept_text")


def cut_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """The rows and columns of `docs`, with what remove_repeated_passages() removes cut out of text and all else there as it was."""
    cut = find_and_cut(docs, width, cut_out)
    return cut.select(*(F.col("kept_text").alias(c) if c.lower() == "text" else F.col(f"rest.`{c}`") for c in docs.columns))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of a folder keeps when passages of 13 words stay only where they come first, with a digest of the kept words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).selectExpr("doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256")
