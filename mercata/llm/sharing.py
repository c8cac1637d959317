"""Finds which codes of a document also occur in other documents, over any number of documents.

Codes are hashes of word windows; there are nearly as many as words, so they travel as
packed arrays and not as rows. Each run of documents sends its codes, cut by range, to the
partition that owns the range. That partition sorts what it got and answers which codes came
from two or more documents; the answers meet again at the run they belong to.

A code that several documents of one run hold is known to be shared there, and only one copy
of it leaves the run. A passage that a third of all documents contain therefore costs each range
one entry a run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mercata.llm.storage import shuffle_width
from mercata.llm.words import Texts, slices

#: Bytes of text in a run; a run also has fewer than NOBODY documents.
RUN_BYTES = 8 << 20
NOBODY = 0xFFFF

BLOCK = pa.schema([
    ("part", pa.int32()), ("run", pa.int64()), ("owner", pa.binary()), ("code", pa.binary()), ("ids", pa.binary()), ("sizes", pa.binary()),
])
BLOCK_TYPE = "part int, run long, owner binary, code binary, ids binary, sizes binary"

#: Gives the codes of some texts in any order, the text each belongs to, and a size for each text.
Extract = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]


def in_parts(extract: Extract, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What `extract` gives for all texts, taken from small parts of them."""
    found = []
    for part in texts.parts():
        codes, owner, sizes = extract(part)
        found.append((codes, owner + (part.first - texts.first), sizes))
    return tuple(map(np.concatenate, zip(*found)))


def block(part: int, run: int, owner: np.ndarray, code: np.ndarray, ids: bytes = b"", sizes: bytes = b"") -> dict:
    return {"part": int(part), "run": int(run), "owner": owner.tobytes(), "code": code.tobytes(), "ids": ids, "sizes": sizes}


def cut(part: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The parts that occur in a sorted array, with their places."""
    bounds = np.searchsorted(part, np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        yield int(k), slice(bounds[k], bounds[k + 1])


def send_codes(extract: Extract, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() * 1_000_003
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in slices(batch.column(1), RUN_BYTES):
                for at in range(0, len(texts), NOBODY):
                    some = texts.part(at, min(at + NOBODY, len(texts)))
                    yield pa.RecordBatch.from_pylist(run_blocks(run, ids[some.first : some.first + len(some)], *in_parts(extract, some), parts), BLOCK)
                    run += 1

    return send


def run_blocks(run: int, ids: np.ndarray, codes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, parts: int) -> list[dict]:
    """The blocks a run sends: its codes by range, and one with its documents and the codes known to be shared.

    The upper 48 bits of a code decide. Two that differ only below count as one, which can at most report too many as shared.
    """
    low = np.uint64(0xFFFF)
    packed = np.unique(codes & ~low | owner.astype(np.uint64))
    code, owner = packed & ~low, (packed & low).astype(np.uint16)
    sent_by = np.bincount(owner, minlength=len(ids))
    first = np.concatenate(([True], code[1:] != code[:-1])) if len(code) else np.zeros(0, bool)
    shared = ~first
    shared[:-1] |= ~first[1:]
    short = (code >> np.uint64(16)).astype(np.uint32)
    blocks = [block(run % parts, run, owner[shared], short[shared], ids.astype(np.int64).tobytes(), np.stack((sizes, sent_by), 1).astype(np.int32).tobytes())]
    sent = np.where(shared, np.uint16(NOBODY), owner)[first]
    part = (code[first] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return blocks + [block(k, run, sent[at], short[first][at]) for k, at in cut(part, parts)]


def answer_codes(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For the codes of one range, tells each run which of its codes came from elsewhere too."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, owners, codes = [], [], []
        for batch in batches:
            own = pa.compute.greater(pa.compute.binary_length(batch["ids"]), 0)
            if pa.compute.any(own).as_py():
                yield batch.filter(own)
            for row in batch.filter(pa.compute.invert(own)).to_pylist():
                owners.append(np.frombuffer(row["owner"], np.uint16))
                codes.append(np.frombuffer(row["code"], np.uint32))
                runs.append(np.full(1, row["run"]))
        if not codes:
            return
        size = np.array([len(x) for x in codes])
        run, owner, code = np.concatenate(runs), np.concatenate(owners), np.concatenate(codes)
        packed = np.sort(code.astype(np.uint64) << np.uint64(32) | np.arange(len(code), dtype=np.uint64))
        same = packed[1:] >> np.uint64(32) == packed[:-1] >> np.uint64(32)
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        at = np.sort((packed[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64))
        at = at[owner[at] != NOBODY]
        source = np.searchsorted(np.cumsum(size), at, "right")
        rows = [block(run[k] % parts, run[k], owner[at[places]], code[at[places]]) for k, places in cut(source, len(size))]
        for k in range(0, len(rows), 500):
            yield pa.RecordBatch.from_pylist(rows[k : k + 500], BLOCK)

    return answer


def gather_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the answers of each run together: one row per document with its size and its shared codes."""
    runs: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            runs.setdefault(row["run"], []).append(row)
    for rows in runs.values():
        ids, sizes = (np.frombuffer(b"".join(r[k] for r in rows), t) for k, t in (("ids", np.int64), ("sizes", np.int32)))
        owner = np.frombuffer(b"".join(r["owner"] for r in rows), np.uint16)
        code = np.frombuffer(b"".join(r["code"] for r in rows), np.uint32)[np.argsort(owner, kind="stable")]
        count = np.bincount(owner, minlength=len(ids))
        bounds = np.concatenate(([0], np.cumsum(count * 4))).astype(np.int32)
        shared = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(code.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), *map(pa.array, sizes.reshape(-1, 2).T), pa.array(count.astype(np.int32)), shared], ["doc_id", "size", "n_codes", "n_shared", "shared"]
        )


def shared_codes(docs: DataFrame, extract: Extract) -> DataFrame:
    """For each document (doc_id, text), the codes it has in common with other documents.

    Returns doc_id, size (from extract), n_codes (the distinct codes it has), n_shared and shared: the distinct shared codes
    as packed 32-bit integers, see short_codes(). A few codes may be reported though no other document has them; none is missed. Rows with a null doc_id are left out. `docs` has to come from stored files, so that a task that runs again sees its rows in the same order.
    """
    parts = shuffle_width(docs)
    rows = docs.select("doc_id", "text").where("doc_id is not null")
    sent = rows.mapInArrow(send_codes(extract, parts), BLOCK_TYPE).repartitionById(parts, "part")
    answers = sent.mapInArrow(answer_codes(parts), BLOCK_TYPE).repartitionById(parts, "part")
    return answers.mapInArrow(gather_answers, "doc_id long, size int, n_codes int, n_shared int, shared binary")


def short_codes(codes: np.ndarray) -> np.ndarray:
    """Codes in the form in which shared_codes() returns them."""
    return (codes >> np.uint64(16)).astype(np.uint32)
