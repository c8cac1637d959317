"""Words, hashes and character n-grams of Arrow text columns, computed with numpy.

A text column arrives as one buffer of UTF-8 bytes with row offsets. Everything
here works on that buffer at once, so no Python code runs per word. A word is a
maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Lower case with ASCII punctuation as white space.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32

# Texts are worked on in slices of about this many bytes, so that memory follows the
# slice and not the batch; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

#: Text whose intermediate arrays, many times its size, fit into a processor's cache. Long passes over texts take half the time in parts of this size.
CACHED_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_numbers(n: int, seed: int) -> np.ndarray:
    """The first n numbers of a fixed pseudo-random sequence of odd 64-bit integers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BYTE_CODES = random_numbers(256, 1)


@dataclass
class Texts:
    """Some rows of a text column: `data` holds their bytes, row i lies at bounds[i]:bounds[i + 1]. Null rows are empty."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def part(self, start: int, end: int) -> Texts:
        bounds = self.bounds[start : end + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0], self.first + start)

    def parts(self, limit: int = CACHED_BYTES) -> Iterator[Texts]:
        """Runs of whole rows of about `limit` bytes; a longer row makes a run of its own."""
        at = 0
        while at < len(self):
            to = max(at + 1, int(np.searchsorted(self.bounds, self.bounds[at] + limit, "right")) - 1)
            yield self.part(at, to)
            at = to


@dataclass
class Words:
    """The words of some texts in order; row i has words row[i]:row[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.row)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row) - 1), self.per_row)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cuts a text column into runs of whole rows of about `limit` bytes."""
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    yield from Texts(data, bounds, 0).parts(limit)


def find_words(texts: Texts) -> Words:
    solid = np.zeros(len(texts.data) + 2, bool)
    solid[1:-1] = ~SPACE[texts.data]
    starts = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    # A row's edge also parts words: a word running over it ends there and another begins.
    edge = texts.bounds[1:-1]
    edge = edge[(edge > 0) & (edge < len(texts.data))]
    edge = edge[solid[edge] & solid[edge + 1]]
    starts[edge] = True
    ends[edge] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(start, end, np.searchsorted(start, texts.bounds))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty, non-overlapping span of bytes."""
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    size = end - start
    places = random_numbers(int(size.max()), 2)
    offset = np.concatenate(([0], np.cumsum(size)[:-1]))
    place = np.arange(int(size.sum())) - np.repeat(offset, size)
    inside = place + np.repeat(start, size)
    return mix(np.add.reduceat(BYTE_CODES[data[inside]] * places[place], offset) + size.astype(np.uint64))


def window_hashes(codes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words inside one row, and the place of each run's first word."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(random_numbers(width, 3)):
        total += codes[k : k + n] * factor
    last = np.repeat(words.row[1:], words.per_row)[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mix(total[at]), at


def covered(at: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of `width` words beginning at one of the distinct places `at`."""
    edges = np.zeros(n + width + 1, np.int32)
    edges[at] = 1
    edges[at + width] -= 1
    return np.cumsum(edges[:n]) > 0


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each span, one span after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def sum_rows(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sums of values over the rows that `row` bounds; 0 for an empty row."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[row[1:]] - total[row[:-1]]


def ngram_buckets(data: np.ndarray, width: int, bits: int) -> np.ndarray:
    """A bucket below 2**bits for the `width` bytes that begin at each place; the last places run into zeros."""
    padded = np.concatenate((data, np.zeros(width - 1, np.uint8)))
    total = np.zeros(len(data), np.uint32)
    for k, factor in enumerate(random_numbers(width, 4 + width)):
        total *= np.uint32(factor >> np.uint64(32) | np.uint64(1))
        total += padded[k : k + len(data)]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x2C1B3C6D)
    return total >> np.uint32(32 - bits)
