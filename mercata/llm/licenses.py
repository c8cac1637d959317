"""Finds licence wording in documents and says how much of it is there and where.

Fingerprints of the licence texts, thinned by winnowing, form an inverted index. Where a document has some of a licence's fingerprints,
its words are aligned with the licence's within a band, which allows for words left out, added or changed. Words that tell a licence
from its relatives must be there as they are. Of finds that overlap, the one with most words stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mercata.llm.license_texts import LICENSES
from mercata.llm.words import PLAIN, Texts, find_words, hash_spans, slices, window_hashes

#: Words in a fingerprint, and fingerprints in a row of which the smallest is kept.
FINGERPRINT, WINNOW = 3, 3
TYPE = "array<struct<license: string, coverage: double, start: int, end: int>>"
ARROW = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


@dataclass
class LicenseIndex:
    """Fingerprints in order with the licence and word they come from, and for each licence the codes of its words and of the runs that it must have."""

    names: list[str]
    codes: np.ndarray
    license: np.ndarray
    place: np.ndarray
    words: list[np.ndarray]
    telling: list[list[bytes]]


def word_codes(texts: Texts):
    plain = Texts(PLAIN[texts.data], texts.bounds, texts.first)
    words = find_words(plain)
    return words, hash_spans(plain.data, words.start, words.end)


def index_licenses(licenses: dict[str, str]) -> LicenseIndex:
    (texts,) = slices(pa.array(list(licenses.values())), 1 << 40)
    words, codes = word_codes(texts)
    prints, at = window_hashes(codes, words, FINGERPRINT)
    kept = []
    for k in range(len(texts)):
        own = np.flatnonzero(words.owner[at] == k)
        kept += {own[i : i + WINNOW][np.argmin(prints[own[i : i + WINNOW]])] for i in range(max(1, len(own) - WINNOW + 1))} if len(own) else ()
    kept = np.array(sorted(kept, key=lambda i: prints[i]), np.int64)
    owner = words.owner[at[kept]]
    telling = [[run_codes(run) for run in re.findall("<<(.*?)>>", text)] for text in licenses.values()]
    return LicenseIndex(list(licenses), prints[kept], owner, at[kept] - words.row[:-1][owner], np.split(codes, words.row[1:-1]), telling)


def run_codes(run: str) -> bytes:
    (texts,) = slices(pa.array([run]))
    return word_codes(texts)[1].tobytes()


def has_run(codes: bytes, run: bytes) -> bool:
    """Whether 8-byte codes hold those of a run in a row."""
    at = codes.find(run)
    while at % 8 and at >= 0:
        at = codes.find(run, at + 1)
    return at >= 0


def common_in_order(wanted: np.ndarray, given: np.ndarray) -> int:
    """The most words that both have in the same order, wherever they stand, so no alignment has more. Quick, as one number holds a row of the comparison."""
    places: dict[int, int] = {}
    for k, word in enumerate(given.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    every = free = (1 << len(given)) - 1
    for word in wanted.tolist():
        match = free & places.get(word, 0)
        free = free + match | free - match
    return len(given) - (free & every).bit_count()


def align(wanted: np.ndarray, given: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most words of `wanted` that occur in order in `given`, and the first and last place they take there.

    Word i may only meet places within `band` of i + shift.
    """
    # For each place, the best alignment that ends before it: words matched, its first place (negative, so that later starts win), its last place.
    best = {}
    for i, word in enumerate(wanted.tolist()):
        row, left = {}, (0, 0, -1)
        for j in range(max(0, i + shift - band), min(len(given), i + shift + band + 1)):
            options = [left, best.get(j, (0, 0, -1))]
            if given[j] == word:
                count, first, _ = best.get(j - 1, (0, 0, -1))
                options.append((count + 1, first if count else -j, j))
            left = row[j] = max(options, key=lambda x: (x[0], x[1], -x[2]))
        best = {**{j: x for j, x in best.items() if j >= i + shift - band}, **row}
    count, first, last = max(best.values(), key=lambda x: (x[0], x[1]), default=(0, 0, -1))
    return count, -first, last


def find_licenses(texts: Texts, index: LicenseIndex, least: float) -> Iterator[tuple[int, dict]]:
    words, codes = word_codes(texts)
    prints, at = window_hashes(codes, words, FINGERPRINT)
    hit = at[pd.Series(prints).isin(index.codes).to_numpy()]
    if len(hit) == 0:
        return
    found = dict(zip(at.tolist(), prints.tolist())) if len(hit) > len(at) // 2 else {a: p for a, p in zip(hit.tolist(), prints[np.searchsorted(at, hit)].tolist())}
    tried: set[tuple[int, int, int]] = set()
    finds: dict[int, list[tuple[int, int, int, int]]] = {}
    for place in hit.tolist():
        text = int(np.searchsorted(words.row, place, "right")) - 1
        code = np.uint64(found[place])
        for k in range(int(np.searchsorted(index.codes, code)), int(np.searchsorted(index.codes, code, "right"))):
            license, begin = int(index.license[k]), place - int(index.place[k])
            # All fingerprints of one occurrence ask for the same alignment.
            if (text, license, begin) in tried:
                continue
            tried.add((text, license, begin))
            wanted = index.words[license]
            band = 3 + len(wanted) // 8
            low = max(int(words.row[text]), begin - band)
            given = codes[low : min(int(words.row[text + 1]), low + len(wanted) + 2 * band)]
            if not all(has_run(given.tobytes(), run) for run in index.telling[license]) or common_in_order(wanted, given) < least * len(wanted):
                continue
            count, first, last = align(wanted, given, begin - low, band)
            if count >= least * len(wanted) and all(has_run(given[first : last + 1].tobytes(), run) for run in index.telling[license]):
                finds.setdefault(text, []).append((count, license, low + first, low + last))
    for text, own in finds.items():
        taken = np.zeros(int(words.row[text + 1] - words.row[text]) + 1, bool)
        kept = []
        for count, license, first, last in sorted(own, key=lambda x: (-x[0], x[0] / len(index.words[x[1]]) * -1, x[2], x[1])):
            span = slice(first - int(words.row[text]), last - int(words.row[text]) + 1)
            if not taken[span].any():
                taken[span] = True
                kept.append((first, last, license, count))
        content = texts.data[texts.bounds[text] : texts.bounds[text + 1]]
        # Bytes that begin a character, so that places count characters.
        chars = np.concatenate(([0], np.cumsum(content & 0xC0 != 0x80)))
        for first, last, license, count in sorted(kept):
            start, end = (int(chars[x - texts.bounds[text]]) for x in (words.start[first], words.end[last]))
            yield text, {"license": index.names[license], "coverage": count / len(index.words[license]), "start": start, "end": end}


def scan_licenses(docs: DataFrame, licenses: dict[str, str] = LICENSES, least: float = 0.8) -> DataFrame:
    """The licence texts in each document (doc_id, text): rows (doc_id, licenses), with an empty list where none is found.

    Each find has the share of the licence's words that occur in order, `least` or more, and the characters from start to end that
    they span. Case and punctuation do not count. Words of a licence text that stand between << and >> have to be found in a row. Null and
    empty texts have no licences, and an empty table gives no rows. Repeated rows are answered each, other columns are not read, and long texts are read whole.
    """
    index = docs.sparkSession.sparkContext.broadcast(index_licenses(licenses))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for texts in slices(batch["text"]):
                for text, license in find_licenses(texts, index.value, least):
                    found[texts.first + text].append(license)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, ARROW)], ["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, licenses {TYPE}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence texts in every document of a folder that holds `documents`."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
