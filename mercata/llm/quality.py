"""Text quality: countable rules, and a classifier that learns the rest from labelled rows.

The classifier is a logistic regression over hashed words and character n-grams. Its
scores are turned into probabilities on labelled rows kept out of the fit, and one fixed
threshold on the probability decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from mercata.llm.learning import Adam, fit_calibration, labelled_sample, sigmoid
from mercata.llm.storage import keep_rows
from mercata.llm.words import (
    SPACE, Texts, Words, covered, find_words, hash_spans, ngram_buckets, slices, sum_rows, window_hashes,
)

BITS = 16
GRAMS = (3, 4)
#: Tells UTF-8 bytes that begin a character from those that go on with one.
BEGINS = (np.arange(256) & 0xC0) != 0x80
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


@dataclass
class QualityModel:
    """`weights` holds one row for words and one for each n-gram width; the rest turns their sum into a probability."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def probability(self, texts: Texts, words: Words, codes: np.ndarray) -> np.ndarray:
        total = np.full(len(texts), self.offset)
        for (buckets, row), weight in zip(features(texts, words, codes), self.weights):
            total += sum_rows(weight[buckets], row) / np.maximum(np.diff(row), 1)
        return sigmoid(self.slope * total + self.shift)


def features(texts: Texts, words: Words, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature, the buckets in order and the bounds of the rows they belong to."""
    yield (codes >> np.uint64(64 - BITS)).astype(np.int64), words.row
    for width in GRAMS:
        yield ngram_buckets(texts.data, width, BITS), texts.bounds


def fit_quality_model(sample: pa.Table, steps: int = 40) -> QualityModel:
    """Learns from a table of (text, label), 1 for good text; every fifth row is kept for the calibration.

    Each class weighs the same in the fit. Without rows of both classes every text gets probability 1.
    """
    label = sample["label"].to_numpy()
    if len(label) < 10 or label.min() == label.max():
        return QualityModel(np.zeros((1 + len(GRAMS), 1 << BITS)), 0.0, 0.0, 40.0)
    parts: list[list[tuple]] = [[] for _ in range(1 + len(GRAMS))]
    for texts in slices(sample["text"].combine_chunks()):
        words = find_words(texts)
        for part, (buckets, row) in zip(parts, features(texts, words, hash_spans(texts.data, words.start, words.end))):
            size = np.diff(row)
            key = np.repeat(np.arange(len(size), dtype=np.int64), size) << BITS | buckets
            key, count = np.unique(key, return_counts=True)
            doc = key >> BITS
            share = (count / size[doc]).astype(np.float32)
            part.append(((doc + texts.first).astype(np.int32), (key & ((1 << BITS) - 1)).astype(np.int32), share))
    rows = [tuple(map(np.concatenate, zip(*part))) for part in parts]
    n, fitted = len(label), np.arange(len(label)) % 5 != 0
    share = np.where(label == 1, 0.5 / max(1, (label[fitted] == 1).sum()), 0.5 / max(1, (label[fitted] != 1).sum())) * fitted
    weights, offset = np.zeros((len(rows), 1 << BITS)), np.zeros(1)
    steps_of = Adam([weights, offset], 2.0)

    def raw() -> np.ndarray:
        return offset[0] + sum(np.bincount(doc, w[bucket] * value, n) for w, (doc, bucket, value) in zip(weights, rows))

    for _ in range(steps):
        error = (sigmoid(raw()) - label) * share
        slopes = [np.bincount(bucket, error[doc] * value, 1 << BITS) for doc, bucket, value in rows]
        steps_of.apply([np.stack(slopes) + 1e-8 * weights, np.array([error.sum()])])
    slope, shift = fit_calibration(raw()[~fitted], label[~fitted])
    return QualityModel(weights, float(offset[0]), slope, shift)


def repeated_words(words: Words, codes: np.ndarray, width: int = 3) -> np.ndarray:
    """Per row, the words in windows of `width` words that occur more than once in that row."""
    found, at = window_hashes(codes, words, width)
    owner = words.owner[at].astype(np.uint64)
    again = pd.Series(found + owner * np.uint64(0x9E3779B97F4A7C15)).duplicated(keep=False).to_numpy()
    return sum_rows(covered(at[again], width, len(codes)).astype(np.int64), words.row)


def duplicate_lines(text: str | None) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")] if text else []
    return len(lines) - len(set(lines))


def measure(column: pa.Array, model: QualityModel) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The statistics and the probability of good quality of each text."""
    parts, quality = [], []
    for texts in slices(column):
        words = find_words(texts)
        codes = hash_spans(texts.data, words.start, words.end)
        letters = BEGINS[texts.data] & ~SPACE[texts.data]
        parts.append((
            words.per_row,
            sum_rows(letters, texts.bounds),
            sum_rows(SYMBOLS[texts.data], texts.bounds),
            np.array([duplicate_lines(x.as_py()) for x in column[texts.first : texts.first + len(texts)]], np.int64),
            repeated_words(words, codes),
        ))
        quality.append(model.probability(texts, words, codes))
    if not parts:
        return {k: np.zeros(0, np.int64) for k in STATISTICS}, np.zeros(0)
    return dict(zip(STATISTICS, map(np.concatenate, zip(*parts)))), np.concatenate(quality)


@dataclass
class QualityRules:
    """The fixed thresholds, and the sample of labelled rows that the classifier may learn from.

    A text fails the base rules with fewer than `min_words` words or with over `max_repeated` percent of its words in
    repeated three-word windows. The others are kept if the classifier gives them a probability of good quality of
    `threshold` or more. It learns from at most `max_rows` labelled rows (labels.quality, 1 for good) of at most
    `max_bytes` bytes. Without labels of both kinds only the base rules decide.
    """

    threshold: float = 0.5
    min_words: int = 50
    max_repeated: int = 50
    max_rows: int = 4000
    max_bytes: int = 20_000

    def fit(self, docs: DataFrame, labels: DataFrame) -> Broadcast[QualityModel]:
        sample = labelled_sample(docs, labels, "quality", self.max_rows, self.max_bytes)
        return docs.sparkSession.sparkContext.broadcast(fit_quality_model(sample))

    def judge(self, texts: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
        found, quality = measure(texts, model)
        n = found["n_words"]
        failed = (n < self.min_words) | (100 * found["n_repeat_words"] > self.max_repeated * n)
        return found | {"base_failed": failed, "kept": ~failed & (quality >= self.threshold), "quality": quality}


def rate_quality(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Statistics and verdict for every document (doc_id, text), one row each.

    Null and empty texts have no words and fail. Further columns are ignored, repeated rows are rated each, and an empty
    table gives an empty result.
    """
    model = rules.fit(docs, labels)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rules.judge(batch["text"], model.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(rate, SCHEMA)


def keep_good_documents(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of `docs` (text and any other columns) that rate_quality() keeps, unchanged."""
    model = rules.fit(docs, labels)
    return keep_rows(docs, lambda batch: rules.judge(batch["text"], model.value)["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document of a folder that holds `documents` and `labels`."""
    return rate_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
