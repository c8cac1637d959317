"""Draws the documents whose words look most like those of a target corpus, with some chance left in.

The features of a text are its runs of one to three words. They are counted in a fixed number of buckets over both
corpora; a bucket that is more frequent in the target has a positive gain. A document weighs as much as the gains of its
features add up to, and a random number that depends on its id alone is added, so that the highest scores are a sample
drawn in proportion to these weights.

A table of 256 bytes turns UTF-8 into lower case with blanks between words, so words come from a single split, and the
checksum of a run goes on from that of the run without its last word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercata.llm.storage import written
from mercata.operators.ranking import POSITION, numbered_rows

#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest parts words.
PLAIN = bytes(b | 32 if chr(b).isalpha() else b if chr(b).isdigit() else 32 for b in range(128)) + bytes(range(128, 256))
#: Bytes of a text that are split at once.
STEP = 1 << 20


def feature_codes(text: bytes, longest: int = 3) -> Iterator[list[int]]:
    """Checksums of all runs of up to `longest` words of a text. The first list of each `longest` lists has the single words."""
    text = text.translate(PLAIN)
    before: list[bytes] = []
    at = 0
    while at < len(text):
        end = text.find(b" ", at + STEP)
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        at = end
        codes = list(map(crc32, words))
        yield codes[len(before) :]
        spaced = [b" " + word for word in words]
        for width in range(2, longest + 1):
            codes = list(map(crc32, spaced[width - 1 :], codes))
            yield codes[max(0, len(before) - width + 1) :]
        before = words[1 - longest :] if longest > 1 else []


def count_features(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                for codes in feature_codes(text.as_py() or b""):
                    counts.update((np.array(codes, np.int64) % buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target; one is added to every count."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratio = (target + 1.0) * in_corpus / ((corpus + 1.0) * in_target)
    return np.array([floor(1000 * log(x)) for x in ratio.tolist()], np.int64)


def chance(key: object, seed: int) -> int:
    """A random number with Gumbel's distribution, in thousandths, that depends only on the key and the seed."""
    drawn = int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((drawn + 0.5) / 2**32)))


def sample_like(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Scores documents (doc_id, text) by their likeness to the target texts (text) and draws the best `percent` of them.

    Returns rows (doc_id, n_features, weight, score, rank), one for each row of docs. rank counts the drawn documents from 1
    by falling score, smaller ids first among equals, and is null for the others. Only documents of `min_words` words or more can be
    drawn, and `percent` refers to these. Null and empty texts have no features and weigh 0. Repeated rows count and are drawn each by
    itself. An empty target makes frequent buckets lose, an empty docs gives no rows. Other columns of docs are not read. Very long texts are
    read in steps, so that memory doesn't grow with their number of words.
    """
    gains = bucket_gains(count_features(docs, buckets), count_features(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                sizes, weight = [0, 0, 0], 0
                for k, codes in enumerate(feature_codes(text.as_py() or b"")):
                    sizes[k % 3] += len(codes)
                    weight += int(gains[np.array(codes, np.int64) % buckets].sum())
                rows.append((key, sum(sizes), weight, weight + chance(key, seed), sizes[0] >= min_words))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (batch["doc_id"].type, pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["doc_id", "n_features", "weight", "score", "long_enough"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = written(docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, score long, long_enough boolean"))
    drawn = scored.filter("long_enough").count() * percent // 100
    ordered, _ = numbered_rows(scored, [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")])
    rank = F.when(F.col(POSITION) <= drawn, F.col(POSITION)).cast("long").alias("rank")
    return ordered.select("doc_id", "n_features", "weight", "score", rank)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Scores and draws the documents of a folder by their likeness to its `benchmark`."""
    return sample_like(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
