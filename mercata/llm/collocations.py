"""Finds phrases whose words stand together more often than they would by chance, per language.

The corpus is cut into shards. Each shard is mined completely: it reports every phrase that reaches its part of the support
asked for, since a phrase that is frequent overall reaches that part in some shard. With many shards this part is a
single occurrence, so shards also tell how often they saw a phrase, and only phrases that can reach the support together
become candidates. A second pass counts all candidates exactly.

Phrases travel as packed hashes in the first pass. The candidates form a bit table of fixed size, which lets some other
phrases through to the second pass but loses none; counts there go by the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mercata.llm.storage import shuffle_width, written
from mercata.llm.words import LOWER, Texts, Words, find_words, hash_spans, mix, slices, window_hashes

#: Lower case with a line feed for each character that ends a piece.
PIECES = LOWER.copy()
PIECES[[ord(c) for c in ".,;:!?"]] = 10
BREAK = np.isin(np.arange(256), [10, 11, 12, 13])
REPORT = pa.schema([("part", pa.int32()), ("missed", pa.int32()), ("codes", pa.binary()), ("counts", pa.binary())])


class Shard:
    """The words of some texts of one language: `names` are the different ones, `ids` refer to them; phrases stay inside the rows of `words`."""

    def __init__(self, texts: Texts, lang: str):
        data = PIECES[texts.data]
        found = find_words(Texts(data, texts.bounds, texts.first))
        size = found.end - found.start
        solid = data[~np.isin(data, [9, 10, 11, 12, 13, 32])]
        offsets = np.concatenate(([0], np.cumsum(size)))
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(solid)])
        coded = packed.dictionary_encode()
        self.names, self.ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        breaks = np.cumsum(BREAK[data], dtype=np.int32)[found.start]
        begins = np.concatenate(([True], breaks[1:] != breaks[:-1])) if len(breaks) else np.zeros(0, bool)
        begins[found.row[:-1][found.per_row > 0]] = True
        self.words = Words(found.start, found.end, np.concatenate((np.flatnonzero(begins), [len(begins)])))
        _, offsets, letters = self.names.buffers()
        ends = np.frombuffer(offsets, np.int64)[: len(self.names) + 1]
        named = hash_spans(np.frombuffer(letters, np.uint8), ends[:-1], ends[1:]) if len(self.names) else np.zeros(0, np.uint64)
        tag = np.frombuffer(lang.encode() + b" ", np.uint8)
        self.codes = mix(named + hash_spans(tag, np.array([0]), np.array([len(tag)])))[self.ids]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words, the hashes and places of all phrases."""
        for width in range(1, longest + 1):
            yield width, *window_hashes(self.codes, self.words, width)


def shards(batch: pa.RecordBatch, shard_bytes: int) -> Iterator[tuple[str, Shard]]:
    lang = pc.fill_null(batch["lang"], "und")
    for name in pc.unique(lang).to_pylist():
        for texts in slices(batch["text"].filter(pc.equal(lang, name)), shard_bytes):
            yield name, Shard(texts, name)


def places(codes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that each hash belongs to, and its place there from 0 to 2**32 - 1, both rising with the hash."""
    scaled = (codes >> np.uint64(16)) * np.uint64(parts)
    return (scaled >> np.uint64(48)).astype(np.int64), (scaled >> np.uint64(16)).astype(np.uint32)


#: Factors that give a hash two bits in the table of candidates. A phrase that is none rarely meets others at both.
SPREAD = (np.uint32(1), np.uint32(0x9E3779B1))


def find_candidates(docs: DataFrame, longest: int, support: int, filter_bits: int, shard_bytes: int) -> np.ndarray:
    """Bits of which two belong to each hash, both set if its phrase may occur `support` times: one row of packed bits for each part."""
    parts = min(shuffle_width(docs), 1 << 16)
    bits = max(3, filter_bits - (parts - 1).bit_length())
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shard in shards(batch, shard_bytes):
                size = int(shard.words.end[-1]) if len(shard.words.end) else 0
                least = max(1, -(-support * size // total))
                for width, codes, _ in shard.phrases(longest):
                    codes, counts = np.unique(codes, return_counts=True)
                    codes, counts = codes[counts >= least], np.minimum(counts[counts >= least], support).astype(np.uint16)
                    part, place = places(codes, parts)
                    bounds = np.searchsorted(part, np.arange(parts + 1))
                    ranges = list(zip(bounds[:-1], bounds[1:]))
                    # What a shard may have missed of a phrase counts once, with its first report.
                    missed = least - 1 if width == 1 else 0
                    columns = [[place[a:b].tobytes() for a, b in ranges], [counts[a:b].tobytes() for a, b in ranges]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(range(parts), pa.int32()), pa.array([missed] * parts, pa.int32()), *(pa.array(x, pa.binary()) for x in columns)], schema=REPORT
                    )

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = [row for batch in batches for row in batch.to_pylist()]
        for part in {row["part"] for row in reports}:
            own = [row for row in reports if row["part"] == part]
            codes = np.frombuffer(b"".join(row["codes"] for row in own), np.uint32)
            counts = np.frombuffer(b"".join(row["counts"] for row in own), np.uint16)
            order = np.argsort(codes)
            codes = codes[order]
            first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, np.int64)
            seen = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else first
            # A shard that reports nothing of a phrase may still have seen it a little less often than it had to.
            chosen = codes[first[seen + sum(row["missed"] for row in own) >= support]]
            table = np.zeros(1 << bits, bool)
            for factor in SPREAD:
                table[chosen * factor >> np.uint32(32 - bits)] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(table).tobytes()], pa.binary())], ["part", "bits"])

    found = docs.mapInArrow(mine, "part int, missed int, codes binary, counts binary").repartitionById(parts, "part").mapInArrow(unite, "part int, bits binary")
    table = np.zeros((parts, 1 << bits - 3), np.uint8)
    for row in found.toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table


def listed(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where in `codes` the hashes stand that have both their bits in the table of candidates."""
    bits = table.shape[1].bit_length() + 2

    def marked(part: np.ndarray, place: np.ndarray, factor: np.uint32) -> np.ndarray:
        mark = place * factor >> np.uint32(32 - bits)
        return table[part, mark >> np.uint32(3)] >> (7 - (mark & np.uint32(7))).astype(np.uint8) & 1 == 1

    part, place = places(codes, len(table))
    found = np.flatnonzero(marked(part, place, SPREAD[0]))
    return found[marked(part[found], place[found], SPREAD[1])]


def count_phrases(docs: DataFrame, longest: int, support: int, filter_bits: int, shard_bytes: int) -> DataFrame:
    """How often each phrase of up to `longest` words occurs, from `support` times on: rows (lang, phrase, words, n).

    The row of each language without a phrase has its number of words.
    """
    candidates = docs.sparkSession.sparkContext.broadcast(find_candidates(docs, longest, support, filter_bits, shard_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = candidates.value
        for batch in batches:
            for lang, shard in shards(batch, shard_bytes):
                yield counted(lang, pa.array([None], pa.string()), 0, np.array([len(shard.ids)]))
                for width, codes, at in shard.phrases(longest):
                    at = at[listed(codes, table)]
                    # Numbering runs of words from the front keeps the numbers small enough, however many words there are.
                    run = shard.ids[at]
                    for k in range(1, width):
                        run = pd.factorize(run)[0] * len(shard.names) + shard.ids[at + k]
                    number, _ = pd.factorize(run)
                    n = np.bincount(number)
                    first = np.zeros(len(n), np.int64)
                    first[number[::-1]] = at[::-1]
                    for k in range(0, len(first), 200_000):
                        names = [shard.names.take(pa.array(shard.ids[first[k : k + 200_000] + i])) for i in range(width)]
                        yield counted(lang, pc.binary_join_element_wise(*names, pa.scalar(b" ", pa.large_binary())).cast(pa.string()), width, n[k : k + 200_000])

    found = docs.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= support) | F.col("phrase").isNull())


def counted(lang: str, phrases: pa.Array, words: int, n: np.ndarray) -> pa.RecordBatch:
    size = len(phrases)
    return pa.RecordBatch.from_arrays([pa.array([lang] * size), phrases, pa.array([words] * size, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "words", "n"])


def find_collocations(
    docs: DataFrame, longest: int = 3, support: int = 10, top: int = 2000, filter_bits: int = 28, shard_bytes: int = 4 << 20
) -> DataFrame:
    """The phrases of 2 to `longest` words of each language (text, lang) that hold together best.

    Returns rows (lang, rank, phrase, a, l, r, n, score): a is how often the phrase occurs, l and r how often its parts before
    and behind its weakest joint do, n the number of words of the language, and score a million times a * a / (l * r), rounded down. Phrases
    need `support` occurrences and don't cross punctuation or line ends. One that stands inside a longer candidate half of the
    time or more is left out. Each language has its first `top` phrases by score, occurrences and spelling. A null lang is `und`; null and
    empty texts have no words, and a table without words gives no rows. Repeated rows count each time. Other columns are not read.
    A text that is longer than a shard is one by itself.

    `filter_bits` is the size of the table of candidates, as a power of two in bits; a larger one spares work with large corpora.
    A shard has about `shard_bytes` of text, which bounds the memory of a task.
    """
    counts = written(count_phrases(docs.select(F.col("lang").cast("string"), "text"), longest, support, filter_bits, shard_bytes))
    totals = counts.filter("phrase IS NULL").select("lang", F.col("n").alias("total"))
    counts = counts.filter("phrase IS NOT NULL")
    phrases = counts.filter("words > 1")

    word = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: F.array_join(F.slice(word, start, size), " "))))
    longer = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))

    kept = phrases.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < 50 * F.col("n"), F.lit(True)))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = {name: F.col(name).cast("decimal(14,0)") for name in ("a", "l", "r")}
    cuts = cuts.withColumns({f"wide_{name}": column for name, column in wide.items()})
    cuts = cuts.withColumn("score", F.expr("(CAST(1000000 AS decimal(7,0)) * (wide_a * wide_a)) DIV (wide_l * wide_r)"))

    # A language is ranked in groups of about 100 times `top` phrases, of which only the first `top` meet in one task.
    groups = 1 + phrases.count() // (100 * top)
    cuts = cuts.select("lang", F.concat_ws(" ", "left", "right").alias("phrase"), "a", F.struct("score", "k", "l", "r").alias("cut"))
    cuts = cuts.withColumn("group", F.pmod(F.hash("phrase"), F.lit(groups))).repartition("lang", "group")
    ranked = cuts.groupBy("lang", "group", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "group", "phrase", "a", "cut.l", "cut.r", "cut.score")
    for within in (["lang", "group"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language in the `documents` of a folder."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
