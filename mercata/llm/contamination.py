"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: each number, name and unit is a placeholder of its type. Windows of template words are joined between
benchmark and documents by their hash. Where enough of a question stands close together, its placeholders are checked: one value of the question must
stand for one value in the document throughout. Each window brings the values that it has on both sides, so words that were added or left out elsewhere don't matter.

Long runs of unchanged words count by themselves, and questions that are too short for windows are looked up as a whole.

A table of bits, of fixed size, tells documents which windows the benchmark may have. Only those are sent to the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercata.llm.storage import written
from mercata.llm.words import PLAIN, Texts, Words, find_words, hash_spans, slices, window_hashes

NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))
NUMBERS = "one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()
UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres g kg mg lb lbs oz grams kilograms pounds ounces l ml liters litres gallons"
    " s ms min h seconds minutes hours days weeks months years percent degrees dollars cents euros usd eur mph kmh"
).split()
ENDS = np.isin(np.arange(256), np.frombuffer(b".!?:\n", np.uint8))


def codes_of(words: list[str]) -> np.ndarray:
    (texts,) = slices(pa.array([" ".join(words)]))
    found = find_words(texts)
    return hash_spans(texts.data, found.start, found.end)


NUMBER_CODES, UNIT_CODES = codes_of(NUMBERS), codes_of(UNITS)


@dataclass
class Template:
    """The template words of some texts: a code each, and the value that each placeholder stands for (0 for plain words); and the words as they are."""

    words: Words
    codes: np.ndarray
    values: np.ndarray
    plain: Words
    plain_codes: np.ndarray


def template(texts: Texts) -> Template:
    """Turns words into template words. Placeholders of one type in a row become one, with the value of the first."""
    data = texts.data
    words = find_words(Texts(PLAIN[data], texts.bounds, texts.first))
    values = hash_spans(PLAIN[data], words.start, words.end)
    codes, plain_codes = values.copy(), values.copy()
    if len(codes) == 0:
        return Template(words, codes, values, words, plain_codes)
    first, second = data[words.start], data[np.minimum(words.start + 1, len(data) - 1)]
    ends = np.concatenate(([0], np.cumsum(ENDS[data], dtype=np.int32)))
    opens = np.concatenate(([True], ends[words.start[1:]] > ends[words.end[:-1]]))
    opens[words.row[:-1][words.per_row > 0]] = True
    named = (first >= 65) & (first <= 90) & (second >= 97) & (second <= 122) & (words.end - words.start > 1) & ~opens
    counted = (first >= 48) & (first <= 57) | pd.Series(values).isin(NUMBER_CODES).to_numpy()
    measured = np.concatenate(([False], counted[:-1])) & pd.Series(values).isin(UNIT_CODES).to_numpy()
    codes[named], codes[counted], codes[measured] = NAME, NUMBER, UNIT
    again = np.concatenate(([False], (codes[1:] == codes[:-1]) & (codes[1:] <= UNIT)))
    again[words.row[:-1][words.per_row > 0]] = False
    values[codes > UNIT] = 0
    row = np.concatenate(([0], np.cumsum(~again)))[words.row]
    return Template(Words(words.start[~again], words.end[~again], row), codes[~again], values[~again], words, plain_codes)


#: What is known of a window: its hash, the text it is from, its place there, and the values of its placeholders.
Windows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def template_windows(found: Template, width: int) -> Windows:
    codes, at = window_hashes(found.codes, found.words, width)
    owner = found.words.owner[at]
    return codes, owner, at - found.words.row[:-1][owner], found.values[at[:, None] + np.arange(width)]


def plain_windows(found: Template, width: int) -> Windows:
    codes, at = window_hashes(found.plain_codes, found.plain, width)
    owner = found.plain.owner[at]
    return codes ^ np.uint64(width), owner, at - found.plain.row[:-1][owner], np.zeros((len(at), 0), np.uint64)


def select(windows: Windows, chosen: np.ndarray) -> Windows:
    return tuple(part[chosen] for part in windows)


def table(columns: list[pa.Array], windows: Windows, names: list[str]) -> pa.RecordBatch:
    codes, _, place, values = windows
    slots = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.astype(np.int64).ravel()))
    return pa.RecordBatch.from_arrays([*columns, pa.array(codes.astype(np.int64)), pa.array(place.astype(np.int32)), slots], [*names, "code", "place", "slots"])


def benchmark_windows(benchmark: DataFrame, width: int, run: int) -> DataFrame:
    """All windows of the items: rows (item_id, exact, windows, words, code, place, slots).

    exact tells windows of unchanged words; windows is how many of the kind the item has, and words the length of an item that is looked up as a whole.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = template(texts)
                size = found.plain.per_row
                short = (found.words.per_row < width) & (size < run)
                kinds = [(0, template_windows(found, width)), (0, plain_windows(found, run))]
                for length in np.unique(size[short & (size > 0)]).tolist():
                    windows = plain_windows(found, length)
                    kinds.append((length, select(windows, (short & (size == length))[windows[1]])))
                for k, (length, windows) in enumerate(kinds):
                    owner = windows[1]
                    many = np.bincount(owner, minlength=len(texts))[owner]
                    ids = batch["item_id"].take(pa.array(owner + texts.first))
                    known = [pa.array(np.full(len(owner), k > 0)), pa.array(many.astype(np.int32)), pa.array(np.full(len(owner), length, np.int32))]
                    yield table([ids, *known], windows, ["item_id", "exact", "windows", "words"])

    rows = benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(index, f"item_id {kind}, exact boolean, windows int, words int, code long, place int, slots array<long>")


def bit_table(windows: DataFrame, bits: int) -> np.ndarray:
    """A table of 2**bits bits in which those of the windows' hashes are set."""
    bit = F.shiftrightunsigned("code", 64 - bits)
    lines = windows.groupBy(F.shiftright(bit, 5).alias("line")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - bits}) & 31 AS int))")).alias("set"))
    found, result = lines.toArrow(), np.zeros(1 << bits - 5, np.uint32)
    result[found["line"].to_numpy()] = found["set"].to_numpy().astype(np.uint32)
    return result


def document_windows(docs: DataFrame, known: np.ndarray, lengths: list[int], width: int, run: int) -> DataFrame:
    """The windows of documents that the benchmark may have, by the hash and size of their text: rows (text, size, code, place, slots). Copies count once."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - len(sent.value).bit_length() - 4)
        for batch in batches:
            for texts in slices(batch["content"]):
                found = template(texts)
                kinds = [template_windows(found, width), plain_windows(found, run)]
                for length in lengths:
                    windows = plain_windows(found, length)
                    # A few words are only a question if they are all that a document says.
                    kinds.append(windows if length >= 4 else select(windows, found.plain.per_row[windows[1]] == length))
                for windows in kinds:
                    bit = windows[0] >> shift
                    hits = select(windows, sent.value[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & 1 == 1)
                    at = pa.array(hits[1] + texts.first)
                    yield table([batch["text"].take(at), batch["size"].take(at)], hits, ["text", "size"])

    rows = docs.filter("text <> ''").select(*text_key(), F.col("text").alias("content"))
    return rows.mapInArrow(scan, "text long, size int, code long, place int, slots array<long>").distinct()


def text_key() -> list[Column]:
    return [F.xxhash64("text").alias("text"), F.octet_length("text").alias("size")]


def find_items(docs: DataFrame, benchmark: DataFrame, width: int, least: float, agree: float, run: int, bits: int) -> DataFrame:
    """The items found in each different text: rows (text, size, item_id, coverage)."""
    items = written(benchmark_windows(benchmark, width, run))
    lengths = [row[0] for row in items.filter("words > 0").select("words").distinct().collect()]
    hits = document_windows(docs, bit_table(items, bits), lengths, width, run)
    asked = items.select("item_id", "exact", "windows", "code", F.col("place").alias("asked_at"), F.col("slots").alias("asked"))
    met = written(hits.join(asked, "code"))
    pair = ["text", "size", "item_id"]
    exact = met.filter("exact").groupBy(*pair).agg((F.count_distinct("asked_at") / F.max("windows")).alias("coverage"))

    # A question stands within a stretch of twice its length. Stretches overlap by half, so that one of them has all of it.
    length = F.col("windows") + width
    shift = F.col("place") - F.col("asked_at")
    stretches = F.array(F.floor(shift / (2 * length)) * 2, F.floor((shift + length) / (2 * length)) * 2 + 1)
    near = met.filter("NOT exact").withColumn("stretch", F.explode(stretches))
    group = [*pair, "stretch"]
    covered = near.groupBy(*group).agg((F.count_distinct("asked_at") / F.max("windows")).alias("coverage")).filter(F.col("coverage") >= least)

    slots = near.select(*group, "asked_at", F.posexplode(F.arrays_zip("asked", "slots")).alias("k", "slot")).filter("slot.asked <> 0")
    slots = slots.select(*group, (F.col("asked_at") + F.col("k")).alias("at"), "slot.*").distinct()
    uses = slots.groupBy(*group, "asked", "slots").agg(F.count("*").alias("n")).groupBy(*group, "asked").agg(F.sum("n").alias("n"), F.max("n").alias("best"))
    agreement = uses.filter("n > 1").groupBy(*group).agg((F.sum("best") / F.sum("n")).alias("agreement"))
    changed = covered.join(agreement, group, "left").filter(F.coalesce("agreement", F.lit(1.0)) >= agree)
    return exact.union(changed.select(*pair, "coverage")).groupBy(*pair).agg(F.max("coverage").alias("coverage"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.5, agree: float = 0.8, run: int = 15, bits: int = 27
) -> DataFrame:
    """The benchmark items in each document (doc_id, text): rows (doc_id, contaminated, items, coverage).

    An item (item_id, text) counts as found if `least` of its windows of `width` template words are close together in the document and `agree` of its repeated
    placeholders keep to one value each, or if `run` words in a row are the same. Items too short for a window are found where all of their words follow each other; those of
    under four words, where the document has no others. items are the item_ids in order, and coverage is the largest share found, 0 if there is none.

    Null and empty texts hold nothing and are found nowhere. Repeated documents are answered each. An empty benchmark leaves all clean, an empty docs gives no
    rows, and other columns are not read. Very long texts are read whole. `bits` is the size of the table that preselects windows, as a power of two.
    """
    found = find_items(docs, benchmark, width, least, agree, run, bits)
    found = written(found.groupBy("text", "size").agg(F.sort_array(F.collect_set("item_id")).alias("items"), F.max("coverage").alias("coverage")))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    rows = docs.select("doc_id", *text_key()).join(found, ["text", "size"], "left")
    items = F.coalesce("items", F.array().cast(f"array<{kind}>"))
    return rows.select("doc_id", F.col("items").isNotNull().alias("contaminated"), items.alias("items"), F.coalesce("coverage", F.lit(0.0)).alias("coverage"))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.5, agree: float = 0.8, run: int = 15, bits: int = 27
) -> DataFrame:
    """The rows of `docs` (text and any other columns) in which find_contamination() finds nothing, unchanged."""
    found = written(find_items(docs, benchmark, width, least, agree, run, bits).select(F.col("text").alias("found_text"), F.col("size").alias("found_size")).distinct())
    same = (F.xxhash64(docs["text"]) == found["found_text"]) & (F.octet_length(docs["text"]) == found["found_size"])
    return docs.join(found, same, "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in every document of a folder that holds `documents` and `benchmark`."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
