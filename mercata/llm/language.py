"""Language of texts by cross-parsing.

For each language, a suffix automaton of some known text recognises everything that occurs
in it. A new text is cut from left to right into phrases, each the longest that occurs in
the known text. The better the language fits, the longer the phrases and the fewer of them.
The automata are laid out as one table of moves, so numpy walks thousands of stretches of text
through all languages at once. A stretch first begins a phrase of its own, and is walked again if the one before it turns out to
end inside a phrase. Parses from different places soon fall into step, so this rarely goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercata.llm.words import LOWER, Texts, slices

UNDETERMINED = "und"
#: Symbols that are walked as one stretch.
STRETCH = 512

LETTER = np.zeros(256, bool)
LETTER[97:123] = True
LETTER[128:] = True


def letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of letters in lower case, with one space for everything between them, and the bounds of the rows."""
    data = LOWER[texts.data]
    if len(data) == 0:
        return data, texts.bounds
    accented = np.concatenate(([False], data[:-1] == 0xC3)) & (data >= 0x80) & (data < 0x9F)
    data = data + np.where(accented, np.uint8(32), np.uint8(0))
    solid = LETTER[data]
    data[~solid] = 32
    kept = solid | np.concatenate(([True], solid[:-1]))
    return data[kept], np.concatenate(([0], np.cumsum(kept)))[texts.bounds]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The moves of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new, at = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    return moves


@dataclass
class LanguageModel:
    """Each state has a row in `table`, at which it begins, with a column for each byte value that its language knows and one for all others.

    codes[language, byte] is the column. The entry is twice the next state, plus 1 if a phrase ended before the symbol.
    """

    names: list[str]
    codes: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    cost: np.ndarray

    def phrases(self, texts: Texts) -> np.ndarray:
        """Phrases per row and language, times the bits that each costs in that language."""
        data, bounds = letters(texts)
        size = np.diff(bounds)
        stretches = -(-size // STRETCH)
        owner = np.repeat(np.arange(len(size)), stretches)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = place * STRETCH + bounds[:-1][owner]
        length = np.minimum(STRETCH, bounds[1:][owner] - start)
        total = np.empty((len(size), len(self.names)))
        for k, begin in enumerate(self.starts):
            symbols = self.codes[k][data]
            entry = np.full(len(owner), begin, np.int32)
            leave, ended = self.walk(symbols, start, length, entry)
            while True:
                right = np.where(place > 0, np.roll(leave, 1), begin)
                again = np.flatnonzero(right != entry)
                if len(again) == 0:
                    break
                entry = right
                leave[again], ended[again] = self.walk(symbols, start[again], length[again], entry[again])
            total[:, k] = (np.bincount(owner, ended, len(size)) + (size > 0)) * self.cost[k]
        return total

    def walk(self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state in which each stretch of symbols leaves the automaton, and how many phrases ended on the way."""
        order = np.argsort(-length, kind="stable")
        start, state = start[order], entry[order]
        ended = np.zeros(len(order), np.int32)
        alive = np.searchsorted(-length[order], -np.arange(STRETCH), "left")
        for step in range(int(length.max(initial=0))):
            n = alive[step]
            found = self.table[state[:n] + symbols[start[:n] + step]]
            ended[:n] += found & 1
            state[:n] = found >> 1
        back = np.argsort(order)
        return state[back], ended[back]


def fit_language_model(sample: pa.Table) -> LanguageModel:
    """Builds the automata from a table of (text, lang).

    A phrase costs the bits that name its place in the language's known text and the symbol that ends it. So languages with more
    known text, and longer phrases, have no advantage, and one with hardly any does not win by cheap phrases of one symbol.
    """
    known: dict[str, np.ndarray] = {}
    for name in sorted(set(sample["lang"].to_pylist())):
        rows = sample.filter(pa.compute.equal(sample["lang"], name))["text"].combine_chunks()
        data = [letters(texts)[0] for texts in slices(rows)]
        if sum(map(len, data)):
            known[name] = np.concatenate(data)
    codes = np.zeros((len(known), 256), np.int32)
    tables, starts, base = [np.zeros(0, np.int32)], [], 0
    for k, data in enumerate(known.values()):
        own = np.unique(data)
        width = len(own) + 1
        codes[k] = len(own)
        codes[k, own] = np.arange(len(own))
        moves = suffix_automaton(codes[k][data].tolist())
        again = np.full(width, 2 * base + 1, np.int32)
        for symbol, to in moves[0].items():
            again[symbol] = 2 * (base + width * to) + 1
        table = np.tile(again, (len(moves), 1))
        for at, row in enumerate(moves):
            for symbol, to in row.items():
                table[at, symbol] = 2 * (base + width * to)
        tables.append(table.ravel())
        starts.append(base)
        base += width * len(moves)
    symbols = len(np.unique(np.concatenate(list(known.values())))) + 1 if known else 1
    cost = np.array([log2((len(data) + 1) * symbols) for data in known.values()])
    return LanguageModel(list(known), codes, np.concatenate(tables), np.array(starts, np.int32), cost)


def language_sample(docs: DataFrame, where: Column, rows: int, chars: int) -> pa.Table:
    """From each language, `rows` documents in the order of a hash of doc_id, with `chars` characters from the middle of each."""
    fit = docs.filter(where & F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = fit.select("doc_id", "lang", F.row_number().over(order).alias("place")).filter(F.col("place") <= rows)
    middle = F.greatest(F.lit(1), (F.length("text") - chars) / 2).cast("int")
    texts = docs.select("doc_id", F.substring("text", middle, F.lit(chars)).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def identify_languages(
    docs: DataFrame, folds: int = 3, held_out_fold: int = 1, rows: int = 100, chars: int = 200
) -> DataFrame:
    """The language of each document (doc_id, text), one row each, out of those in the column lang.

    Documents whose crc32(doc_id as text) mod `folds` is `held_out_fold` are never learned from. Of the others, `rows` documents
    of each language give `chars` characters each. The score is how far the best language's phrases fall short of the second
    best's, from 0 (a tie, which goes to the first name) to 1. Null texts and texts without a letter get `und` and score 0, as does everything if no
    language is known. Repeated rows are answered each, and an empty table gives an empty result. Texts are parsed whole, however long; other
    columns are not read.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    sample = language_sample(docs, fold != held_out_fold, rows, chars)
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(sample))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch.column(2), model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), names, scores], ["doc_id", "held_out", "lang_pred", "score"]
            )

    rows_in = docs.select("doc_id", (fold == held_out_fold).alias("held_out"), "text")
    return rows_in.mapInArrow(identify, "doc_id long, held_out boolean, lang_pred string, score double")


def predict(column: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array]:
    best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
    for texts in slices(column, 4 << 20):
        if not model.names:
            best.append(np.full(len(texts), -1))
            score.append(np.zeros(len(texts)))
            continue
        phrases = model.phrases(texts)
        first = phrases.argmin(axis=1)
        ranked = np.sort(np.column_stack((phrases, np.full(len(texts), np.inf))), axis=1)
        sure = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9)
        latin = np.concatenate(([0], np.cumsum((LOWER[texts.data] >= 97) & (LOWER[texts.data] < 123))))
        for row in np.flatnonzero(np.diff(latin[texts.bounds]) == 0):
            if not any(map(str.isalpha, column[texts.first + int(row)].as_py() or "")):
                first[row], sure[row] = -1, 0.0
        best.append(first)
        score.append(sure)
    names = pa.array([*model.names, UNDETERMINED])
    return names.take(pa.array(np.concatenate(best) % len(names))), pa.array(np.clip(np.concatenate(score), 0, 1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a folder that holds `documents`."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
