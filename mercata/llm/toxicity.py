"""Toxicity of texts, from embeddings of subwords.

A word is the bag of its own code and of the character n-grams in it, so a misspelt insult
shares most of its bag with the insult. The embeddings of a bag are averaged, a passage
averages its words, and a linear softmax over two classes reads the result. A text is as
toxic as its worst passage. Embeddings and softmax are learned together, beginning with how unevenly
each subword falls on the two classes, so that a language with few toxic examples has its say from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercata.llm.learning import Adam, fit_calibration, labelled_sample, sigmoid
from mercata.llm.words import LOWER, Texts, Words, find_words, hash_spans, ngram_buckets, slices, spans

BITS = 16
#: Bytes in an n-gram. Shorter ones are common syllables in languages that join words.
GRAMS = (5, 7)
#: Words in a passage. Shorter texts count as if neutral words filled them up.
PASSAGE = 5
#: Words of each text, spread evenly, that the first steps of learning read.
FIRST_LOOK = 250
#: How much the first embeddings trust the counts of subwords.
TRUST = 3.0


@dataclass
class ToxicityModel:
    """`pull` is what each subword adds to the logit of the toxic class over the other: its embedding times the softmax weights."""

    pull: np.ndarray
    offset: float
    slope: float
    shift: float

    def probability(self, texts: Texts) -> np.ndarray:
        words = find_words(texts)
        passage, bounds = passage_pulls(word_pulls(texts, words, self.pull), words)
        worst = np.maximum.reduceat(passage, bounds) if len(bounds) else np.zeros(0)
        return sigmoid(self.slope * (worst + self.offset) + self.shift)


def gram_places(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per word, the bounds of the places where its n-grams begin; they reach one byte beyond the word on either side."""
    start = words.start
    return start, np.maximum(words.end + 3 - width, start + 1)


def subwords(texts: Texts, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind of subword: bucket by place, and for each word the bounds of its places."""
    data = LOWER[texts.data]
    codes = (hash_spans(data, words.start, words.end) >> np.uint64(64 - BITS)).astype(np.int64)
    each = np.arange(len(codes))
    yield codes, each, each + 1
    framed = np.concatenate(([32], data, [32, 32])).astype(np.uint8)
    for width in GRAMS:
        yield ngram_buckets(framed, width, BITS), *gram_places(words, width)


def word_pulls(texts: Texts, words: Words, pull: np.ndarray) -> np.ndarray:
    """The mean pull of each word's subwords."""
    total, size = np.zeros(len(words.start)), np.zeros(len(words.start))
    for kind, (buckets, start, end) in enumerate(subwords(texts, words)):
        sums = np.zeros(len(buckets) + 1)
        np.cumsum(pull[kind][buckets], out=sums[1:])
        total += sums[end] - sums[start]
        size += end - start
    return total / size


def passage_pulls(pulls: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The mean pull of the passage that begins at each word, ending at the row's end at the latest, and where each row's passages begin.

    A row without words gets one passage of pull 0.
    """
    sums = np.concatenate(([0.0], np.cumsum(pulls)))
    at = np.arange(len(pulls))
    passage = (sums[np.minimum(at + PASSAGE, np.repeat(words.row[1:], words.per_row))] - sums[at]) / PASSAGE
    empty = np.flatnonzero(words.per_row == 0)
    passage = np.insert(passage, words.row[empty], 0.0)
    return passage, np.concatenate(([0], np.cumsum(np.maximum(words.per_row, 1))[:-1])).astype(np.int64)


class Trainer:
    """Joint gradient steps on embeddings and softmax weights over bags of words."""

    def __init__(self, texts: Texts, words: Words, label: np.ndarray, fitted: np.ndarray, size: int):
        self.words, self.label = words, label
        self.share = np.where(label == 1, 0.5 / max(1, (label[fitted] == 1).sum()), 0.5 / max(1, (label[fitted] != 1).sum())) * fitted
        self.kinds = list(subwords(texts, words))
        self.count = sum(end - start for _, start, end in self.kinds)
        rng = np.random.default_rng(1)
        self.embedding = rng.normal(0, 0.1, (len(self.kinds) << BITS, size))
        self.softmax = rng.normal(0, 1, size)
        self.embedding = 0.1 * self.embedding + np.outer(TRUST * self.leanings(fitted), self.softmax) / (self.softmax @ self.softmax)
        self.offset = np.zeros(1)
        self.adam = Adam([self.embedding, self.softmax, self.offset], 0.05)

    def leanings(self, fitted: np.ndarray) -> np.ndarray:
        """For each subword, how far the number of toxic texts that have it is from what chance gives; above 0 if there are more."""
        counts = np.zeros((2, len(self.embedding)))
        for at in range(0, len(self.label), 100):
            docs = at + np.flatnonzero(fitted[at : at + 100])
            chosen = spans(self.words.row[:-1][docs], self.words.per_row[docs])
            for kind, (buckets, start, end) in enumerate(self.kinds):
                size = (end - start)[chosen]
                held = np.unique(np.repeat(self.words.owner[chosen], size) << BITS | buckets[spans(start[chosen], size)].astype(np.int64))
                toxic = (self.label[held >> BITS] == 1).astype(np.int64)
                np.add.at(counts, (toxic, (held & (1 << BITS) - 1) + (kind << BITS)), 1)
        usual = counts.sum(0) * (self.label[fitted] == 1).mean()
        surprise = (counts[1] - usual) / np.sqrt(usual + 1)
        return np.sign(surprise) * np.log1p(np.abs(surprise))

    @property
    def pull(self) -> np.ndarray:
        return (self.embedding @ self.softmax).reshape(len(self.kinds), -1)

    def bag(self, chosen: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The subwords of the chosen words: embedding row, document and weight."""
        parts, owner = [], self.words.owner[chosen]
        for kind, (buckets, start, end) in enumerate(self.kinds):
            size = (end - start)[chosen]
            at = spans(start[chosen], size)
            parts.append((buckets[at].astype(np.int64) + (kind << BITS), np.repeat(owner, size), np.repeat(weight / self.count[chosen], size)))
        return tuple(map(np.concatenate, zip(*parts)))

    def steps(self, chosen: np.ndarray, weight: np.ndarray, n: int) -> None:
        row, doc, weight = self.bag(chosen, weight)
        for _ in range(n):
            z = np.bincount(doc, (self.embedding @ self.softmax)[row] * weight, len(self.label)) + self.offset[0]
            error = (sigmoid(z) - self.label) * self.share
            slope = np.bincount(row, error[doc] * weight, len(self.embedding))
            self.adam.apply([
                np.outer(slope, self.softmax) + 1e-5 * self.embedding, slope @ self.embedding + 1e-4 * self.softmax, np.array([error.sum()]),
            ])


def fit_toxicity_model(sample: pa.Table, rounds: int = 12, size: int = 8, share: float | None = None) -> ToxicityModel:
    """Learns from a table of (text, label), 1 for toxic. `share` is that of toxic texts where the model will be used, by default as in the sample.

    The first steps read words from all over each text. Each later round picks the worst passage of every text under the model so far
    and learns from all passages picked until then. Every fifth text is kept for the calibration. Without rows of both classes the
    score is the share of toxic rows, 0 if there are none.
    """
    label = sample["label"].to_numpy()
    if len(label) < 10 or label.min() == label.max():
        share = float(label.mean()) if len(label) else 0.0
        return ToxicityModel(np.zeros((1 + len(GRAMS), 1 << BITS)), 0.0, 0.0, 40.0 if share > 0.5 else -40.0)
    (texts,) = slices(sample["text"].combine_chunks(), 1 << 40)
    words = find_words(texts)
    fitted = np.arange(len(label)) % 5 != 0
    trainer = Trainer(texts, words, label, fitted, size)
    place = np.arange(len(words.start)) - np.repeat(words.row[:-1], words.per_row)
    spread = np.flatnonzero(place % (-(-words.per_row // FIRST_LOOK))[words.owner] == 0)
    trainer.steps(spread, 1 / np.bincount(words.owner[spread])[words.owner[spread]], 20)
    last = words.row[1:]
    picked: list[np.ndarray] = []
    for _ in range(rounds):
        worst = worst_passages(word_pulls(texts, words, trainer.pull), words)
        at = (worst[:, None] + np.arange(PASSAGE)).ravel()
        at = at[at < np.repeat(last[words.per_row > 0], PASSAGE)]
        picked.append(at)
        recent = np.concatenate(picked[-3:])
        trainer.steps(recent, np.full(len(recent), 1 / PASSAGE / len(picked[-3:])), 10)
    passage, bounds = passage_pulls(word_pulls(texts, words, trainer.pull), words)
    raw = np.maximum.reduceat(passage, bounds) + trainer.offset[0]
    slope, shift = fit_calibration(raw[~fitted], label[~fitted])
    if share:
        shift += float(np.log(share / (1 - share) * (1 - label.mean()) / label.mean()))
    return ToxicityModel(trainer.pull, float(trainer.offset[0]), slope, shift)


def worst_passages(pulls: np.ndarray, words: Words) -> np.ndarray:
    """For each row with words, the first word of its passage of highest pull."""
    passage, bounds = passage_pulls(pulls, words)
    size = np.maximum(words.per_row, 1)
    top = np.flatnonzero(passage == np.repeat(np.maximum.reduceat(passage, bounds), size))
    row = np.repeat(np.arange(len(size)), size)[top]
    first = top[np.unique(row, return_index=True)[1]]
    return (first - bounds + words.row[:-1])[words.per_row > 0]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 4, held_out_fold: int = 2,
    max_rows: int = 4000, max_bytes: int = 8000,
) -> DataFrame:
    """Probability that each document (doc_id, text) is toxic, one row each.

    Documents whose crc32(doc_id as text) mod `folds` is `held_out_fold` are never learned from, so labels of those
    rows can measure the scores. The model learns from at most `max_rows` of the other labelled rows (labels.toxic)
    of at most `max_bytes` bytes each, half of them of either class if there are so many. Null and empty texts are scored like a text of neutral words. Further columns are ignored,
    repeated rows are scored each, and an empty table gives an empty result.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    sample = labelled_sample(docs, labels, "toxic", max_rows, max_bytes, fold != held_out_fold, balanced=True)
    share = labels.filter(fold != held_out_fold).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity_model(sample, share=share))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0), *(model.value.probability(t) for t in slices(batch.column(2)))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = docs.select("doc_id", (fold == held_out_fold).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder that holds `documents` and `labels`."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
