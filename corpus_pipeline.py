"""Turns raw documents into training data: good, distinct, uncontaminated texts, cut into pieces.

Each stage takes the documents that the one before it kept, as (spark, docs, folder), and the folder of the corpus
gives the labels and benchmarks that go with them. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercata.llm.contamination import remove_contaminated
from mercata.llm.near_duplicates import keep_one_of_each_group
from mercata.llm.pieces import encode_documents
from mercata.llm.quality import keep_good_documents
from mercata.llm.repeated_passages import cut_repeated_passages
from mercata.llm.storage import written
from mercata.llm.words import CACHED_BYTES, find_words, slices


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has out of the texts. A document that has nothing else keeps an empty text."""
    cut = cut_repeated_passages(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold questions of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the texts into pieces."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("benchmark decontamination", uncontaminated_documents),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder, storing the result of each in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs


def measure_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and bytes of each text (lang, text); a null text has none."""
    for batch in batches:
        for texts in slices(batch["text"], CACHED_BYTES):
            sizes = find_words(texts).per_row, np.diff(texts.bounds)
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(texts.first, len(texts)), *map(pa.array, sizes)], ["lang", "words", "bytes"])


def text_sizes(docs: DataFrame, step: int) -> DataFrame:
    """Documents, words and bytes of text per language, as the state after a step."""
    sizes = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(measure_texts, "lang string, words long, bytes long")
    return sizes.groupBy(F.lit(step).alias("step"), "lang").agg(F.count("*").alias("documents"), F.sum("words").alias("words"), F.sum("bytes").alias("bytes"))


def report(spark: SparkSession, folder: str) -> DataFrame:
    """What each stage keeps and drops of each language: documents, words and bytes of text.

    Covers the stages that choose among texts. The last one encodes all that is left. Documents without a language count as `und`, and a language is listed
    as long as a stage is given any of it.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [text_sizes(docs, 0)]
    for step, (_, stage) in enumerate(STAGES[:-1], 1):
        docs = written(stage(spark, docs, folder))
        sizes.append(text_sizes(docs, step))
    # What one stage keeps is what the next is given.
    uses = F.explode(F.array(F.struct(F.col("step").alias("stage"), F.lit(True).alias("kept")), F.struct((F.col("step") + 1).alias("stage"), F.lit(False).alias("kept"))))
    found = reduce(DataFrame.union, sizes).select("lang", "documents", "words", "bytes", uses.alias("use")).select("*", "use.*")
    columns = []
    for c in ("documents", "words", "bytes"):
        kept, given = (F.coalesce(F.sum(F.when(F.col("kept") == side, F.col(c))), F.lit(0)) for side in (True, False))
        columns += [kept.alias(f"{c}_kept"), (given - kept).alias(f"{c}_dropped")]
    names = F.array(*[F.lit(name) for name, _ in STAGES])
    found = found.filter(F.col("stage").between(1, len(STAGES) - 1)).groupBy("stage", "lang").agg(*columns)
    return found.select("stage", F.element_at(names, F.col("stage")).alias("name"), *found.columns[1:])
