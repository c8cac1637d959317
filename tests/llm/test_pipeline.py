"""The stages of the corpus pipeline, one after the other."""

import tracemalloc

import numpy as np
import pyarrow as pa

import corpus_pipeline
from mercata.llm.near_duplicates import store_sets


def test_stages_keep_columns_and_drop_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    encoded = corpus_pipeline.run(spark, sf0001)
    assert 0 < encoded.count() < docs.count()
    assert encoded.filter("NOT restored").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns


def test_report_adds_up_from_stage_to_stage(spark, sf0001):
    found = {(r["stage"], r.lang): r for r in corpus_pipeline.report(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = docs
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        left = stage(spark, left, sf0001)
        kept = {r[0]: r["count"] for r in left.selectExpr("coalesce(lang, 'und')").groupBy("coalesce(lang, und)").count().collect()}
        mine = {lang: r for (k, lang), r in found.items() if k == step}
        assert {lang: r.documents_kept for lang, r in mine.items() if r.documents_kept} == kept
        for lang, r in mine.items():
            before = found.get((step - 1, lang))
            if before:
                for c in ("documents", "words", "bytes"):
                    assert r[f"{c}_kept"] + r[f"{c}_dropped"] == before[f"{c}_kept"] and r[f"{c}_dropped"] >= 0
            assert r.name == name
    first = [r for (k, _), r in found.items() if k == 1]
    assert sum(r.bytes_kept + r.bytes_dropped for r in first) == docs.selectExpr("sum(octet_length(text))").first()[0]
    assert sum(r.documents_dropped for r in found.values()) > 0


def test_sizes_count_words_and_bytes_as_written(spark):
    rows = [("en", "two words"), ("en", None), (None, " é x\ty\n"), ("en", ""), ("de", "中" * 100_000 + " z")]
    found = {r.lang: (r["step"], r.documents, r.words, r.bytes) for r in corpus_pipeline.text_sizes(spark.createDataFrame(rows, "lang string, text string"), 3).collect()}
    assert found == {"en": (3, 3, 2, 9), "und": (3, 1, 2, 9), "de": (3, 1, 2, 300_002)}


def test_long_passes_need_little_memory_beside_the_texts():
    words = np.random.default_rng(1).integers(0, 10**6, (400, 1500)).astype(str)
    texts = pa.array([" ".join(row) for row in words])
    tracemalloc.start()
    list(store_sets(5)(iter([pa.RecordBatch.from_arrays([pa.array(range(400)), texts], ["doc_id", "text"])])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * texts.nbytes
