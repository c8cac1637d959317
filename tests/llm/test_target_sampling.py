"""Documents drawn by their likeness to a target, against plain counts over all of them."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import mercata.llm.target_sampling as sampling
from mercata.llm.target_sampling import feature_codes, sample_like
from samples import documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[k : k + w]).encode()) for w in (1, 2, 3) for k in range(len(words) - w + 1)]


def plain_sample(docs, target, percent, least):
    corpus, wanted = (Counter(c % 10_000 for t in texts for c in features(t)[1]) for texts in ([t for _, t in docs], target))
    total, sought = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = {}
    for doc, text in docs:
        size, codes = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[c % 10_000] + 1) * total / ((corpus[c % 10_000] + 1) * sought))) for c in codes)
        h = int(sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [len(codes), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, size >= least]
    drawn = sorted((d for d in rows if rows[d][4]), key=lambda d: (-rows[d][2], d))
    for k, doc in enumerate(drawn[: len(drawn) * percent // 100]):
        rows[doc][3] = k + 1
    return {doc: tuple(row[:4]) for doc, row in rows.items()}


def test_scores_and_ranks_match_plain_counts(docs, stored):
    target = [documents()[3][1], "W1 w2; w3's żółć_x", None, ""]
    found = sample_like(docs, stored([(k, t) for k, t in enumerate(target)], "item_id long, text string"), percent=30)
    expected = plain_sample([d[:2] for d in documents()], target, 30, 20)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    assert sum(row[3] is not None for row in expected.values()) > 10


def test_steps_of_a_long_text_lose_no_run(monkeypatch):
    import random

    text = sentence(random.Random(5), 400) + " é, ü 1"
    for step in (1, 7, 100, 10**9):
        monkeypatch.setattr(sampling, "STEP", step)
        assert sorted(c for codes in feature_codes(text.encode()) for c in codes) == sorted(features(text)[1])


def test_odd_tables(stored, no_docs):
    text = "one two three four five"
    rows = [(1, text, 5, "x"), (1, text, 6, "y"), (None, text, None, None), (2, None, 1, "z")]
    given = stored(rows, "doc_id long, text string, score long, rank string")
    target = given.select("text")
    found = sample_like(given, target, percent=100, min_words=5).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4
    assert next(r for r in found if r.doc_id == 2)[1:3] == (0, 0)
    assert sample_like(no_docs, target).count() == 0
    assert sample_like(given, no_docs, min_words=5, percent=50).filter("rank IS NOT NULL").count() == 1
