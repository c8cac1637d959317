"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from mercata.llm.collocations import find_candidates, find_collocations, listed


def plain_collocations(docs, support, top):
    langs = {}
    for text, lang in docs:
        counts, total = langs.setdefault(lang or "und", (Counter(), Counter()))
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[""] += len(words)
            counts.update(tuple(words[k : k + w]) for w in (1, 2, 3) for k in range(len(words) - w + 1))
    rows = set()
    for lang, (counts, total) in langs.items():
        found = []
        chosen = [p for p in counts if len(p) > 1 and counts[p] >= support]
        for phrase in chosen:
            a = counts[phrase]
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 100 * counts[q] >= 50 * a for q in chosen):
                continue
            cuts = [(1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top]):
            rows.add((lang, rank + 1, phrase.decode(), -a, l, r, total[""], -score))
    return rows


def texts(n):
    rng = random.Random(6)
    words = ["The", "the", "Of", "straße", "é", "\x00x", "東京", "a'b", "--"] + [f"w{k}" for k in range(12)]
    rows = []
    for k in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ". "]) for _ in range(rng.randrange(60)))
        rows.append((text + " new york city" * rng.randrange(3), rng.choice(["en", "de", None])))
    return rows + [(None, "en"), ("", "fr"), (" \n", None), (text * 50, "en")]


@pytest.mark.parametrize("support, size, bits", [(10, 1 << 24, 28), (10, 300, 20), (40, 4000, 9)])
def test_collocations_match_plain_counts(stored, support, size, bits):
    rows = texts(200)
    found = find_collocations(stored(rows, "text string, lang string"), support=support, top=60, filter_bits=bits, shard_bytes=size)
    expected = plain_collocations(rows, support, 60)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20


def test_odd_tables(stored):
    assert find_collocations(stored([], "text string, lang string")).count() == 0
    assert find_collocations(stored([(None, None)], "text string, lang string")).count() == 0
    given = stored([("blue moon", "en", 1, "x")] * 12, "text string, lang string, n int, phrase string")
    assert [tuple(r) for r in find_collocations(given).collect()] == [("en", 1, "blue moon", 12, 12, 12, 24, 1_000_000)]


def test_few_other_phrases_pass_for_candidates(stored):
    words = [f"w{k}" for k in range(1000)]
    table = find_candidates(stored([(" ".join(words * 10), "en")], "text string, lang string"), 1, 10, 14, 1 << 24)
    assert 900 < np.unpackbits(table).sum() <= 2000
    others = np.random.default_rng(1).integers(0, 1 << 63, 100_000, np.uint64) * np.uint64(2)
    assert len(listed(others, table)) < 0.03 * len(others)


def test_only_the_best_of_each_group_meet(stored):
    rows = texts(200)
    found = find_collocations(stored(rows, "text string, lang string"), top=2)
    assert found._jdf.queryExecution().executedPlan().toString().count("Window [row_number()") == 2
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 10, 2)
