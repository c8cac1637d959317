"""Operators that read each text by itself: pieces, questions, licences and quality statistics."""

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from brute import runs, segmentations, words
from mercata.llm.contamination import find_contamination, remove_contaminated
from mercata.llm.license_texts import LICENSES
from mercata.llm.licenses import find_licenses, index_licenses, scan_licenses
from mercata.llm.pieces import decode_documents, encode_documents, load_pieces, read_model, sample_pieces
from mercata.llm.quality import keep_good_documents, rate_quality
from mercata.llm.words import slices
from samples import documents, sentence


def test_pieces_give_every_text_back_and_depend_on_the_key_alone(docs):
    encoded = encode_documents(docs)
    first = {r.doc_id: r.pieces for r in encoded.collect()}
    assert first == {r.doc_id: r.pieces for r in encode_documents(docs.repartition(7)).collect()}
    assert encoded.filter("NOT restored").count() == 0
    assert {r.doc_id: r.text for r in decode_documents(encoded).collect()} == {d: t for d, t, _ in documents()}


def test_other_keys_draw_other_pieces(stored):
    text = "internationalisation of reproducible segmentations"
    rows = encode_documents(stored([(k, text) for k in range(50)], "doc_id long, text string")).collect()
    assert len({tuple(r.pieces) for r in rows}) > 5


def draw(pieces, text, n):
    """Segmentations of n copies of a text under different keys, as tuples of piece ids."""
    texts = next(slices(pa.array([text] * n), 1 << 30))
    ids, bounds = sample_pieces(pieces, texts, np.arange(n))
    return [tuple(ids[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]


def test_segmentations_come_up_as_often_as_their_weights_say():
    pieces = load_pieces(read_model(None), 0.4)
    for text in ("those", "né €"):
        chances = segmentations(pieces, f" {text}".encode())
        found = Counter(draw(pieces, text, 40_000))
        assert set(found) <= set(chances) and len(found) > 3
        for ids, chance in chances.items():
            assert abs(found[ids] / 40_000 - chance) < 5 * (chance / 40_000) ** 0.5 + 1e-4


def test_pieces_cross_every_border_of_a_long_word():
    pieces = load_pieces(read_model(None), 1.0)
    size = np.diff(pieces.bounds)
    whole = set(range(2, 1400))
    for ids in draw(pieces, "ing" * 500, 60):
        whole -= set(np.cumsum(size[list(ids)]).tolist())
    assert len([place for place in whole if place % 64 == 0]) >= 5
    chinese = "今天天气很好我们去公园散步"
    apart, together = draw(pieces, chinese, 5), draw(pieces, chinese * 90, 5)
    assert all(a[:9] == b[:9] for a, b in zip(apart, together))


def test_pieces_of_odd_tables(stored, no_docs):
    assert encode_documents(no_docs).count() == 0
    rows = [(1, "same text", 5, "a"), (1, "same text", 5, "a"), (None, "no id", None, "b"), (2, None, 6, None), (3, "", 7, "c"), (4, "x" * 100_000, 8, "d")]
    found = encode_documents(stored(rows, "doc_id long, text string, n_pieces int, restored string")).collect()
    assert len(found) == 6 and all(r.restored for r in found)
    assert [r.pieces for r in found if r.doc_id in (2, 3)] in ([None, []], [[], None])
    assert len({tuple(r.pieces) for r in found if r.doc_id == 1}) == 1


# Questions made up for the test.
QUESTION = "A train leaves the station at 40 miles per hour and Anna waits 40 minutes before she follows it by car."


def test_questions_are_found_with_other_numbers_and_names(stored):
    rng = random.Random(2)
    changed = QUESTION.replace("40", "75").replace("Anna", "Boris")
    mixed = QUESTION.replace("40 miles", "75 miles")
    texts = [QUESTION, f"{sentence(rng, 50)}\n{changed} {sentence(rng, 50)}", mixed, sentence(rng, 80), None, ""]
    docs = stored(list(enumerate(texts)), "doc_id long, text string")
    benchmark = stored([(7, QUESTION), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r["items"] for r in find_contamination(docs, benchmark).collect()}
    assert found == {0: [7], 1: [7], 2: [], 3: [], 4: [], 5: []}
    assert sorted(r.doc_id for r in remove_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert find_contamination(docs, benchmark.filter("item_id > 8")).filter("contaminated").count() == 0
    assert find_contamination(docs, benchmark, bits=6).filter("contaminated").count() == 2


def test_short_edited_and_partial_questions_are_found(stored):
    rng = random.Random(7)
    long = sentence(rng, 500)
    items = [(1, QUESTION), (2, "What is 12 + 30 * 4?"), (3, long), (4, "Why?"), (5, "Name 3 primes")]
    own = long.split()
    texts = [
        QUESTION.replace("and Anna", "and then Anna"), f"{sentence(rng, 30)} what is 12 + 30 * 4 {sentence(rng, 30)}", "What is 12 + 30 * 5?",
        f"{sentence(rng, 90)} {' '.join(own[100:300])} {sentence(rng, 90)}", "why", f"Why? {sentence(rng, 9)}", " ".join(own[7:21]), " ".join(own[7:22]),
        f"{QUESTION} {sentence(rng, 200)} {QUESTION.replace('40', '60')}", f"{QUESTION.replace('40', '60')} {sentence(rng, 200)} {QUESTION.replace('40', '70')}",
    ]
    docs = stored(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r["items"] for r in find_contamination(docs, stored(items, "item_id long, text string")).collect()}
    assert found == {0: [1], 1: [2], 2: [], 3: [3], 4: [4], 5: [], 6: [], 7: [3], 8: [1], 9: [1]}


def test_contamination_of_odd_tables(stored, no_docs):
    items = stored([(7, QUESTION, 1)], "item_id long, text string, doc_id int")
    assert find_contamination(no_docs, items).count() == 0 and remove_contaminated(no_docs, items).count() == 0
    rows = [(1, QUESTION, 5, "a"), (1, QUESTION, 5, "a"), (None, QUESTION, 6, "b"), (2, None, None, None), (3, "fine", 7, "c")]
    docs = stored(rows, "doc_id long, text string, size int, items string")
    assert sorted((str(r.doc_id), r["items"]) for r in find_contamination(docs, items).collect()) == [("1", [7]), ("1", [7]), ("2", []), ("3", []), ("None", [7])]
    assert sorted(tuple(r) for r in remove_contaminated(docs, items).collect()) == [(2, None, None, None), (3, "fine", 7, "c")]


def test_licences_are_reported_with_their_spans(stored):
    rng = random.Random(3)
    before = sentence(rng, 30) + " é\n"
    changed = LICENSES["MIT"].replace("free of charge", "gratis").upper()
    docs = stored([(1, before + LICENSES["MPL 2.0"]), (2, changed), (3, sentence(rng, 300)), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert [(x.license, x.coverage, x.start) for x in found[1]] == [("MPL 2.0", 1.0, len(before))]
    assert [x.license for x in found[2]] == ["MIT"] and 0.9 < found[2][0].coverage < 1
    assert found[3] == found[4] == found[5] == []


def test_related_licences_get_their_own_name_only(stored):
    texts = {
        "GPL 2 notice": "This work is licensed under the GNU General Public License, version 2.", "GPL 3 notice": "This work is licensed under the GNU General Public License, version 3.",
        "LGPL 3": LICENSES["LGPL 3"], "AGPL 3": LICENSES["AGPL 3"], "GPL 2": LICENSES["GPL 2"].replace(": you", "; you"), "BSD 2-Clause": LICENSES["BSD 2-Clause"],
        "BSD 3-Clause": LICENSES["BSD 3-Clause"], "CC BY-ND 4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "CC BY 4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC BY-NC 4.0 notice": "Licensed under CC BY-NC 4.0.",
    } | {name: text for name, text in LICENSES.items()}
    docs = stored([(k, f"é {text} more words") for k, text in enumerate(texts.values())], "doc_id long, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in scan_licenses(docs).collect()}
    assert found == {k: [name] for k, name in enumerate(texts)}


def test_long_texts_of_near_misses_are_read_quickly():
    own = LICENSES["MIT"].split()
    text = " ".join(" ".join(w if k % 3 or k < 9 else f"x{k}" for k, w in enumerate(own)) for _ in range(64_000 // len(own)))
    (texts,) = slices(pa.array([text]))
    start = time.process_time()
    assert list(find_licenses(texts, index_licenses(LICENSES), 0.8)) == []
    assert time.process_time() - start < 2


def test_quality_statistics_match_plain_counts(docs, stored):
    labels = stored([], "doc_id long, quality int")
    for row in rate_quality(docs, labels).collect():
        text = {d: t for d, t, _ in documents()}[row.doc_id] or ""
        own = words(text)
        often = Counter(runs(own, 3))
        again = {k + i for k, run in enumerate(runs(own, 3)) if often[run] > 1 for i in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(own) < 50 or 100 * len(again) > 50 * len(own)
        assert tuple(row)[1:8] == (
            len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), failed, not failed,
        )


def test_quality_is_learned_from_labels(stored):
    rng = random.Random(4)
    good, bad = ([" ".join(f"{c}{rng.randrange(300)}" for _ in range(80)) for _ in range(200)] for c in ("good", "junk"))
    docs = stored(list(enumerate(good + bad)), "doc_id long, text string")
    labels = stored([(k, int(k < 200)) for k in range(0, 400, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in keep_good_documents(docs, labels).collect()}
    assert len(kept ^ set(range(200))) <= 4
