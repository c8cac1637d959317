"""Repeated passages and near duplicates against plain comparisons of all documents."""

import pytest

from brute import components, kept_words, shingles, words
from mercata.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from mercata.llm.repeated_passages import cut_repeated_passages, remove_repeated_passages
from samples import SCHEMA, documents


@pytest.mark.parametrize("width", [7, 13])
def test_passages_stay_only_where_they_come_first(docs, width):
    rows = documents()
    kept = kept_words([r[:2] for r in rows], width)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, width).collect()}
    assert found == {d: (len(words(t)), len(words(t)) - len(kept[d]), " ".join(kept[d])) for d, t, _ in rows}
    assert sum(r[1] for r in found.values()) > 0


def test_cutting_leaves_the_rest_as_it_was(docs):
    kept = kept_words([r[:2] for r in documents()], 13)
    cut = cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    for row, text in ((r, {d: t for d, t, _ in documents()}[r.doc_id]) for r in cut.collect()):
        assert words(row.text) == kept[row.doc_id]
        if len(kept[row.doc_id]) == len(words(text)):
            assert row.text == (text or "")


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (2, 50)])
def test_groups_follow_every_link(docs, width, percent):
    rows = [r[:2] for r in documents()]
    linked = components(rows, width, percent)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, width, percent).collect()}
    assert found == {d: (len(shingles(t, width)), linked[d]) for d, t in rows}
    assert len(set(linked.values())) < len(linked)


def test_one_document_of_each_group_stays(docs):
    linked = components([r[:2] for r in documents()], 5, 80)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(linked.values()))


def test_repeated_rows_null_ids_and_clashing_columns(stored):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text, "a", 5), (1, text, "a", 5), (2, text, "b", 6), (None, text, "c", 7)]
    given = stored(rows, "doc_id long, text string, taken string, n_words int")
    assert sorted(r.component_id for r in near_duplicate_groups(given).collect()) == [1, 1, 1]
    assert sorted((str(r.doc_id), r.taken) for r in keep_one_of_each_group(given).collect()) == [("1", "a"), ("None", "c")]
    assert sorted((str(r.doc_id), r.taken, r.n_words, r.text == text) for r in cut_repeated_passages(given).collect()) == [
        ("1", "a", 5, True), ("1", "a", 5, True), ("2", "b", 6, False), ("None", "c", 7, True),
    ]


def test_empty_tables(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    assert near_duplicate_groups(no_docs).count() == 0
    assert keep_one_of_each_group(no_docs).schema == no_docs.schema
