"""Accuracy on held-out rows of the classifiers, archives read back, and the main text of pages."""

import gzip
import os
import random
from math import log
from operator import eq

import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from brute import phrases
from mercata.llm.archives import read_archives, record, salvage, write_archives
from mercata.llm.language import fit_language_model, identify_languages, letters, predict
from mercata.llm.main_text import extract_main_text, node_importance, read_page
from mercata.llm.toxicity import score_toxicity
from mercata.llm.words import slices


def test_languages_of_held_out_documents(spark, sf001, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_languages(docs).join(docs.select("doc_id", "lang", "text"), "doc_id").filter("held_out AND lang IS NOT NULL")
    right = found.filter("lang = lang_pred").count()
    assert right >= 0.98 * found.filter("text IS NOT NULL").count() > 0
    assert identify_languages(no_docs).count() == 0


def test_a_language_with_hardly_any_text_weakens_only_itself(sf001):
    known = pq.read_table(f"{sf001}/documents.parquet", columns=["text", "lang"]).drop_null()
    sample, rest = known.slice(0, 400), known.slice(400)
    for rare in ("ok", "!!x", "kvik brun reven hopper over den late hunden"):
        model = fit_language_model(pa.concat_tables([sample, pa.table({"text": [rare], "lang": ["aa"]}, sample.schema)]))
        found = predict(rest["text"].combine_chunks(), model)[0]
        assert sum(map(eq, found.to_pylist(), rest["lang"].to_pylist())) >= 0.98 * len(rest) > 0
    assert predict(pa.array([rare]), model)[0].to_pylist() == ["aa"]


def test_phrases_are_the_longest_that_known_text_has():
    known = {
        "en": "the quick brown fox jumps over the lazy dog while many people watch from the other side of the river",
        "ru": "быстрая лиса прыгает через ленивую собаку пока люди смотрят с другого берега реки",
        "zh": "敏捷的狐狸跳过懒狗许多人在河的对岸观看",
    }
    model = fit_language_model(pa.table({"text": list(known.values()), "lang": list(known)}))
    rng = random.Random(3)
    texts = [known["en"] * 12, known["ru"] * 9, "".join(rng.choice("".join(known.values())) for _ in range(4000)), "fox", "", "ё" * 700, known["en"][:512]]
    plain = [next(slices(pa.array([text]))) for text in texts]
    found = model.phrases(next(slices(pa.array(texts)))) / model.cost
    for k, name in enumerate(model.names):
        own = letters(next(slices(pa.array([known[name]]))))[0].tobytes()
        assert found[:, k] == approx([phrases(letters(text)[0].tobytes(), own) for text in plain])


def test_texts_without_letters_have_no_language(stored):
    rows = [(k, f"plain words number {k} in a row", "en") for k in range(30)] + [(100, None, "en"), (101, "", None), (102, "12 + 3", None), (103, "мир", None)]
    found = {r.doc_id: r.lang_pred for r in identify_languages(stored(rows, "doc_id long, text string, lang string")).collect()}
    assert [found[k] for k in (100, 101, 102, 103, 5)] == ["und", "und", "und", "en", "en"]


def test_toxicity_of_held_out_documents(spark, sf01, no_docs):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    known = docs.select("doc_id", "lang").join(labels, "doc_id").filter("toxic IS NOT NULL AND lang IS NOT NULL")
    found = score_toxicity(docs, labels).filter("held_out").join(known, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.96 * len(found) > 0
    toxic = [r for r in found if r.toxic == 1]
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in found if r.toxic == 0) <= 0.02 * len(found)
    for lang in ("en", "de", "fr"):
        own = [r.predicted for r in toxic if r.lang == lang]
        assert sum(own) >= 0.75 * len(own) > 0
    assert score_toxicity(no_docs, labels).count() == 0


PAGES = [(1, "http://a.example/1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://a.example/ü x", "é"), (4, "u", None), (5, "u", ""), (None, "u", "z" * 100_000)]


def test_archives_give_pages_back(spark, stored, scratch):
    write_archives(stored(PAGES, "page_id long, url string, html string"), f"{scratch}/archive")
    rows = {r.page_id: r for r in read_archives(spark, f"{scratch}/archive").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        1: ("revisit", 2, 11), 2: ("response", None, 11), 3: ("response", None, 2), 4: ("revisit", 5, 0), 5: ("response", None, 0), None: ("response", None, 100_000),
    }
    assert bytes(rows[3].payload).decode() == "é" and rows[1].payload_digest == rows[2].payload_digest


def test_damaged_archives_lose_only_the_damaged_records():
    # Deliberately corrupted for the test.
    parts = [gzip.compress(record(k, f"http://a.example/{k}", os.urandom(500), None, "2020-01-01T00:00:00Z")) for k in range(6)]
    parts[2] = parts[2][:300]
    parts[4] = parts[4][:200] + b"\0\1\2" + parts[4][203:]
    parts.insert(1, b"noise")
    rows = list(salvage(b"".join(parts)))
    assert [r["page_id"] for r in rows if "problem" not in r] == [0, 1, 3, 5]
    ends = [sum(map(len, parts[:k])) for k in range(len(parts) + 1)]
    assert [(r["start"], r["end"]) for r in rows if "problem" in r] == [(ends[k], ends[k + 1]) for k in (1, 3, 5)]


def test_a_damaged_member_loses_only_the_records_that_the_damage_reaches():
    # Deliberately corrupted for the test.
    records = [record(k, f"http://a.example/{k}", os.urandom(50_000), None, "2020-01-01T00:00:00Z") for k in range(6)]
    wrong = [*records[:2], records[2][:700] + b"?" + records[2][701:], *records[3:]]
    rows = list(salvage(gzip.compress(b"".join(wrong)) + gzip.compress(records[0])))
    assert [r["page_id"] for r in rows if "problem" not in r] == [0, 1, 3, 4, 5, 0]
    (gap,) = [r for r in rows if "problem" in r]
    edges = [sum(map(len, records[:k])) for k in (2, 3)]
    assert f"bytes {edges[0]} to {edges[1]} of the content" in gap["problem"]

    whole = gzip.compress(b"".join(records))
    cut = list(salvage(whole[: len(whole) * 3 // 4]))
    assert [r.get("page_id") for r in cut] == [0, 1, 2, 3, None] and cut[-1]["problem"] == "the member is cut short"
    broken = whole[: len(whole) // 2] + os.urandom(40) + whole[len(whole) // 2 + 40 :] + gzip.compress(records[0])
    assert [r["page_id"] for r in salvage(broken) if "problem" not in r][:2] == [0, 1]
    assert [r["page_id"] for r in salvage(broken) if "problem" not in r][-1] == 0


def test_main_text_leaves_out_what_repeats_on_a_site(stored):
    def page(k):
        return (
            f"<html><head><title>t</title><script>x = '</p>'</script></head><body><nav><a>Home</a></nav><div class=x1>Written by our team</div>"
            f"<article><h1>Story {k}</h1><p>Caf&eacute; &amp;  number\n{k} <b>bold</b></p></article><div class='comments'><p>Nice {k}</p></div></body></html>"
        )

    rows = [(k, f"http://site.example/{k}", page(k)) for k in range(30)] + [(98, None, None), (99, "http://b.example", "<p>a <p>b")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(stored(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == ("Story 7\n\nCafé & number 7 bold", 29)
    assert found[98] == ("", 0) and found[99] == ("a\n\nb", 4) and len(found) == 32


def test_elements_that_are_not_closed_hide_no_text():
    for start in (
        "<head><title>t</title><body>", "<head><title>t</title></head>", "<script>for(i=0;i<n;i++)f()</script>", "<svg viewBox='0 0 1 1'/>",
        "<select><option>x</select>", "<button>", "<title>", "<svg><style>a<b{}</style></svg>",
    ):
        assert [text for _, text in read_page(f"<html>{start}<p>Story</p><script>x</script>")][-1] == "Story"
    assert list(read_page("<script>x = '<p>code</p>'")) == []


def words(rng, n):
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n)).capitalize() + "."


def main_texts(stored, pages):
    rows = [(k, f"http://site.example/{k}", html) for k, html in enumerate(pages)]
    return [r.text for r in sorted(extract_main_text(stored(rows, "page_id long, url string, html string")).collect())]


def test_copied_articles_keep_their_text(stored):
    rng = random.Random(1)
    stories = [f"{words(rng, 30)}\n\n{words(rng, 40)}" for _ in range(4)]
    page = "<body><div class=x>Written by our team</div><div class=story><p>{}</p></div><p>{}</p></body>"
    pages = [page.format("</p><p>".join(story.split("\n\n")), f"{k} readers") for story in stories for k in range(25)]
    assert main_texts(stored, pages) == [f"{story}\n\n{k} readers" for story in stories for k in range(25)]
    assert main_texts(stored, pages[:25]) == [f"Written by our team\n\n{stories[0]}\n\n{k} readers" for k in range(25)]


def test_headings_and_words_that_recur_in_articles_stay(stored):
    rng = random.Random(2)
    parts = [[words(rng, 30) for _ in range(2)] for _ in range(40)]
    page = "<main><div class=top><h2>Ingredients</h2></div><ul><li>Salt<li>{}</ul><div><h2>Method</h2><p>{}</div></main><div><h3>Latest</h3><p>Visit us</p></div>"
    assert main_texts(stored, [page.format(*x) for x in parts]) == [f"Ingredients\n\nSalt\n\n{a}\n\nMethod\n\n{b}" for a, b in parts]


def test_names_of_layouts_hide_nothing(stored):
    rng = random.Random(3)
    story = words(rng, 20)
    for start, end in (
        ("<body class='right-sidebar'>", ""), ("<body class='comments-open no-sidebar'><article class='category-social'>", "</article>"),
        ("<form id=aspnet><div class='has-sidebar'><h1>T</h1>", "</div></form>"), ("<header><h1>Site</h1></header><div class='sidebar-left'><article>", "</article></div>"),
    ):
        assert main_texts(stored, [f"{start}<p>{story}</p><div class=sidebar><p>Ad</p></div>{end}<div class=comments><p>Hi"])[0].replace("T\n\n", "") == story


def test_importance_matches_a_plain_computation(stored):
    pages = [("a", k, [(1, True, k % 3), (1, False, 100 + k), (1, False, 7), (2, True, 1), (2, False, 7)]) for k in range(12)] + [("b", 0, [(1, True, 5), (1, False, 9)])]
    found = {(r.host, r.node): r.importance for r in node_importance(stored(pages, "host string, main long, entries array<struct<node: long, style: boolean, value: long>>")).collect()}
    content = 1 - (12 * log(1) + log(12)) / 13 / log(16)
    assert found["a", 1] == approx((1 - 0.9**3) * -sum(4 / 12 * log(4 / 12, 12) for _ in range(3)) + 0.9**3 * content)
    assert found["a", 2] == approx(0.9 * (1 - log(12) / log(16)))
    assert found["b", 1] == approx(1)


def test_very_deep_pages_are_read():
    assert [text for _, text in read_page("<div>" * 50_000 + "deep" + "</div>" * 50_000)] == ["deep"]
