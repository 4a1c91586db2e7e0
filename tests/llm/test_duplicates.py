"""Near duplicates, repeated passages, benchmark passages and boilerplate lines against plain Python."""

import random

import numpy as np
import pytest

from civitally.llm.decontaminate import FmIndex, mark_contaminated, phrases_of
from civitally.llm.line_dedup import remove_boilerplate_lines
from civitally.llm.near_dedup import near_duplicates, without_near_duplicates
from civitally.llm.substring_dedup import remove_repeated_passages

from . import texts as made


@pytest.fixture(scope="module")
def texts():
    return made.made_up_texts()


def test_near_duplicates_equal_all_pairs(spark, texts):
    found = near_duplicates(made.documents(spark, texts)).orderBy("doc_id").collect()
    expected = made.components(texts)
    assert [(r.n_shingles, r.component_id) for r in found] == expected
    assert [r.kept for r in found] == [i == c for i, (_, c) in enumerate(expected)]


def test_one_row_of_each_group_stays(spark, texts):
    docs = made.documents(spark, texts)
    again = docs.where("doc_id in (3, 9)").unionByName(docs.selectExpr("null as doc_id", "text", "source", "id", "row", "hash").where("text = 'one'"))
    kept = without_near_duplicates(docs.unionByName(again))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for _, c in made.components(texts)})
    assert ids.count(None) == 1  # a row without an id stays


def test_repeated_passages_equal_window_counts(spark, texts):
    found = remove_repeated_passages(made.documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in found] == made.without_repeats(texts)


def test_contamination_equals_phrase_lookup(spark, texts):
    items = [(1, " ".join(made.words(texts[14])[:30])), (2, "one two"), (3, None), (4, " , "), (5, "Q p q"), (6, texts[-1]), (None, "one")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = mark_contaminated(made.documents(spark, texts), tests).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in found] == made.contamination(texts, items[:-1])
    assert all(s.first < s.end for r in found for s in r.spans)
    in_blocks = mark_contaminated(made.documents(spark, texts), tests, block_bytes=100).orderBy("doc_id").collect()
    assert in_blocks == found


def test_fm_index_finds_every_occurrence():
    r = random.Random(3)
    text = np.array([r.choice([0, 1, 1, 2, 3]) for _ in range(400)] + [0])
    index = FmIndex(text, 3, sample_rate=4)
    rows = np.array([[1, 1, 0], [2, 1, 3], [3, 0, 0], [1, 2, 1]])
    low, high = index.search(rows, (rows > 0).sum(1))
    for row, a, b in zip(rows, low, high):
        want = row[row > 0].tolist()
        places = [i for i in range(len(text)) if text[i : i + len(want)].tolist() == want]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places
    assert len(phrases_of([], []).rows) == 0


def test_boilerplate_is_judged_per_site(spark):
    pages = [(i, f"https://A.example/{i}", f"<p>menu</p><script>x</script><p>own &amp; {i}</p><p>menu</p>") for i in range(5)]
    pages += [(10, "http://b.example", "<div>menu</div>text"), (11, None, "<p>menu"), (12, "no address", ""), (13, "http://a.example:80/x", None)]
    found = {r.page_id: r for r in remove_boilerplate_lines(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == len(pages)
    assert (found[0].n_lines, found[0].n_dropped, found[0].text) == (3, 2, "own &amp; 0")
    assert found[10].text == "menu\ntext" and found[11].text == "menu" and found[12].text == found[13].text == ""
    assert found[13].site == "a.example" and found[12].site is None


def test_boilerplate_equals_counting(spark):
    r = random.Random(8)
    pages = [(i % 190, f"http://{r.choice('aaaab')}.example/{i}", "\n".join(r.choice("mmnopqrstuvwxyz") * r.randint(1, 2) for _ in range(r.randint(0, 5)))) for i in range(200)]
    sites = [url[7] for _, url, _ in pages]
    lines = [[line for line in text.split("\n") if line] for _, _, text in pages]

    def stays(site, line):
        carriers = sum(s == site and line in own for s, own in zip(sites, lines))
        return carriers < 3 or carriers <= 0.1 * sites.count(site)

    expected = sorted((i, len(own), "\n".join(x for x in own if stays(s, x))) for (i, _, _), s, own in zip(pages, sites, lines))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for size in (7, 1000):
        found = remove_boilerplate_lines(table, pages_per_part=size).collect()
        assert sorted((x.page_id, x.n_lines, x.text) for x in found) == expected


def test_empty_tables(spark):
    none = made.documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert mark_contaminated(none, items).count() == 0
    assert remove_boilerplate_lines(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert [r.contaminated for r in mark_contaminated(made.documents(spark, ["x"]), items).collect()] == [False]
