"""Operators on pages and vectors, over small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnlake.llm import html_text, jobs, neighbours, url_filter, warc
from tarnlake.session import run_folder


def test_longest_site_rule_wins(spark):
    rules = [url_filter.site_rule(*r) for r in (("org", "/", True), ("example.org", "/en/1", False), ("com", "/fr/", True))]
    urls = ["http://A.Example.ORG/en/12?x=/fr/", "https://example.org/en/2", "http://b.com/fr/1", "http://b.com/fr", "http://xcom/fr/1",
            "http://b.com?/fr/", "http://ads.net/Banner/3", "no address", None, ""]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules + url_filter.WORD_RULES).collect()}
    assert got == {
        0: ("a.example.org", "/en/12", "example.org/en/1", "block"), 1: ("example.org", "/en/2", "org/", "allow"),
        2: ("b.com", "/fr/1", "com/fr/", "allow"), 3: ("b.com", "/fr", None, "allow"), 4: ("xcom", "/fr/1", None, "allow"),
        5: ("b.com", "", None, "allow"), 6: ("ads.net", "/Banner/3", None, "block"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow")}


def test_sites_taken_and_left(spark):
    """Each site rule's own word, also against a word in the address that would block it."""
    urls = ["http://a.org/x", "http://example.org/es/1", "http://www.example.org/en/17", "http://b.com/fr/login", "http://b.com/de/1"]
    folder = run_folder(spark, "test-pages")
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, folder).collect()}
    assert got == {0: ("org/", "allow"), 1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"),
                   3: ("com/fr/", "allow"), 4: ("com/de/", "block")}


def test_main_text_without_surroundings(spark):
    html = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">We use cookies.</div><article><h1>News &amp; views</h1><p>First   one.<p>Second <b>bold</b><br>line.
        <div class=ad>Buy now!</div><form>Name <input></form><section class="comments"><p>I liked this text a lot, thank you!</p></section>
        </article><aside>More</aside><footer>&copy; us</footer><p"""
    pages = spark.createDataFrame([(0, "u", html), (1, None, None), (2, "u", ""), (3, "u", "<div>")], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert got == {0: "News & views\n\nFirst one.\n\nSecond bold line.", 1: "", 2: "", 3: ""}


def test_boilerplate_inside_the_article_is_left_out():
    # Made-up sentences for the test.
    story, other = "The river rose by a metre in one night. " * 6 + "End.", "I have seen this many times before and like to say so. " * 4 + "Bye."
    for extra in (f'<div class="comments"><p>{other}</p></div>', f"<aside><p>{other}</p></aside>", f"<form><p>{other}</p></form>",
                  f'<div id="comments"><article class="comment"><div class="text"><div class="content"><p>{other}</p></div></div></article></div>'):
        for page in ('<main class="content"><article class="post"><p>{0}</p>{1}</article></main>', '<main><article><p>{0}</p></article>{1}</main>'):
            assert html_text.main_text("<body>" + page.format(story, extra)) == story
    for page in ('<main><div class="has-sidebar"><article><p>{0}</p></article></div></main>', "<form><main><article><p>{0}</p></article></main></form>",
                 '<main><article class="post has-comments"><p>{0}</p></article><article class="post has-comments"><p>{0}</p></article></main>'):
        assert html_text.main_text(page.format(story)) == "\n\n".join([story] * page.count("{0}"))


@pytest.mark.parametrize("page", [
    '<article class="post tag-share"><p>{0}</p></article>', '<article class="post category-social"><p>{0}</p></article>',
    '<article id="article-ad-free"><p>{0}</p></article>', '<main><article class="share"><p>{0}</p></article></main>',
    "<html><head><title>T</title><meta charset=utf-8><p>{0}</p>", "<head><title>T</title><article><p>{0}</p></article>", "<head><title>T</title>{0}",
    '<div class="header"><a href=/>Site</a> The site of everything.</div><div id="masthead">News.</div><article><p>{0}</p></article>',
    '<div id="header"><p>Our site.</p></div><div><p>{0}</p></div>'])
def test_articles_are_found_in_many_forms_of_page(page):
    # A made-up story for the test.
    story = "The river rose by a metre in one night. " * 6 + "End."
    assert html_text.main_text(page.format(story)) == story


def test_short_pages_and_formulas():
    assert html_text.main_text("<p>It rained.</p>") == "It rained."
    assert html_text.main_text("<nav><a href=/>Home</a></nav><p>It rained.</p>") == "It rained."
    assert html_text.main_text("<nav><a href=/>Home</a></nav>") == ""
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert html_text.main_text(f"<article><p>It follows that {formula} holds for all of them.</p></article>") == "It follows that x=2 holds for all of them."


def test_texts_of_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "u", "<p>It rained.</p>", "other", 5)] * 2
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in html_text.extract(pages).collect()] == [(1, "u", "It rained.", 10)] * 2
    assert html_text.extract(pages.limit(0)).count() == 0


def test_cut_is_minimal():
    draw = np.random.default_rng(6)
    for _ in range(40):
        size = 8
        scores = draw.normal(0, 2, size).round(2).tolist()
        edges = [(int(a), int(b), float(w)) for a, b, w in zip(draw.integers(0, size, 12), draw.integers(0, size, 12), draw.random(12), strict=True) if a != b]

        def cost(kept):
            return sum(-s if k else 0 for s, k in zip(scores, kept, strict=True)) + sum(w for a, b, w in edges if kept[a] != kept[b])

        least = min(cost([bool(n >> i & 1) for i in range(size)]) for n in range(1 << size))
        assert cost(html_text.minimum_cut(scores, edges)) == pytest.approx(least)


def test_archives_give_every_page_back(spark):
    long = "<p>ä</p>WARC/1.1\r\n\r\n" * 9000
    rows = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", long), (4, "http://d", None), (5, "http://e", ""), (6, "http://f", "0\r\n\r\n")]
    folder = run_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder, segment_bytes=1000)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.kind, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None), 6: ("response", None)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].length, got[i].digest) == (len(payload), warc.payload_digest(payload))
        assert got[i].payload is None if got[i].kind == "revisit" else bytes(got[i].payload) == payload


@pytest.mark.parametrize("lost", [0, 1, 2])
def test_a_lost_segment_fails_the_read(spark, lost):
    records = list(warc.page_records(7, None, "a" * 2000, 7, 900))
    assert len(records) == 3
    folder = run_folder(spark, "test-archives")
    spark.createDataFrame([(r,) for i, r in enumerate(records) if i != lost], "value string").write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)
    with pytest.raises(Exception, match="page 7: .*segments"):
        warc.read_archives(spark, folder).collect()


def test_pages_that_share_an_id_stay_apart(spark):
    long = ["a" * 5000, "b" * 4000]
    rows = [(1, None, long[0]), (1, None, long[1]), (1, None, long[0]), (1, None, "x"), (1, None, "x")]
    folder = run_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder, segment_bytes=1000)
    got = warc.read_archives(spark, folder).collect()
    assert sorted(bytes(r.payload).decode() for r in got) == sorted(html for *_, html in rows)


def test_deep_and_unclosed_elements():
    html = "<body>" + "<b>" * 50_000 + "</i>" * 50_000 + "<p>The text itself is still found, as any reader would."
    assert html_text.main_text(html) == "The text itself is still found, as any reader would."


def test_vectors_of_other_lengths_are_not_compared(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 2.0]), (2, [3.0]), (20, [1.0]), (21, [2.0, 0.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, 20)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 21, 2.0), (0, 2, 1, 1.0), (20, 1, 2, 3.0)]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(1200, 12)) * draw.uniform(0.5, 2, (1200, 1))
    points[100:160] = points[99]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [math.nan] * 12), (2003, [None] + [1.0] * 11), (2004, [math.inf] * 12)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 20).collect()
    assert len(got) == 60 * 20
    found, hits = {}, 0
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
        assert r.score == pytest.approx(float(points[r.query_id] @ points[r.vec_id]), rel=1e-12)
    for query, ranks in found.items():
        score = points @ points[query]
        best = [i for i in np.lexsort((np.arange(1200), -score)) if i != query][:20]
        hits += len(set(best) & set(ranks.values()))
    assert hits / (60 * 20) > 0.9
    few = neighbours.nearest(vectors.where("vec_id < 3 or vec_id >= 2000"), F.col("vec_id") == 0, 20)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_one_very_long_vector_leaves_the_others_near(spark):
    points = np.random.default_rng(3).normal(size=(2500, 12))
    points[77] *= 1e5
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, 20).collect()
    best = {q: set([i for i in np.argsort(-(points @ points[q])) if i != q][:20]) for q in range(0, 2500, 50)}
    assert sum(r.vec_id in best[r.query_id] for r in got) / (50 * 20) > 0.9


def test_vectors_of_many_lengths(spark):
    """The longest vectors answer most queries, though they lie far from each other."""
    draw = np.random.default_rng(8)
    points = draw.normal(size=(3000, 32)) * np.exp(draw.normal(size=(3000, 1)))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 20).collect()
    best = {q: set([i for i in np.argsort(-(points @ points[q])) if i != q][:20]) for q in range(0, 3000, 20)}
    assert sum(r.vec_id in best[r.query_id] for r in got) / (150 * 20) > 0.95


def test_grouped_vectors_need_few_cells(spark):
    """Vectors around 40 directions: queries visit few cells and still find their neighbours."""
    draw = np.random.default_rng(5)
    middle = draw.normal(size=(40, 16))
    points = middle[draw.integers(0, 40, 4000)] + 0.1 * draw.normal(size=(4000, 16))
    good = spark.createDataFrame([(i, p.tolist(), i % 20 == 0) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>, asks boolean")
    assert neighbours._probes(good, neighbours.centres(points, 8), 20) <= 3
    got = neighbours.nearest(good, F.col("asks"), 20).collect()
    best = {q: set([i for i in np.argsort(-(points @ points[q])) if i != q][:20]) for q in range(0, 4000, 20)}
    assert sum(r.vec_id in best[r.query_id] for r in got) / (200 * 20) > 0.9
