"""Main text of pages: the given ones, whose articles are plain to see, and made-up ones with extras."""

from __future__ import annotations

import html
import re

import pytest

from blotter.llm import html_text


@pytest.fixture(scope="module")
def judge(spark, sf001):
    return html_text.train(spark.read.parquet(f"{sf001}/pages.parquet"))


def plain(source):
    """The blocks of the one article of a page in which only articles hold paragraphs."""
    article = re.search(r"<article>(.*)</article>", source, re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", article)
    return "\n".join(t for b in blocks if (t := " ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split())))


def test_articles(spark, sf001, judge):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in html_text.extract_text(pages, judge).collect()}
    assert got == {r.page_id: (r.url, plain(r.html), len(plain(r.html))) for r in pages.collect()}


TEXT = "<h1>On rivers &amp; stones</h1><p>Water carries stones\n a long way, and wears them <i>round</i>.<p>What is left is sand, which the wind takes on.</p>"
WANTED = "On rivers & stones\nWater carries stones a long way, and wears them round.\nWhat is left is sand, which the wind takes on."


@pytest.mark.parametrize("page", [
    TEXT,
    f"<html><head><title>Stones</title></head><body>{TEXT}</body></html>",
    f"<body><nav><a href=/>Home</a></nav><article><div class='entry-header'>{TEXT[: TEXT.index('<p>')]}</div>{TEXT[TEXT.index('<p>') :]}</article></body>",
    f"<body><div class=menu><a href=/>Home</a> <a href=/a>About us</a></div><div class=content>{TEXT}</div><div id=footer>All rights reserved</div>",
    f"<html><body><header><p>The Daily Stone</p></header><main>{TEXT}<div class='comments'><p>I liked this a lot, thank you for writing it!</p></div></main></body></html>",
    f"<body><!-- <p>no</p> --><script>'<p>no</p>'</script><article>{TEXT}<form><p>Your address</p><input></form></article><aside><p>Other stories that you may like to read</p></aside>",
    f"<body><div class='cookie-notice'><p>We use cookies on this page.</p></div><article class=post>{TEXT}<aside class=ad>Buy stones now</aside></article>",
])
def test_extras_are_left_out(spark, judge, page):
    found = html_text.extract_text(spark.createDataFrame([(1, "u", page, "x")], "page_id long, url string, html string, text string"), judge)
    assert found.first().text == WANTED


def test_bare_text(spark, judge):
    rows = [(1, "u", "Just some words, and no tag at all."), (2, "u", "<p>One paragraph.</p><p>And a second.</p>"), (3, "u", "A word")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), judge)
    assert {r.page_id: r.text for r in found.collect()} == {1: rows[0][2], 2: "One paragraph.\nAnd a second.", 3: "A word"}


def test_odd_pages(spark, judge):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<p"), (4, "u", "<" * 2000), (5, "u", "<p title='x>" * 300), (6, "u", "<div>" * 5000), (7, "u", "</p></div>\x00&#0;&bogus;")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), judge).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(none, html_text.train(none)).count() == 0
