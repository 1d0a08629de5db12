"""Main text of pages: whole pages, odd markup, and the tree on pages it has not seen."""

import html
import re
import time

import numpy as np

from membermart.llm import page_text as P

LONG = "Der Rat hat am Abend über den neuen Plan beraten und ihn nach langer Debatte mit großer Mehrheit angenommen."
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{ }}</style></head><body class="with-sidebar">
<div id="cookie-notice"><p>{LONG}</p></div><header><p>Site name</p></header>
<nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<article><header><h1>Plan &amp; vote</h1></header><p>One<br>two <b>th</b>ree&nbsp;&#8364;<p>Short.
<div class="ad">{LONG}</div><blockquote title="a > b">{LONG}</blockquote><script>var t = "</p><p>x";</script>
<aside>{LONG}</aside><section class="comments"><p>{LONG}</p></section></article>
<form action="/s"><label>Mail</label> <button>Go</button></form><div class="SideBar">{LONG}</div><footer>{LONG}</footer></body></html>"""


def texts(spark, pages):
    rows = [(i, None, p, "clash", -1) for i, p in enumerate(pages)]
    found = P.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int").repartition(2))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = sorted(found.collect())
    assert all(r.n_chars == len(r.text) for r in rows) and len(rows) == len(pages)
    return [r.text for r in rows]


def test_article_without_its_surroundings(spark):
    assert texts(spark, [PAGE]) == [f"Plan & vote\nOne two three €\nShort.\n{LONG}"]


def test_pages_without_named_elements(spark):
    menu = "<div><a href=x>Home</a></div>" * 4
    body = f"<h1>A plan for the town</h1><div>{LONG}</div><div>{LONG} {LONG}</div><div>{LONG}</div>"
    assert texts(spark, [f"{menu}{body}{menu}"]) == [f"A plan for the town\n{LONG}\n{LONG} {LONG}\n{LONG}"]


def test_odd_pages(spark):
    pages = [None, "", " \n", "<article>", "<article><p>a", "<article>a &am", "<article>a<b", "<article>1 < 2 <!-- x", PAGE, PAGE,
             "<article>&#0000065;&#" + "9" * 5000 + ";&#x41</article>", "<article><p>\U0001F600</p></div></article>"]
    found = texts(spark, pages)
    assert found[:8] == ["", "", "", "", "a", "a &am", "a", "1 < 2"] and found[8] == found[9]
    assert found[10:] == ["A�A", "\U0001F600"]
    assert texts(spark, []) == []


def test_hostile_markup_takes_linear_time():
    start = time.time()
    for part in ("<a", "<a href=\"", "<div>", "</p>", "<!--", "<script>", "&#0", "<a='", "<div></p>", "< ", "<li><a>", "&", "="):
        list(P.text_blocks("<article>" + part * 200_000))
    assert time.time() - start < 60


def test_articles_of_sample_pages(spark, sf001):
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    expected = []
    for page in pages:
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", page, re.S)[1]
        blocks = [html.unescape(re.sub(r"<[^>]*>?", " ", b)).split() for b in re.split(r"</?(?:p|h1)>", article)]
        expected.append("\n".join(" ".join(b) for b in blocks if b))
    assert texts(spark, pages) == expected


def test_tree_on_pages_left_out():
    x, y, page = P.labelled_blocks()
    right = np.concatenate([P.grow_tree(x[page != p], y[page != p])(x[page == p]) == y[page == p] for p in np.unique(page)])
    assert (P.default_tree()(x) == y).mean() > 0.97 and right.mean() > 0.85
