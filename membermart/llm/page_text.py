"""The main text of web pages: the article without menus, adverts, notices or comments.

A page is read once into flat text blocks, each with its number of words, the share of them
in links, and whether the elements around it name an article or something beside it. A small
decision tree on these figures of a block and its two neighbours tells main text from the
rest. The tree learns from ``EXAMPLES``, pages described block by block and labelled by hand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.llm.tables import read_table, scanned, strings

#: Labelled blocks, a page a line: place (a article, b beside it, u unknown), words, words in links, + for main text.
EXAMPLES = """
b 1 1 -, b 1 1 -, b 1 1 -, b 14 0 -, a 9 0 +, a 120 2 +, a 3 0 +, a 45 0 +, b 12 0 -
b 6 6 -, b 25 3 -, a 7 0 +, a 1 0 +, a 80 0 +, a 60 12 +, a 2 2 +, b 30 0 -, b 90 0 -, b 40 1 -, b 9 3 -
b 2 2 -, b 2 2 -, a 1 0 +, b 4 1 -
b 60 2 -, b 4 0 -, a 30 30 +, a 200 0 +, b 20 0 -, a 35 1 +, b 150 4 -, b 3 0 -
b 3 3 -, a 12 12 +, a 8 8 +, a 11 11 +, b 2 0 -
u 1 1 -, u 1 1 -, u 2 2 -, u 1 1 -, u 8 0 +, u 95 1 +, u 60 0 +, u 4 0 +, u 70 3 +, u 6 6 -, u 5 5 -, u 9 2 -
u 3 3 -, u 4 4 -, u 3 3 -, u 10 0 +, u 40 0 +, u 38 2 +, u 22 0 +, u 12 0 +, u 55 0 +, u 7 7 -, u 8 8 -, u 6 1 -
u 2 2 -, u 1 1 -, u 12 0 +, u 150 6 +, u 2 0 -, u 3 3 -, u 4 4 -, u 5 5 -, u 11 1 -
u 5 5 -, u 9 0 +, u 31 0 +, u 3 0 +, u 28 1 +, u 2 0 +, u 44 0 +, u 5 2 -, u 2 2 -, u 2 2 -
u 1 1 -, u 1 1 -, u 3 0 -, u 2 2 -, u 2 2 -, u 7 0 +, u 88 2 +, u 102 0 +, u 6 1 -, u 1 1 -
u 4 4 -, u 6 0 +, u 21 0 +, u 19 0 +, u 26 2 +, u 9 9 -, u 10 10 -, u 3 0 -, u 2 2 -, u 8 1 -
u 1 1 -, u 30 28 -, u 11 0 +, u 64 1 +, u 1 0 +, u 73 0 +, u 30 27 -, u 24 20 -, u 3 1 -
u 60 0 +
u 5 0 +, u 33 0 +, u 41 0 +
u 2 2 -, u 25 0 +, u 2 2 -, u 2 2 -
"""
PLACES = {"a": 1, "b": -1, "u": 0}
#: Names of elements, and words of their class, id or role, for the article and for what lies beside it.
ARTICLE = {"article", "main", "content", "post", "entry", "story"}
BESIDE = {"nav", "navigation", "navbar", "menu", "breadcrumb", "breadcrumbs", "footer", "contentinfo", "aside", "sidebar",
          "complementary", "ad", "ads", "advert", "advertisement", "advertising", "banner", "promo", "sponsor", "sponsored",
          "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "dialog", "overlay", "newsletter",
          "subscribe", "signup", "login", "search", "form", "button", "select", "share", "sharing", "social", "related",
          "recommended", "comment", "comments", "disqus", "replies", "reply", "widget", "pagination", "pager", "copyright"}
HEADER = {"header", "masthead"}
#: Elements that begin and end a block of text; all others are part of a line.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol optgroup option p pre search section
    select summary table tbody td tfoot th thead tr ul""".split())
#: An element of these ends where the next of its kind begins.
ENDS_ITSELF = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|noembed|noframes|xmp)\b{_ATTRIBUTES}(?:>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s/=]|$)|display\s*:\s*none", re.I)


def _decoded(text: str) -> str:
    """Character references as characters; numbers of any length."""
    if "&" not in text:
        return text
    text = re.sub(r"&#0+(?=[0-9])", "&#", text)
    return html.unescape(re.sub(r"&#[0-9]{8,};?", "�", text))


def _place(name: str, attributes: str, around: int) -> int:
    """Whether an element holds the article (1), something beside it (-1) or whatever is around it."""
    if name == "body":
        return 0
    named = " ".join("".join(found) for found in _NAMES.findall(attributes))
    words = {w.lower() for pattern in ("[A-Za-z]+", "[A-Z]?[a-z]+") for w in re.findall(pattern, named)}
    if words & BESIDE or name in BESIDE or _HIDDEN.search(attributes):
        return -1
    if words & ARTICLE or name in ARTICLE:
        return 1
    return -1 if around < 1 and (name in HEADER or words & HEADER) else around


def text_blocks(page: str) -> Iterator[tuple[str, int, int, int]]:
    """(text, place, words, words in links) of each block of text in a page, in order."""
    open_elements, still_open = [("", 0)], Counter()
    pieces, linked, link_depth, at = [], 0, 0, 0
    while at <= len(page):
        tag = _MARKUP.search(page, at)
        text = _decoded(page[at:tag.start() if tag else len(page)])
        if text:
            pieces.append(text)
            linked += len(text.split()) if link_depth else 0
        name = (tag["name"] or "").lower() if tag else "body"
        if name == "a":
            link_depth = 0 if tag["end"] else len(open_elements)
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            words = "".join(pieces).split()
            if words:
                yield " ".join(words), open_elements[-1][1], len(words), linked
            pieces, linked = [], 0
            if not tag:
                return
            if tag["end"]:
                while still_open[name]:
                    last = open_elements.pop()[0]
                    still_open[last] -= 1
                    if last == name:
                        break
            elif name != "hr":
                if open_elements[-1][0] == "p" or open_elements[-1][0] == name in ENDS_ITSELF:
                    still_open[open_elements.pop()[0]] -= 1
                open_elements.append((name, _place(name, tag["attributes"], open_elements[-1][1])))
                still_open[name] += 1
            if len(open_elements) < link_depth:  # the link's own surroundings have ended
                link_depth = 0
        at = max(tag.end(), at + 1) if tag else len(page)


def block_features(place: np.ndarray, words: np.ndarray, linked: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Place, words and link density of each block, then words and link density of both neighbours in its page.

    ``first`` marks the first block of each page.
    """
    own = np.stack([words, linked / np.maximum(words, 1)], 1).astype(float)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first] = 0
    after[:-1][first[1:]] = 0
    return np.concatenate([place[:, None], own, before, after], 1)


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Callable[[np.ndarray], np.ndarray]:
    """A decision tree on rows ``x`` with labels ``y`` (0 or 1), by the least Gini impurity."""
    best = None
    if depth and 0 < y.sum() < len(y):
        for k in range(x.shape[1]):
            values = np.unique(x[:, k])
            for cut in (values[1:] + values[:-1]) / 2:
                low = x[:, k] < cut
                impurity = sum(n * p * (1 - p) for n, p in ((low.sum(), y[low].mean()), ((~low).sum(), y[~low].mean())))
                if best is None or impurity < best[0] - 1e-9:
                    best = impurity, k, cut
    if best is None:
        return lambda rows, label=y.mean() >= 0.5: np.full(len(rows), label)
    _, k, cut = best
    low = x[:, k] < cut
    below, above = grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)

    def decide(rows: np.ndarray) -> np.ndarray:
        out, low = np.zeros(len(rows), dtype=bool), rows[:, k] < cut
        if low.any():
            out[low] = below(rows[low])
        if not low.all():
            out[~low] = above(rows[~low])
        return out
    return decide


def labelled_blocks(examples: str = EXAMPLES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features and labels of examples, and the page of each block."""
    rows = [(page, *block.split()) for page, line in enumerate(examples.strip().splitlines()) for block in line.split(",")]
    page, place, words, linked, label = map(np.array, zip(*rows))
    first = np.append(True, page[1:] != page[:-1])
    x = block_features(np.array([PLACES[p] for p in place]), words.astype(int), linked.astype(int), first)
    return x, (label == "+").astype(int), page


@lru_cache(maxsize=1)
def default_tree() -> Callable[[np.ndarray], np.ndarray]:
    return grow_tree(*labelled_blocks()[:2])


def main_text(page: Column) -> Column:
    """text and n_chars of the main text of pages: its blocks, one a line, without markup.

    Character references are decoded, and white space within a block becomes one space. Null or
    empty pages, and those without main text, give empty text. Markup that is cut off or never
    closed ends with the page.
    """
    def scan():
        def one(_, data, offsets):
            pages = [list(text_blocks(p)) for p in strings(data, offsets)]
            blocks = [b for page in pages for b in page]
            texts = [""] * len(pages)
            if blocks:
                _, place, words, linked = map(np.array, zip(*((None, *b[1:]) for b in blocks)))
                sizes = np.array([len(p) for p in pages])
                first = np.zeros(len(blocks), dtype=bool)
                first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
                main = iter(default_tree()(block_features(place, words, linked, first)).tolist())
                texts = ["\n".join([b[0] for b in page if next(main)]) for page in pages]
            return {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}
        return one
    return scanned(page, scan, "text string, n_chars long")


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Pages with their main text and its length instead of the markup."""
    keep = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*keep, main_text(F.col(html_col)).alias(html_col)).select(*keep, f"{html_col}.text", f"{html_col}.n_chars")


def page_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """page_id, url and main text of every page."""
    return page_texts(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))
