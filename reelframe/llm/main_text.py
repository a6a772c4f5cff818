"""Extract the main text of web pages with a conditional random field.

A page is read as the sequence of its leaf blocks, the runs of text between
block-level tags.  Each block is described by the elements around it (their
tags, and words in their class and id) and by its text; the random field labels
the sequence as main text or not and is decoded by Viterbi for many pages at
once.  It is trained on ``LABELLED``, small pages whose main text stands in
elements marked ``data-main``.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import crf
from .tables import read

#: Elements whose text runs on in the surrounding block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark
    q s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style title template noscript textarea svg iframe object select".split())
#: Hidden elements that run to the end of the page where they are not closed.
RAW = frozenset("script style title textarea".split())
#: Elements that never hold others.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next block begins, so they are not kept open.
LEAVES = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 option".split())
#: What an element around a block can say of it: its tag, or a word in its class or id.
AROUND = ["nav menu breadcrumb breadcrumbs navigation", "header masthead topbar", "footer colophon copyright",
          "aside sidebar related recommended widget", "form search login signup", "article post entry story",
          "main content", "comment comments replies reply respond discussion",
          "ad ads advert adverts advertisement promo sponsor sponsored banner",
          "cookie cookies consent notice alert popup modal newsletter subscribe", "share social tags meta", "data-main"]
_BIT = {word: 1 << i for i, words in enumerate(AROUND) for word in words.split()}
_MARKED = _BIT["data-main"]

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>"""
                  r"""|/([a-zA-Z][^\s/>]*+)[^>]*+>|[!?/][^>]*+>|[a-zA-Z!?/][^>]*+\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_END = {name: re.compile(rf"<{'/' if name in RAW else '(/?)'}{name}(?=[\s/>])[^>]*>", re.I) for name in HIDDEN}
# Where the page goes on after another hidden element that is not closed.
_BLOCK = re.compile(r"<(?:p|div|h[1-6]|ul|ol|dl|li|table|section|article|main|header|footer|nav|aside|form|figure|pre|blockquote)\b", re.I)

#: Invented pages.
LABELLED = [
    """<body><nav><ul><li><a>Home</a><li><a>News</a></ul></nav><div class="ad">Buy one now and save.</div>
    <article data-main><h1>A day out</h1><p>We went to the sea, and it was cold.<p>Then we went home.</article>
    <footer>(c) example.com, all rights</footer></body>""",
    """<header><h1>The Daily</h1><p>News for all</header><div class="cookie-notice"><p>We use cookies. Accept?</div>
    <main><article data-main><h2>Rain</h2><p>It rained.<ul><li>In the north<li>In the south</ul><p>More is to come.</article>
    <section class="comments"><h3>Comments</h3><p>I like rain, it is good for the garden.<p>Me too.</section></main>""",
    """<div id="menu"><a>One</a> <a>Two</a></div><div id="content" data-main><h1>Bread</h1><p>Take flour and water.
    <p>Bake it for an hour, then let it cool.</div><div id="sidebar"><h3>Related</h3><ul><li><a>Cake</a></ul></div>
    <div id="footer"><p>Contact us by letter.</div>""",
    """<article><div data-main><h1>Short</h1><p>Yes.</div><div class="share">Share this</div><aside>Read more: <a>Long</a></aside>
    <div class="ad"><p>The best shoes you can buy this year.</div><div data-main><p>And no.</div>
    <form><p>Your name <input><p>Send it to us</form><div id="comments"><p>First!<p>What a good text this is, thank you.</div></article>""",
    """<nav><a>Start</a></nav><article data-main><h1>one | two | three</h1><p>A | b | c<p>d</article><footer><p>Made by us</footer>""",
    """<p>Skip to content<div class="post" data-main><h2>Notes</h2><p>It was a long way, but we made it in the end.</p>
    <table><tr><td>1<td>2</table></div><div class="newsletter"><p>Sign up for our letter, it comes every week.</div>""",
    """<body data-main><h1>Plain page</h1><p>This page has no frame at all, only text.<p>It goes on for a while.</body>""",
    """<article data-main><header><h1>Heading within</h1></header><p>Text that follows, as it should.</p></article>
    <div class="banner">Win a car today!</div><footer><ul><li><a>Terms</a></ul></footer>""",
    """<article><div data-main><h1>Two parts</h1><p>The first part is here.</div><div class="promo">Half price. Today only.</div>
    <div data-main><p>The second part is here, and it is longer than the first.</div><div class="related"><p>See also: parts.</div>
    <div data-main><p>The end.</div></article>""",
    """<main><article><div data-main><p>One thing came first.</div><div class="notice"><p>You have read two of three texts.</div>
    <div data-main><p>Another came after it.</div><nav><li>Next</nav><div data-main><p>That was all.</div></article></main>""",
]


def leaf_blocks(page: str) -> list[tuple[str, int, int]]:
    """(text, bits of ``AROUND``, share of the text in links in percent) of every block with text."""
    found, text, linked = [], [], 0
    open_, around, counts = [], [0], {}
    leaf = link = at = 0

    def finish() -> None:
        nonlocal linked
        if text:
            plain = _SPACE.sub(" ", html.unescape("".join(text))).strip(" ")
            if plain:
                found.append((plain, around[-1] | leaf, min(100, 100 * linked // len(plain))))
            text.clear()
        linked = 0

    for_next = _TAG.search
    while True:
        m = for_next(page, at)
        piece = page[at:m.start()] if m else page[at:]
        if piece:
            text.append(piece)
            linked += len(piece) if link else 0
        if not m:
            finish()
            return found
        at = m.end()
        name = (m[1] or m[3] or "").lower()
        if name == "a":
            link = bool(m[1])
        elif name == "br":
            text.append(" ")
        elif name in HIDDEN:
            if m[1] and not m[2].endswith("/"):
                end = _END[name].search(page, at)
                if end and (name in RAW or end[1]):
                    at = end.end()
                else:
                    go_on = None if name in RAW else _BLOCK.search(page, at)
                    at = go_on.start() if go_on else len(page)
        elif name and name not in INLINE:
            finish()
            leaf = 0
            if m[1]:
                bits = _BIT.get(name, 0)
                if m[2]:
                    for value in _NAMES.finditer(m[2]):
                        for word in re.split(r"[\s_-]+", (value[1] or value[2] or value[3] or "").lower()):
                            bits |= _BIT.get(word, 0)
                    bits |= _MARKED * ("data-main" in m[2])
                if name in LEAVES:
                    leaf = bits
                elif name not in VOID:
                    open_.append(name)
                    around.append(around[-1] | bits)
                    counts[name] = counts.get(name, 0) + 1
            elif counts.get(name):
                while True:
                    last = open_.pop()
                    around.pop()
                    counts[last] -= 1
                    if last == name:
                        break


def _features(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    """Binary features of blocks: what is around them, links, length and closing mark."""
    bits = np.array([b for _, b, _ in blocks], np.int64)
    size = np.array([len(t) for t, _, _ in blocks])
    closed = np.array([t[-1] in ".!?:" for t, _, _ in blocks])
    around = (bits[:, None] >> np.arange(len(AROUND) - 1)) & 1
    # Frames that are not part of an article weigh more than the article around them.
    frame = around[:, [0, 2, 3, 4, 7, 8, 9, 10]].any(axis=1)
    links = np.array([share for _, _, share in blocks]) > 50
    return np.column_stack([np.ones(len(blocks)), around, frame, links, size < 25, size >= 80, closed]).astype(float)


@lru_cache(maxsize=1)
def trained() -> crf.Model:
    pages = [leaf_blocks(page) for page in LABELLED]
    return crf.fit([_features(p) for p in pages], [np.array([bool(b & _MARKED) for _, b, _ in p], int) for p in pages], 2)


def main_texts(pages: list[str | None], model: crf.Model) -> list[str]:
    """The main text of each page, its blocks joined by one space."""
    blocks = [leaf_blocks(page or "") for page in pages]
    at = np.concatenate([[0], np.cumsum([len(b) for b in blocks])])
    if not at[-1]:
        return [""] * len(pages)
    labels = crf.decode(_features([x for b in blocks for x in b]) @ model.weights, at, model.transitions)
    return [" ".join(x[0] for x, keep in zip(b, labels[i:]) if keep) for b, i in zip(blocks, at)]


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the page source.

    Null and empty pages, and pages without main text, give an empty text.
    Other columns stay; one that is named like the text column is replaced.
    """
    model = trained()
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)

    def extract(batches):
        for batch in batches:
            # A few pages at a time: their blocks are held side by side.
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                texts = main_texts(part.column(html_col).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                                                 [*kept, text_col])

    return pages.select(*[f"`{c}`" for c in kept], f"`{html_col}`").mapInArrow(
        extract, f"{schema}{', ' if kept else ''}`{text_col}` string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))
