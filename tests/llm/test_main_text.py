"""Main text extraction on pages the model has not seen."""

import html
import re

import pytest

from reelframe.llm.main_text import extract_main_text, leaf_blocks, main_texts, page_texts, trained


def test_blocks_of_broken_markup():
    page = ("<title>No</title><p>a &amp; b<b> c</b>\n d<p x='>'>e<br>f<!-- no > --><script>if (a<b) '</p>'</script >g"
            "<div>h</span></div></div>i &lt;j&gt; &#233;<td>1 < 2 &copy<p ")
    assert [t for t, _, _ in leaf_blocks(page)] == ["a & b c d", "e fg", "h", "i <j> é", "1 < 2 ©"]
    assert leaf_blocks("<script>never closed") == [] == leaf_blocks("<!-- open")
    assert len(leaf_blocks("<div>" * 20_000 + "x" + "</p>" * 20_000)) == 1


@pytest.mark.parametrize("name", ["svg", "noscript", "iframe", "object", "select", "template"])
def test_text_goes_on_after_an_unclosed_hidden_element(name):
    page = f"<p>one</p><{name} x='1'>hidden<p>two</p><p>three</p><{name}>no</{name}><p>four"
    assert [t for t, _, _ in leaf_blocks(page)] == ["one", "two", "three", "four"]


# An invented page.
def test_frames_are_left_out():
    page = """<html><head><title>T</title></head><body><header><a href=/>Logo</a></header><nav><li>Home<li>All</nav>
    <div class="cookie-consent">This site uses cookies to make you happy.</div>
    <article class="story"><h1>Old bridge reopens</h1><p>The bridge, closed since May, is open again.</p>
    <div class="advert">Cheap tiles. Call now.</div><p>Traffic was light.</p>
    <section id="comments"><p>At last! I have waited for this since spring.</p></section></article>
    <div class="sidebar"><p>Most read: ten bridges you have to see before you are old.</p></div>
    <form><p>Your address, please.</p></form><footer>Imprint</footer></body></html>"""
    assert main_texts([page, None, ""], trained()) == [
        "Old bridge reopens The bridge, closed since May, is open again. Traffic was light.", "", ""]


def test_articles_of_all_pages(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search("<article>(.*)</article>", pages[r.page_id] or "", re.S)
        plain = re.sub("</?(p|h1|br)>", " ", article[1]) if article else ""
        plain = html.unescape(re.sub("</?b>", "", plain))
        assert r.text == re.sub(r"[\x20\x09-\x0D]+", " ", plain).strip(" ")
        assert r.n_chars == len(r.text)


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([(1, "<p>x", "old", None)], "id int, html string, text string, `a b` string")
    assert extract_main_text(pages).columns == ["id", "a b", "text"]
    assert extract_main_text(pages.limit(0)).count() == 0
