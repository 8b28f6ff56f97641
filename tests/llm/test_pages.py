"""Main text extraction on made-up pages of several layouts."""

from __future__ import annotations

import html
import random

import pytest
from pyspark.sql import functions as F

from meterledger.llm import pages
from tests.llm.conftest import prose

OUTSIDE = {
    "nav": "<nav><ul><li><a href='/a'>Home</a><li><a href=/b>All our news today</a></ul></nav>",
    "header": "<header class=site><h2>The daily page of everything</h2></header>",
    "ad": '<div class="box ad-slot"><p>Buy now and save a lot of money on everything you want</p></div>',
    "aside": "<aside><h3>More to read</h3><p>Ten things that you never knew about the sea</p></aside>",
    "notice": '<div id="cookieNotice">We use cookies to make this page better for you. <button>Fine</button></div>',
    "form": "<form action=/s><label>Your mail <input name=m></label> <select><option>One</select> Join thousands of readers</form>",
    "comments": '<section class="comments"><article class="comment"><p>First! I was here before all of you.</p></article></section>',
    "script": '<script>var t = "<article><p>no</p>"; if (a < b) { t("<!--") }</script><style>p > a { margin: 0 }</style>',
    "footer": "<footer>&copy; The daily page &middot; All rights reserved by us</footer>",
}


def page(rng: random.Random, layout: str) -> tuple[str, str]:
    """A page and its main text."""
    blocks = [" ".join(prose(rng, rng.choice([1, 8, 60])).split()) + " 3 < 4 & é" for _ in range(rng.randint(1, 6))]
    inner = [f"<h1>{html.escape(blocks[0])}</h1>"]
    for k, text in enumerate(blocks[1:]):
        first, _, rest = text.partition(" ")
        inner.append(f"<p>{html.escape(first)} \n\t <b>{html.escape(rest)}</b>" + "</p>" * (k % 2))
        if k == 1:
            inner.append(rng.choice([OUTSIDE["ad"], OUTSIDE["form"], OUTSIDE["script"], "<!-- <p>no</p> -->"]))
    before, after = (rng.sample(sorted(OUTSIDE), 3) for _ in range(2))
    opened, closed = {"article": ("<article>", "</article>"), "main": ('<main id="content">', "</main>"),
                      "plain": ('<div class="entry-content">', "</div>")}[layout]
    body = "".join([*(OUTSIDE[n] for n in before), opened, *inner, closed, *(OUTSIDE[n] for n in after)])
    return f"<!DOCTYPE html><html><head><title>{blocks[0][:9]}</title></head><body class=with-sidebar>{body}</body></html>", "\n".join(blocks)


@pytest.mark.parametrize("layout", ["article", "main", "plain"])
def test_main_texts_of_all_layouts(spark, layout):
    rng = random.Random(layout)
    made = [page(rng, layout) for _ in range(60)]
    frame = spark.createDataFrame([(k, h, "mine") for k, (h, _) in enumerate(made)], "page_id long, html string, text string").repartition(3)
    weights = pages.learn_weights(frame)
    assert bool(weights.marks) == (layout != "plain")  # only labelled pages teach anything
    got = {r.row.page_id: r.text for r in pages.extract_main_text(frame, weights).collect()}
    assert got == {k: text for k, (_, text) in enumerate(made)}


def test_learned_scores():
    learned = pages.weigh(pages.count_marks(
        "<div class='xq teaser'>" + "word " * 9000 + "</div><article><div class=lede>" + "word " * 9000 + "</div></article>"))
    assert learned.marks["xq"] < -2 and learned.marks["lede"] > 1 and learned.marks["article"] == pages.MAIN_SCORE
    assert pages.count_marks("<article>a</article><article>b</article>") == {} == pages.count_marks("<p>a</p>")


@pytest.mark.parametrize("source, text", [
    ("", ""), ("just words", "just words"), ("<nav><a>Home</a></nav>", ""), ("<p>a<p>b<br>c&nbsp;d</p>", "a\nb c d"),
    ("<article><p>one</article", "one"), ('<article><a href="x>one</a> two</article>', "one two"), ("<article>1 < 2 <3 &lt;b&gt;</article>", "1 < 2 <3 <b>"),
    ("<article><p>one<script>never closed <p>two</article>", "one"), ("<article>a<svg/>b<svg><text>x</text></svg>c</article>", "abc"),
    ("<form id=f><div class=menu>go away now</div><article><p>one two</article></form>", "one two"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a b\nc"), ("<article>" + "<div>" * 300 + "deep", "deep")])
def test_odd_pages(source, text):
    assert pages.main_text(source, pages.Weights()) == text


def test_long_pages_and_no_pages(spark):
    long_page = "<article>" + "<p>la la " * 100_000
    frame = spark.createDataFrame([(1, long_page), (2, None), (3, "<p '" * 20_000), (4, "<div class=a>x " * 50_000)], "page_id long, html string")
    got = {r.page_id: r.n for r in pages.extract_main_text(frame).select("row.page_id", F.length("text").alias("n")).collect()}
    assert got[1] == 600_000 - 1 and got[2] == 0
    assert pages.extract_main_text(frame.limit(0)).count() == 0
