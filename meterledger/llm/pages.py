"""Extract the main text of web pages as the stretch of a page that scores highest.

A page is read as a row of words and tags.  Words score by the parts of the page
that they stand in: what an ``article`` holds scores high, what a ``nav`` or an
element named ``sidebar`` holds scores below zero.  Tags cost a little, and those
that menus are made of more.  One scan finds the contiguous stretch with the
highest sum, and texts in it that score below zero by themselves, such as
comments or adverts between paragraphs, are left out.

Scores are learned from labelled pages: the more of the words under a mark (an
element, or a word of its class, id or role) belong to the main text, the higher
its score.  Pages label themselves where a single ``article`` or ``main`` element
holds their text.  Each mark's customary meaning counts as much as a few pages,
so marks that no labelled page shows have a score as well.

Blocks, such as paragraphs and list items, become lines; white space inside a
block becomes one space, and character references are decoded.  A null page, or
one without a main text, gives an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm.shipping import ship_package

# Labelled pages that scores are learned from, about.
LABELLED_PAGES = 2000
# Elements that stand in a line of text and neither start a new one nor hold parts of a page.
INLINE = frozenset("a abbr acronym audio b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr picture q "
                   "rp rt ruby s samp small source span strike strong sub sup td th time track tt u var video wbr".split())
# Inline elements that part the words around them.
SPACING = frozenset("br td th".split())
VOID = frozenset("area base col embed hr link meta param".split())
# Elements without text of the page; the first ones run to the end of the page if nothing closes them.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
HIDDEN = RAW | frozenset("button canvas math noscript object select svg template".split())
# Blocks that say nothing about what they hold.
GENERIC = frozenset("address blockquote caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section "
                    "summary table tbody tfoot thead tr ul".split())
LABELS = ("article", "main")
# Elements and names that hold the main text by custom, and those that hold anything else.
MAIN_MARKS = frozenset("article articlebody main story".split())
CONTENT_MARKS = frozenset("content entry post".split())  # less telling: they may hold other texts as well
OTHER_MARKS = frozenset(
    "ad ads adsense advert advertisement adverts aside breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus footer form gdpr legal login menu menubar modal nav navbar navigation newsletter notice overlay pager "
    "pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar".split())
# A page's header is no main text, while an article's own is.
HEADER_MARKS = frozenset("banner header masthead".split())
# A text in an advert in an article scores below zero, one in the header of an article above.
MAIN_SCORE, CONTENT_SCORE, HEADER_SCORE, OTHER_SCORE, PLAIN_SCORE = 4.0, 2.0, -2.0, -6.0, 1.0
# Words that the customary meaning of a mark counts for.
CUSTOM_WORDS = 500
# What tags cost; the first are those that menus are made of.
MENU_TAGS = frozenset("a li".split())
MENU_COST, MOST_COST, LEAST_COST = 2.0, 0.9, 0.01

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"  # comments
    r"|<[!?][^>]*(?:>|\Z)"  # declarations
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",  # with a quote that nothing closes
    re.DOTALL)
END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE) for name in HIDDEN}
NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


CUSTOM = ((MAIN_MARKS, MAIN_SCORE), (CONTENT_MARKS, CONTENT_SCORE), (HEADER_MARKS, HEADER_SCORE), (OTHER_MARKS, OTHER_SCORE))


def customary(mark: str) -> float:
    """The score of a mark by custom."""
    return next((score for marks, score in CUSTOM if mark in marks), 0.0)


class Place(NamedTuple):
    """What a word scores at a place in a page, how much of that is due to forms, and whether it lies in a main text."""

    score: float = PLAIN_SCORE
    forms: float = 0.0
    in_main: bool = False


@dataclass
class Weights:
    """Scores of marks and costs of tags; those not listed have their customary ones."""

    marks: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def enter(self, place: Place, name: str, marks: frozenset[str]) -> Place:
        """The place inside an element, of which the most telling mark counts."""
        own = max((self.marks.get(m, customary(m)) for m in marks), key=lambda s: (abs(s), s), default=0.0)
        if name in LABELS:  # some pages lie whole in a form
            return Place(place.score - place.forms + own, 0.0, True)
        return Place(place.score + own, place.forms + (own if name == "form" else 0), place.in_main or own >= CONTENT_SCORE)

    def cost(self, tag: str) -> float:
        return self.tags.get(tag, MENU_COST if tag in MENU_TAGS else LEAST_COST)


def marks_of(name: str, attributes: str) -> frozenset[str]:
    """The element's name, if it tells anything, and the words of its class, id and role.

    Those of a page's body describe the page and not what the body holds.
    """
    if name in ("html", "body"):
        return frozenset()
    words = [w.lower() for value in NAMED.findall(attributes) for w in NAME_WORDS.findall(value)] if "=" in attributes else []
    return frozenset(words if name in GENERIC else [name, *words])


def read_page(page: str, outside: Any, enter: Callable[[Any, str, frozenset[str]], Any]) -> Iterator[tuple[str, str, Any]]:
    """Tags and texts of a page in order, as (tag, text, place) with one of the first two empty.

    End tags are named ``/p``.  The place is ``outside`` at first; ``enter`` gives
    the place inside an element that is not inline from that around it, its name
    and its marks.
    """
    path: list[tuple[str, Any]] = [("", outside)]
    count: Counter = Counter()
    unclosed: set[str] = set()
    at = 0
    while token := TOKEN.search(page, at):
        if at < token.start():
            yield "", page[at:token.start()], path[-1][1]
        at = token.end()
        end, name, attributes = token.groups("")[:3] if token[2] else token.groups("")[3:]
        name = name.lower()
        if name in HIDDEN:
            if not end and name not in unclosed and not (name in ("svg", "math") and attributes.endswith("/")):
                close = END[name].search(page, at)
                if close:
                    at = close.end()
                elif name in RAW:
                    return
                else:
                    unclosed.add(name)
            continue
        if not name:
            continue
        if name not in INLINE and name not in VOID and name != "head":
            if not end:
                if path[-1][0] == "p":  # a block ends an open paragraph
                    count[path.pop()[0]] -= 1
                path.append((name, enter(path[-1][1], name, marks_of(name, attributes))))
                count[name] += 1
            elif count[name]:
                while path[-1][0] != name:
                    count[path.pop()[0]] -= 1
                path.pop()
                count[name] -= 1
        yield end + name, "", path[-1][1]
    if at < len(page):
        yield "", page[at:], path[-1][1]


def count_marks(page: str) -> Counter:
    """Words under each mark and number of each tag, inside and outside the main text, of a page that labels it; else nothing.

    Keys are (mark, inside); tags start with ``<``, and the empty mark stands for
    all words.  Comments are often articles too, so one that lies under a mark of
    other texts labels nothing.
    """
    def enter(above: frozenset[str], name: str, marks: frozenset[str]) -> frozenset[str]:
        return above if marks <= above else above | marks

    counts: Counter = Counter()
    labels = 0
    for tag, text, marks in read_page(page, frozenset([""]), enter):
        inside = not marks.isdisjoint(LABELS) and marks.isdisjoint(OTHER_MARKS)
        if tag:
            labels += tag in LABELS and inside
            if tag[0] != "/":
                counts["<" + tag, inside] += 1
        elif words := len(text.split()):
            for mark in marks:
                counts[mark, inside] += words
    return counts if labels == 1 else Counter()


def weigh(counts: dict[tuple[str, bool], int]) -> Weights:
    """Scores of marks by the share of their words in main texts, and costs of tags by how much more often other texts hold them."""
    weights = Weights()
    for mark in {m for m, _ in counts if m}:
        inside, outside = counts.get((mark, True), 0), counts.get((mark, False), 0)
        if mark[0] == "<":
            rates = [(n + 1) / (counts.get(("", side), 0) + 100) for n, side in ((inside, True), (outside, False))]
            most = MENU_COST if mark[1:] in MENU_TAGS else MOST_COST
            weights.tags[mark[1:]] = min(most, max(LEAST_COST, math.log(rates[1] / rates[0])))
        else:
            share = CUSTOM_WORDS / (1 + math.exp(-customary(mark)))
            weights.marks[mark] = max(OTHER_SCORE, min(MAIN_SCORE, math.log((inside + share) / (outside + CUSTOM_WORDS - share))))
    return weights


def learn_weights(pages: DataFrame, html_col: str = "html", sample: int = LABELLED_PAGES) -> Weights:
    """Scores from the pages that label their own main text among about ``sample`` pages, chosen by a hash of the row."""
    ship_package(pages.sparkSession)
    share = min(1.0, sample / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64(*pages.columns), F.lit(1 << 30)) < int(share * (1 << 30))).select(F.col(html_col).alias("html"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                total.update(count_marks(page.as_py() or ""))
        yield pa.RecordBatch.from_arrays([pa.array([m for m, _ in total], pa.string()), pa.array([i for _, i in total], pa.bool_()),
                                          pa.array(total.values(), pa.int64())], names=["mark", "inside", "count"])

    found = chosen.mapInArrow(count, "mark string, inside boolean, count long").groupBy("mark", "inside").agg(F.sum("count").alias("count"))
    return weigh({(r.mark, r.inside): r["count"] for r in found.collect()})  # marks of the sample


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and last-but-one place of the contiguous stretch with the greatest sum above zero."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, found = total, (start, at + 1)
    return found


def main_text(page: str, weights: Weights) -> str:
    """The text of the best stretch of a page, a line for each block."""
    texts: list[tuple[int, str, bool]] = []  # line, text, whether it may be kept
    scores: list[float] = []
    cost, line = 0.0, 0
    for tag, text, place in read_page(page, Place(), weights.enter):
        if tag:
            line += tag.removeprefix("/") not in INLINE
            cost += 0 if tag[0] == "/" else weights.cost(tag)
            if tag in SPACING:
                texts.append((line, " ", True))
                scores.append(0.0)
            continue
        words = len(text.split())
        texts.append((line, text, place.score > 0))
        inserted = place.in_main and place.score <= 0  # this does not part a main text
        scores.append(words * place.score - cost if words and not inserted else 0.0)
        cost = 0.0 if words else cost
    first, stop = best_stretch(scores)
    lines: dict[int, list[str]] = {}
    for line, text, keep in texts[first:stop]:
        if keep:
            lines.setdefault(line, []).append(html.unescape(text))
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in lines.values())))


def extract_main_text(pages: DataFrame, weights: Weights | None = None, html_col: str = "html") -> DataFrame:
    """The main ``text`` of every page, next to ``row``, a struct of the page's other columns.

    ``weights`` are learned from the pages themselves if not given.
    """
    ship_package(pages.sparkSession)
    known = weights or learn_weights(pages, html_col)
    others = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    source = pages.select(F.struct(*others).alias("row"), F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", known) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])

    return source.mapInArrow(extract, source.select("row").withColumn("text", F.lit("")).schema)
