"""The main text of web pages: the contiguous region that scores highest.

A page is a sequence of words and tags. Words score positive and tags negative,
and one linear scan finds the stretch with the largest sum. The weights come from
labelled pages: those that mark their content with an article or main element show
how often words and each kind of tag stand inside and outside of it. Tags inside
such an element cost nothing, as they don't part its text.

Elements that never hold main text (menus, forms, scripts, adverts, reader
comments and the like, known by their names, roles and classes) are left out
before the scan. Headings and inline elements are never left out for their class,
nor are elements whose class only tells what they hold (has-sidebar). Inside an
article or main element, where any word can be part of a class, every part of its
name must say so (comment-list, not market-share), and headers stay: they hold the
title. A page that would come out empty is scanned again without the rule for classes.

Defined results: NULL and empty pages have an empty text; tags and comments that
a page leaves open end with the page or where its article begins; an empty table
gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import text_chunks

# Kinds of tags whose weights are learned; rarer ones get the weight of an unknown tag.
KINDS = 2000
UNKNOWN_TAG = -1.0

_RAW = "script|style|title|textarea|noscript|template|iframe|svg|select|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^<>]*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CONTENT = {"article", "main"}
_LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head"}
# Words in classes, ids and roles that mark an element as something beside the main text.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form header login masthead menu nav navbar navigation newsletter "
    "notice notices pagination popup promo promotion related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
# Words that make a class describe a wrapper: what it holds or how it is laid out.
_WRAPPER = frozenset("has with without no fixed sticky".split())
# Words that say nothing about what an element with such a mark holds.
_NEUTRAL = frozenset(
    "area articles bar block bottom box button buttons container content group icons inner item items left link links "
    "list main outer page posts right section site text top unit user wrap wrapper".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mrow msqrt mstyle msub msubsup msup mtext semantics".split())
# Elements that stay whatever their class says.
_KEPT = _CONTENT | _HEADINGS | _INLINE
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PARTS = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")


def _beside(name: str, attributes: str, by_class: bool, inside: bool) -> bool:
    if name in _LEFT_OUT and not (inside and name == "header"):
        return True
    if not by_class or name in ("body", "html") or name in _KEPT or not attributes:
        return False
    for mark in " ".join("".join(m) for m in _ATTRIBUTE.findall(attributes)).split():
        parts = {p.lower() for p in _PARTS.split(mark)}
        if not parts.isdisjoint(_MARKS) and parts.isdisjoint(_WRAPPER) and (not inside or parts <= _MARKS | _NEUTRAL | {""}):
            return True
    return False


def tokens(page: str, by_class: bool = True) -> Iterator[tuple[str, str]]:
    """Pairs of a tag's name (closing ones with a slash; empty for text) and the text.

    ``by_class`` leaves out elements for their classes, ids and roles too.
    """
    at, skipped, depth, content = 0, "", 0, 0
    for m in _TOKEN.finditer(page):
        if m.start() > at and not skipped:
            yield "", page[at:m.start()]
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if skipped:
            if name == skipped:
                depth += -1 if m["close"] else 1
            if depth == 0:
                skipped = ""
                continue
            if name not in _CONTENT or m["close"]:
                continue
            skipped = ""
        content = _content_depth(m["close"] + name, content)
        if not m["close"] and name not in _VOID and _beside(name, m["attributes"], by_class, content > 0):
            skipped, depth = name, 1
            yield name, ""
            continue
        yield m["close"] + name, ""
    if at < len(page) and not skipped:
        yield "", page[at:]


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the largest positive sum; the first and longest of equals."""
    best, low, total, start, found = 0.0, 0.0, 0.0, 0, (0, 0)
    for i, s in enumerate(scores):
        total += s
        if total - low > best or (total - low == best and start == found[0] and best > 0):
            best, found = total - low, (start, i + 1)
        if total < low:
            low, start = total, i + 1
    return found


def _content_depth(name: str, depth: int) -> int:
    """How many content elements are open after a tag, given the number before it."""
    if name.lstrip("/") not in _CONTENT:
        return depth
    return max(depth - 1, 0) if name[0] == "/" else depth + 1


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The page's main text, one line per block."""
    return _scan(page or "", weights, True) or _scan(page or "", weights, False)


def _scan(page: str, weights: dict[str, float], by_class: bool) -> str:
    parts = list(tokens(page, by_class))
    word, unknown = weights.get("", 1.0), UNKNOWN_TAG
    text = [html.unescape(t) if t else "" for _, t in parts]
    scores, depth = [], 0
    for (name, _), t in zip(parts, text):
        depth = _content_depth(name, depth)
        scores.append(len(t.split()) * word if not name else 0.0 if depth else weights.get(name, unknown))
    first, last = best_region(scores)
    lines, line = [], []
    for (name, _), t in zip(parts[first:last], text[first:last]):
        if not name:
            line.append(t)
        elif name == "br":
            line.append(" ")
        elif name.lstrip("/") not in _INLINE:
            lines.append("".join(line))
            line = []
    lines.append("".join(line))
    return "\n".join(x for x in (" ".join(own.split()) for own in lines) if x)


def learn_weights(pages: DataFrame, kinds: int = KINDS) -> dict[str, float]:
    """Scores of words (under the empty name) and tags from the pages that mark their content."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for chunk in text_chunks(batches, "html"):
            for page in chunk.column("html").to_pylist():
                depth = 0
                for name, text in tokens(page):
                    depth = _content_depth(name, depth)
                    if name.lstrip("/") in _CONTENT:
                        continue
                    seen[name, depth > 0] += len(text.split()) if not name else 1
        yield pa.RecordBatch.from_pylist([{"name": k, "inside": i, "n": n} for (k, i), n in seen.items()], schema=schema)

    schema = pa.schema([("name", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])
    labelled = pages.select("html").filter(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    inside, n = F.col("inside"), F.col("n")
    rows = (labelled.mapInArrow(count, "name string, inside boolean, n long")
                    .groupBy("name").agg(F.sum(F.when(inside, n).otherwise(0)).alias("content"),
                                         F.sum(F.when(inside, 0).otherwise(n)).alias("rest"))
                    .orderBy(F.col("name") != "", F.desc(F.col("content") + F.col("rest")), "name").limit(kinds))
    # Odds that a token belongs to the content; words stay positive and tags negative.
    odds = {r.name: (r.content + 1) / (r.rest + 1) for r in rows.collect()}
    return {k: min(max(v / (1 + v), 0.2), 1.0) if not k else -min(max(1 / v, 0.02), 20.0) for k, v in odds.items()}


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url and the main text of every page."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            texts = [main_text(p, weights) for p in chunk.column("html").to_pylist()]
            yield pa.record_batch([chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
                 .mapInArrow(rows, "page_id long, url string, text string"))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, base_dir, "pages")
    return (extract(pages, learn_weights(pages))
            .withColumn("n_chars", F.char_length("text").cast("long")))
