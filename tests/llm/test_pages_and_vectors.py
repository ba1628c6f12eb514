"""Main text, nearest neighbours and number blocks on small made-up input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import blocks, main_text, neighbours

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="site-header">Shop</div><!-- <p>no</p> -->
<article><h1>Title &amp; more</h1><p>First   line<br>goes <b>on</b>.<p>Second one has some more words.
<div class="comments"><p>A reader's comment with quite a few words in it, many more than the text has.</p></div>
<aside>See also</aside><p>Last &eacute;nd</p></article><form><input name="q">Search</form><footer>&copy; us</footer></body>"""
TEXT = "Title & more\nFirst line goes on.\nSecond one has some more words.\nLast énd"


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, "u", None), (3, "u", ""), (4, None, "just words"), (5, "u", "<p>open <b"), (1, "u", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    got = main_text.extract(pages, main_text.learn_weights(pages)).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, TEXT), (1, TEXT), (2, ""), (3, ""), (4, "just words"), (5, "open")]
    assert main_text.extract(pages.limit(0), main_text.learn_weights(pages.limit(0))).count() == 0


def test_classes_of_wrappers_and_headings_leave_no_text_out():
    for wrapper in ("class='page has-sidebar'", "id='content' class='fixed-header'", "class='search'"):
        page = f"<body><div {wrapper}><h2 class='section-header'>A title</h2><p>Some text.</p></div></body>"
        assert main_text.main_text(page, {"": 1.0, "h2": -0.1, "/h2": -0.1, "p": -0.1}) == "A title\nSome text."


def test_tags_inside_an_article_do_not_part_its_text():
    page = ("<div>Menu</div><main><article><h1>Short title</h1><div class='lead'>" + "long text " * 30
            + "</div><div class='ad'>Buy</div></article><p>Last words.</p></main><div>Imprint</div>")
    text = main_text.main_text(page, {"": 1.0, "div": -20.0, "/div": -20.0, "p": -5.0})
    assert text == "Short title\n" + ("long text " * 30).strip() + "\nLast words."


def test_an_article_keeps_what_only_looks_like_something_beside_it():
    page = ("<header>Shop</header><article><header><h1>The title</h1></header>"
            "<p>The <span class='market-share'>42%</span> figure, <math><mi>x</mi></math>, rose.</p>"
            "<div class='market-share'>It was 40%.</div><p>See <a class='related'>this study</a> of it.</p>"
            "<div class='comment-list'>Nice one, says a reader.</div><div class='ad'>Buy</div><footer>Imprint</footer></article>")
    weights = {"": 1.0, "header": -1.0}
    assert main_text.main_text(page, weights) == "The title\nThe 42% figure, x, rose.\nIt was 40%.\nSee this study of it."


def test_best_region_equals_all_regions():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.integers(-5, 6, rng.integers(1, 12)).astype(float).tolist()
        first, last = main_text.best_region(scores)
        best = max(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))
        assert sum(scores[first:last]) == best


@pytest.mark.parametrize("numbers", [[], [7], [0] * 600, list(range(70000, 72000)), [1, 2**32 - 1] * 400,
                                     [3] * 511 + [2**31]])
def test_blocks_round_trip(numbers):
    data = blocks.encode(np.array(numbers, dtype=np.uint32))
    assert blocks.decode(data).tolist() == numbers
    assert blocks.decode(data, 1, 2).tolist() == numbers[blocks.BLOCK:2 * blocks.BLOCK]


def test_neighbours_find_nearly_all_and_rank_ties_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    found: dict = {}
    for r in neighbours.search(frame, F.col("id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        own = [v for v, _ in found[q]]
        assert own == sorted(own, key=lambda i: (-scores[i], i))
        hits += len(set(own) & set(best))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 600
    assert neighbours.search(frame.limit(0), F.lit(True)).count() == 0
