"""Main text of web pages, on pages made up for the tests."""

from __future__ import annotations

import random

from modelcatalog.llm.page_samples import MARK, sample_page
from modelcatalog.llm.pages import Page, main_text, page_model

PROSE = "Much was said about the harvest that year, and little of it was true. The rain came late."
PAGES = {
    "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  <b>t</b>wo.<p>Three<br>four</article><footer>&copy; x</footer>": "A & B One two. Three four",
    f"<div class=page><div id='content'><h1>Title</h1><p>{PROSE}</p><div class='ad'>Buy our very good tea. It is cheap.</div><p>{PROSE}</p></div>"
    f"<section class='comments'><p>{PROSE}</p><p>{PROSE}</p></section></div>": f"Title {PROSE} {PROSE}",
    f"<script>var t = '<p>no</p>';</script><aside><p>{PROSE}</p></aside><main><p>{PROSE}</p><form>Search <input></form></main><style>p": PROSE,
    f"<article><p>{PROSE}<!-- <p>no</p>": PROSE,
    "": "", None: "", "<nav><ul><li><a href='/a'>a</a></li></ul></nav>": "", "<": "<", "</p></div>": "",
}


def test_main_text(spark):
    rows = [(i, None if i % 2 else "u", html, "x") for i, html in enumerate(PAGES)]
    got = main_text(spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")).collect()
    assert len(got) == len(rows) + 1
    assert {r.page_id: (r.text, r.n_chars) for r in got} == {i: (t, len(t)) for i, t in enumerate(PAGES.values())}
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_held_out_samples():
    rng, right, every = random.Random(5), 0, 0
    for _ in range(200):
        page = Page(sample_page(rng))
        kept = page.keep(page_model().log_odds(page.features()))
        assert all(kept[page.parent[i]] for i in range(1, len(kept)) if kept[i])
        found = [(MARK in text) == kept[node] for node, _, text in page.pieces if text.strip()]
        right, every = right + sum(found), every + len(found)
    assert right >= 0.97 * every


def test_long_pages_and_deep_ones():
    model = page_model()
    for source in ("<article>" + "<p>word word.</p>" * 50_000, "<div>" * 20_000 + "text", "<article><p>" + "long " * 400_000):
        page = Page(source)
        assert len(page.keep(model.log_odds(page.features()))) == len(page.parent)
