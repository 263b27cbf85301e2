"""Main text of pages against their article elements, and of other layouts."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from strata.llm import main_text


@pytest.fixture(scope="module")
def labeller(spark, corpus_dir):
    return main_text.fit_labeller(spark.read.parquet(f"{corpus_dir.replace('0.001', '0.01')}/pages.parquet"))


def article(page):
    inside = re.search("<article>(.*)</article>", page, re.S)[1]
    parts = re.split("</?(?:p|h1)>", inside)
    return "\n".join(t for p in parts if (t := " ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split())))


def test_articles_are_found_whole(spark, corpus_dir, labeller):
    folder = corpus_dir.replace("0.001", "0.1")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: r.text for r in main_text.main_text(pages, labeller).collect()}
    wrong = [r.page_id for r in pages.collect() if got[r.page_id] != article(r.html)]
    assert len(wrong) <= 0.002 * len(got), wrong[:5]


def test_other_page_parts_are_left_out(spark, labeller):
    body = " ".join(["Words of the story go on and on."] * 8)
    page = f"""<html><head><title>T</title></head><body><header><p>Site name</p></header>
      <div class="cookie notice">We use cookies.</div><form><label>Search</label><input></form>
      <article><h1>A &lt;title&gt;</h1><p>{body}<p>Second &amp; <i>last</i>\n  part.<br>More.
      <div class="ad">Buy now</div><aside><p>See also</p></aside></article>
      <section class="comments"><h2>Comments</h2><p>I liked it, thank you.</p></section><footer>(c)</footer>"""
    rows = [(1, "u", page, 0), (2, None, None, 0), (None, "v", " ", 0), (3, "w", "<nav><a href=x>Home</a></nav>", 0),
            (3, "w", "<nav><a href=x>Home</a></nav>", 0), (4, "x", "<div>" * 5000 + "deep", 0)]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"), labeller)
    texts = sorted((r.page_id or 0, r.url, r.text) for r in got.where("page_id IS NULL OR page_id != 4").collect()
                   if r.url)
    assert texts == [(0, "v", ""), (1, "u", f"A <title>\n{body}\nSecond & last part. More."), (3, "w", ""), (3, "w", "")]
    assert got.count() == 6


def test_left_out_end_tags_do_not_nest():
    def place(inner):
        found = main_text.blocks(f"<body><article>{inner}</article><footer>End</footer>")
        return {b.text: main_text.vectors([b])[0, :main_text.PATH_SIZE].tolist() for b in found}

    plain = place("")["End"]
    assert place("<table>" + "<tr><td>a<td>b" * 300 + "</table>")["End"] == plain
    assert place("<dl>" + "<dt>a<dd><p>b" * 300 + "</dl>")["End"] == plain
    assert place("<div>" * 300)["End"] == plain
    inner = place("<table><tr><td><table><tr><td>in</table>after<tr><td>next</table>")
    assert inner["after"] == inner["next"] == inner["in"]


def test_places_differ_below_many_classes():
    around = "".join(f'<div class="{" ".join(f"c{k % 3}{n}" for n in range(10))}">' for k in range(12))
    text, menu = main_text.vectors(main_text.blocks(f"{around}<article>Text</article><nav>Menu</nav>"))[:, :main_text.PATH_SIZE]
    assert (text != menu).any()


def test_gradient_matches_differences():
    rnd = np.random.default_rng(3)
    x, mask = main_text._padded([rnd.normal(size=(n, main_text.INPUT)).astype(np.float32) for n in (4, 2)])
    x, mask = x.astype(np.float64), mask.astype(np.float64)
    weights = rnd.normal(0, 0.2, (main_text.INPUT + main_text.HIDDEN, 4 * main_text.HIDDEN))
    aim = rnd.normal(size=(4, 2, main_text.HIDDEN))
    loss = lambda w: (main_text._read(x, mask, w)[0] * aim).sum()
    slope = main_text._slope(x, mask, weights, main_text._read(x, mask, weights)[1], aim)
    for i, j in ((0, 0), (5, 30), (main_text.INPUT + 1, 50), (main_text.INPUT + 3, 90)):
        step = np.zeros_like(weights)
        step[i, j] = 1e-2
        assert abs((loss(weights + step) - loss(weights - step)) / 2e-2 - slope[i, j]) < 1e-3 * (1 + abs(slope[i, j]))


def test_copies_of_a_page_are_learnt_from_once(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(main_text.BlockLabeller, "fit", learnt.append)
    pages = [(f"<article>Page {k % 9 if k < 90 else 0}</article>",) for k in range(300)] + [(None,)]
    df = spark.createDataFrame(pages, "html string").repartition(4)
    main_text.fit_labeller(df, sample=5)
    main_text.fit_labeller(df, sample=50)
    assert [len(examples) for examples in learnt] == [5, 9]


def test_pages_that_mark_no_article(spark):
    # Made-up pages whose text stands in plain elements.
    story = lambda k: [f"Title {k}", *[f"Sentence {k} {j} goes on about the river and the town." for j in range(3 + k % 4)]]
    page = lambda k: (k, "u", "<body><nav><a href=x>Home</a></nav><div id=text><h1>{}</h1>{}</div><footer>Imprint</footer>".format(
        story(k)[0], "".join(f"<p>{s}</p>" for s in story(k)[1:])))
    pages = spark.createDataFrame([page(k) for k in range(60)], "page_id long, url string, html string")
    got = main_text.main_text(pages, main_text.fit_labeller(pages)).collect()
    assert {r.page_id: r.text for r in got} == {k: "\n".join(story(k)) for k in range(60)}


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.main_text(none, main_text.fit_labeller(none)).collect() == []
