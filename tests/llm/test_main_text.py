"""Main text of pages written for the test, and accuracy on labelled pages the model has not seen."""

from __future__ import annotations

import itertools

import pytest

from spamsift.llm import main_text
from spamsift.llm.page_layouts import labelled_pages

TEXT = "The harbour was quiet that morning, and only two boats had come in. Nobody expected the third one before noon."
MORE = "It came at ten, with torn sails; the crew asked for water, bread and a doctor."


@pytest.fixture(scope="module")
def finder():
    return main_text.MainText(labelled_pages())


def test_model_cuts_unseen_pages_as_labelled(finder):
    pages = labelled_pages(400, seed=7)
    right = found = wanted = exact = 0
    for html, text in zip(pages, finder.texts(pages)):
        page = main_text.Page(html)
        kept = main_text.kept_nodes(page)
        truth, blocks = [t for node, t in page.texts.items() if kept[node]], text.split("\n\n") if text else []
        right, found, wanted = right + len(set(truth) & set(blocks)), found + len(set(blocks)), wanted + len(set(truth))
        exact += truth == blocks
    assert right / found > 0.98 and right / wanted > 0.98 and exact / len(pages) > 0.9


@pytest.mark.parametrize("html", [
    f"<html><head><title>Harbour</title></head><body><nav><a href=/>Home</a></nav><article><h1>At sea</h1><p>{TEXT}<p>{MORE}</article>"
    f"<footer>&copy; The paper. All rights reserved.</footer>",
    f"<body><div class='cookie-banner'>We use cookies to make this page better. <button>Accept</button></div><div id=content><h1>At sea</h1>"
    f"<p>{TEXT}</p><div class=ad>Buy two boats and pay for one.</div><p>{MORE}</p></div><aside><h3>Read next</h3><ul><li><a href=/1>Storms</a></ul></aside>",
    f"<main><h1>At  sea</h1><script>var a = '<p>no</p>';</script><p>{TEXT}</p><p>{MORE}</p><form><label>Your mail</label><input><button>Subscribe</button></form></main>"
    f"<section id='comments'><div class='comment'><b>Ann</b><p>I was there that morning, and it was three boats, not two.</p></div></section>",
])
def test_pages_without_their_surroundings(finder, html):
    assert list(finder.texts([html])) == [f"At sea\n\n{TEXT}\n\n{MORE}"]


def test_whole_pages_and_odd_ones(spark, finder):
    long = "<article>" + "".join(f"<p>{TEXT} {i}</p>" for i in range(3_000)) + "</article>"
    deep = "<div>" * 5_000 + f"<p>{TEXT}</p>"
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (4, "<article><p>a&nbsp;&amp; b\n\t c &lt;d&gt;</p></article>", "x"), (5, deep, "x"),
            (6, "<!-- open", "x"), (1, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {row.page_id: row.text for row in main_text.with_main_text(pages, finder).collect()}
    assert found[1] == found[2] == found[6] == "" and found[4] == "a & b c <d>"
    assert found[3].split("\n\n") == [f"{TEXT} {i}" for i in range(3_000)]
    assert main_text.with_main_text(pages, finder).count() == len(rows)
    assert main_text.with_main_text(pages.where("false"), finder).count() == 0


def test_best_cut_equals_trying_all():
    parents = [-1, 0, 1, 1, 0, 4, 5]
    for odds in itertools.islice(itertools.product((-2.0, -0.5, 1.0), repeat=6), 0, None, 7):
        odds = [0.0, *odds]
        allowed = [kept for kept in itertools.product((False, True), repeat=6)
                   if all(not k or parents[i] == 0 or kept[parents[i] - 1] for i, k in enumerate(kept, 1))]
        best = max(sum(o for o, k in zip(odds[1:], kept) if k) for kept in allowed)
        kept = main_text.best_cut(parents, odds)
        assert sum(o for o, k in zip(odds[1:], kept[1:]) if k) == best and tuple(kept[1:]) in allowed
