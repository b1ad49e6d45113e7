"""Main text of invented pages of several layouts."""

from __future__ import annotations

import itertools
import random

import pytest

from egress.llm import main_text

WEIGHTS = main_text.weigh({})
TEXT = "A title\nFirst words, <then> more & more.\nLast."
BODY = "<h1>A  title</h1><p>First\n <b>words</b>, &lt;then&gt; more &amp;&#32;more.<p>Last.</p>"
AROUND = (
    "<!doctype html><html><head><title>No</title><style>p{{margin:0}}</style><script>var a='</p><p>no';</script></head>"
    "<body class='has-sidebar'><header>Site name</header><nav><ul><li><a href=/>Home</a></li></ul></nav>"
    "<div class='cookie-notice'>We use cookies <button>Fine</button></div>{}"
    "<div id=comments><p>" + "I read this with great interest and would like to say so. " * 9 + "</p></div>"
    "<aside>More to read</aside><footer>&copy; Owner</footer></body></html>"
)


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{}</article>",
        "<div class=post><div class='body'>{}</div></div>",
        "<main><!-- <p>old</p> --><div class=ad>Buy this</div>{}<form><label>Search</label></form></main>",
        "<table><tr><td>{}</table>",
    ],
)
def test_text_of_layouts(layout):
    assert main_text.main_text(AROUND.format(layout.format(BODY)), WEIGHTS) == TEXT


def test_advert_inside_a_text_does_not_cut_it():
    page = "<article><p>One two three.</p><div class='advert'><p>Buy now!</p></div><ul><li>four<li>five</ul></article>"
    assert main_text.main_text(page, WEIGHTS) == "One two three.\nfour\nfive"


def test_odd_pages():
    # Made-up broken markup.
    pages = {None: "", "": "", "<div": "<div", "a < b": "a < b", "<script>never closed": "", "<p>x<!-- open": "x", "<nav>only</nav>": ""}
    assert {page: main_text.main_text(page, WEIGHTS) for page in pages} == pages


def test_best_stretch_matches_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        begin, end = main_text.best_stretch(scores)
        best = max((sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)), default=0)
        assert sum(scores[begin:end]) == max(best, 0)


def test_weights_follow_the_labelled_pages(spark):
    page = "<body><section><p>outside words</p></section><article><h2>Title</h2><p>inside</p></article></body>"
    pages = spark.createDataFrame([(page,)] * 500 + [("<p>unlabelled</p>",), (None,)], "html string")
    learned = main_text.learn_weights(pages)
    assert learned["<section"] < WEIGHTS["<section"] < 0 and learned["h2"] > WEIGHTS["h2"] > 0
    assert main_text.learn_weights(pages.limit(0)) == WEIGHTS


def test_frame_keeps_rows_and_columns(spark):
    rows = [(1, AROUND.format(f"<article>{BODY}</article>"), "x"), (1, None, None), (None, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, Content string")
    found = main_text.extract_text(pages, into="main").collect()
    assert [(r["page_id"], r["main"]["text"], r["main"]["n_chars"]) for r in found] == [(1, TEXT, len(TEXT)), (1, "", 0), (None, "", 0)]
    assert main_text.extract_text(pages.limit(0), into="main").count() == 0
