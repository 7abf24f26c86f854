"""Main text of small pages, and the minimum cut against all labellings."""

import itertools
import random

import numpy as np

from tablelearn.llm.html_blocks import blocks
from tablelearn.llm.main_text import learn_wording, main_text, main_texts, minimum_cut

# Made-up pages. The first names its parts, the second has bare elements only.
NAMED = """<!DOCTYPE html><html><head><title>Tea &amp; more</title><script>var x = "<p>no</p>";</script>
</head><body class="with-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies. Do you agree?</div>
<article><header><h1>Tea&nbsp;&amp; <i>more</i></h1></header><p>Short.<p>Black   tea<br>is
&lt;old&gt;.<div class=ad>Buy tea!</div><ul><li>Oolong</li><li>Green</ul>
<section id="comments"><p>First! I like this article a lot, thank you.</p></section>
<form><input name=q> Find</form></article><aside>Other posts</aside><footer>&copy; us</footer>"""
BARE = ("<body><div><a href=1>Home</a></div><div><a href=2>News</a></div><div>"
        + "".join(f"<p>This is sentence {k} of the story, and it goes on for a while, as they do.</p>"
                  for k in range(4)) + "</div><div><a href=3>Contact</a></div>")


def test_named_parts():
    assert main_text(NAMED, np.zeros(7)) == \
        "Tea & more\n\nShort.\n\nBlack tea is <old>.\n\nOolong\n\nGreen"


def test_wording_decides_where_markup_says_nothing(spark):
    pages = spark.createDataFrame([(
        "<nav><li><a href=1>Start</a><li><a href=2>About us</a></nav><article><h1>On tea</h1>"
        f"<p>Tea number {k} comes from the south, where it is grown on hills.<p>It is good."
        "</article><footer><a href=3>Imprint</a> and more</footer>",) for k in range(30)],
        "html string")
    text = main_text(BARE, learn_wording(pages))
    assert text.count("sentence") == 4 and "Home" not in text and "Contact" not in text


def test_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randrange(1, 9)
        gains = [rng.choice([-2, -1, -0.5, 0.25, 1, 2]) for _ in range(n)]
        edges = [(a, b, rng.choice([0.5, 1, 3])) for a, b in itertools.combinations(range(n), 2)
                 if rng.random() < 0.5]

        def cost(labels):
            return sum(abs(g) for g, own in zip(gains, labels) if (g > 0) != own) \
                + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(cost(labels) for labels in itertools.product([False, True], repeat=n))
        assert abs(cost(minimum_cut(gains, edges)) - best) < 1e-9


def test_odd_pages(spark):
    pages = ["", None, "plain < text &", "<p", "<!-- open", "<script>x", "<div class='a>b'>quoted</div>",
             "<p>" * 3000 + "deep", "<article>" + "<p>w</p>" * 20_000, "<a b=\"c>d</a> e"]
    rows = [(k, "u", page, 1) for k, page in enumerate(pages)] + [(0, "u", "", 1)]
    got = main_texts(spark.createDataFrame(rows, "page_id int, url string, html string, text int"))
    assert got.dtypes == [("page_id", "int"), ("url", "string"), ("text", "string"),
                          ("n_chars", "bigint")]
    found = {r.page_id: r for r in got.collect()}
    assert len(found) == len(pages) and got.count() == len(rows)
    assert all(r.text is not None and r.n_chars == len(r.text) for r in found.values())
    assert found[0].text == found[1].text == found[4].text == found[5].text == ""
    assert found[8].text == "\n\n".join(["w"] * 20_000)
    assert [b.text for b in blocks(pages[2])] == ["plain < text &"]


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
