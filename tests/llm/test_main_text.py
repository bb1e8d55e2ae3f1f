"""Main text of made-up pages, and minimum cuts against all labellings."""

import random
from itertools import product

import pytest

from wordmill.llm.main_text import cheapest_labels, extract_text, learn_readings, main_text, page_blocks, page_texts

LONG = "This sentence of the article is long enough to read like running text."
PAGE = f"""<!doctype html><html><head><title>Title &amp; site</title><style>p{{}}</style>
<script>var x = "</p><p>not text</p>";</script></head><body class="article page">
<header><a href="/">Logo</a> <p>Welcome to the site of many fine words, dear reader.</p></header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice"><p>{LONG} We use cookies.</p><button>Fine</button></div>
<main><h1>The&nbsp;headline</h1>
<p>First &lt;b&gt; &#233;l&eacute;ment,
   over <b>two</b>&#x20;lines.<p>{LONG}<br>Broken line.
<div class='ad'>Buy now! {LONG}</div>
<ul><li>One point.</li><li>Another <a href="x > y">linked</a> point here.</li></ul>
<form action="/s"><label>Your name please</label><input name=q></form>
<!-- <p>{LONG}</p> --><p hidden>{LONG}</p><p>Short end.</p></main>
<aside><p>{LONG}</p></aside>
<section id="comments"><div class="comment"><p>{LONG} I agree.</p></div></section>
<footer>&copy; 2024 {LONG}</footer></body></html>"""


def test_article_alone_stays():
    assert main_text(PAGE).split("\n") == [
        "The headline",
        "First <b> élément, over two lines.",
        f"{LONG} Broken line.",
        "One point.",
        "Another linked point here.",
        "Short end.",
    ]


def test_page_without_semantic_elements():
    menu = "".join(f'<div><a href="/{i}">Topic {i}</a></div>' for i in range(8))
    text = "".join(f"<div>{LONG}</div><div>Yes.</div>" for _ in range(3))
    assert main_text(f"<body><div>{menu}</div><div>{text}</div><div>{menu}</div>") == "\n".join([LONG, "Yes."] * 3)


def test_cut_is_cheapest():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randrange(1, 8)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda labels: sum(abs(s) for s, k in zip(scores, labels) if (s > 0) != k) + sum(w for a, b, w in edges if labels[a] != labels[b])
        assert cost(cheapest_labels(scores, edges)) <= min(map(cost, product([False, True], repeat=n))) + 1e-9


def test_rows(spark, scratch_dir):
    rows = [(1, "u", PAGE, 5), (1, "u", PAGE, 5), (2, None, None, 1), (None, "v", "", 1), (3, "w", "<p " * 20000, 1), (4, "x", "plain words, no element around them at all, but enough of them.", 1)]
    rows += [(5, "y", "<article><p>" + "word " * 100000 + "</article>", 1), (6, "z", '<a href="' + "<p>'" * 30000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = extract_text(pages).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    texts = {r.page_id: r.text for r in got}
    assert texts[2] == texts[None] == "" and texts[4].startswith("plain") and len(texts[5]) == 499_999
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    assert page_texts(spark, scratch_dir).columns == ["page_id", "url", "text", "n_chars"]
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-comments", "tag-search", "with-footer", "share-count-3"])
@pytest.mark.parametrize("tag", ["article", "div", "main"])
def test_layout_names_keep_the_article(name, tag):
    text = "This sentence is long enough to be read as a part of the article."
    comments = f"<section class='comments'><article class='comment'>{'A reader says something here. ' * 3}</article></section>"
    page = f"<body class='{name}'><nav>Home</nav><{tag} class='{name}'><p>{text}</p><p>{text * 5}</p></{tag}>{comments}<footer>Contact</footer>"
    assert main_text(page) == f"{text}\n{text * 5}"


def test_neighbours_settle_unclear_blocks():
    """A short heading reads like boilerplate alone; the cut keeps it with the text around it."""
    text = "This sentence is long enough to be read as a part of the article."
    page = f"<div><p>{text}</p><h2>Next steps</h2><p>{text}</p></div><div><a href='/'>Next steps</a></div>"
    assert [score > 0 for _, score, _ in page_blocks(page)] == [True, False, True, False]
    assert main_text(page) == f"{text}\nNext steps\n{text}"


def test_costs_are_learnt_from_marked_pages(spark):
    """Recipes consist of short lines, which the general rule takes for a menu. Pages that mark
    their article teach that such lines are content here; pages of plain divisions profit."""
    lines = ["Two fresh eggs", "One cup flour", "A little salt"]
    recipe = "".join(f"<p>{line}</p>" for line in lines)
    marked = f"<article>{recipe}</article><aside><p>{LONG * 9}</p></aside><nav><a href='/'>All our recipes</a></nav>"
    plain = f"<div>{recipe}</div><div><a href='/'>All our recipes</a></div>"
    pages = spark.createDataFrame([(marked,)] * 40 + [(None,), ("",), (plain,)], "html string")
    classifier = learn_readings(pages)
    assert classifier == {(1, False, 0): (0, 120), (1, False, 3): (40, 0), (6, True, 0): (40, 0)}
    assert main_text(plain) == "" and main_text(plain, classifier) == "\n".join(lines)
    assert [r.text for r in extract_text(pages).collect()].count("\n".join(lines)) == 41
    assert learn_readings(pages.limit(0)) == {}


def test_well_written_footers_stay_out():
    """However surely long sentences are content elsewhere, a footer made of them is none."""
    classifier = {(6, True, 0): (0, 10**9)}
    page = f"<article><p>{LONG * 9}</p></article><footer><p>{LONG * 9}</p></footer>"
    assert main_text(page, classifier) == LONG * 9
