"""Tests for article extraction from synthetic HTML pages."""

import math

import pytest

from barcast.llm import tables
from barcast.llm.html_extraction import (
    extract_articles,
    parse_outlines,
    build_style_tree,
)
from tests.llm.support import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import table, values

FIRST = generate_text(40, 1)
SECOND = generate_text(40, 2)
STANDALONE_PAGES = {
    f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
        <header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We count.</div>
        <main><article><header><h1>A &amp; B</h1></header><p>One <b>bold<br>line&nbsp;\n too<p>{FIRST}</p>
        <div class="adSlot">Buy</div><p hidden>Unseen</p><ul><li>x<li>y <a href="/z">z</a></ul><form>Name</form>
        <section id="comments"><article><p>{SECOND * 3}</p></article></section></article></main>
        <aside>More</aside><footer>&copy; Site""": f"A & B\n\nOne bold line too\n\n{FIRST}\n\nx\n\ny z",
    f"<form><div class='menu'>Menu</div><div><h1>Title</h1><p>{FIRST}</div></form>": f"Title\n\n{FIRST}",
    f"<div><h1>Title</h1><p>{FIRST}</div><div><p>A reader: {generate_text(30, 3)}</div>": f"Title\n\n{FIRST}",
    f"<div><div><h1>Title</h1></div><p>{FIRST}</div>": f"Title\n\n{FIRST}",
    f"<table><tr><td><a href=a>Link</a><td><p>{FIRST}<p>{SECOND}<tr><td>Small print</table>": f"{FIRST}\n\n{SECOND}",
    f"<article><table><tr><th>k<td>1</table><p>{LONG_TEXT}</article>": f"k\n\n1\n\n{LONG_TEXT}",
    f"{'<div>' * 3000}deep": "deep",
    "<![odd]><p>1 < 2 &#x1F600;</b></div></p><a hre": "1 < 2 😀",
    "<nav>Only</nav><footer>furniture</footer>": "",
    f"no markup &#{'9' * 5000};": "no markup \N{REPLACEMENT CHARACTER}",
    "": "",
    None: "",
}


def make_pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )


def make_non_semantic_pages(host, num_pages):
    """Return rows and expected articles for pages with no semantic hints and more boilerplate than article text."""
    articles = [
        f"{generate_text(30, n)}\n\nAll rights reserved." for n in range(num_pages)
    ]
    template = f"<div><h1>The site</h1></div><div>{{}}</div><div>{generate_text(200, 77)}</div>"
    html = [
        template.format("".join(f"<p>{block}</p>" for block in text.split("\n\n")))
        for text in articles
    ]
    return [(n, f"https://{host}/{n}", html[n]) for n in range(num_pages)], articles


@pytest.mark.parametrize(
    "broadcast_values",
    [tables.MAX_BROADCAST_VALUES, 0],
    ids=["broadcast", "salted join"],
)
def test_entropy_separates_boilerplate_from_articles_despite_duplicate_pages(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", broadcast_values)
    rows, articles = make_non_semantic_pages("news.example", 8)
    duplicate_rows = [(100 + n, *rows[0][1:]) for n in range(50)]
    assert values(
        extract_articles(make_pages(spark, rows + duplicate_rows)), "page_id", "text"
    ) == [
        *enumerate(articles),
        *((100 + n, articles[0]) for n in range(50)),
    ]


def test_separates_article_from_boilerplate_after_many_similar_siblings(spark):
    rows, articles = make_non_semantic_pages("news.example", 8)
    menus = "".join(f"<div>Menu {n}</div>" for n in range(12))
    rows_with_menus = [(page_id, url, menus + html) for page_id, url, html in rows]
    assert values(
        extract_articles(make_pages(spark, rows_with_menus)), "page_id", "text"
    ) == [*enumerate(articles)]


def test_importance_reflects_content_entropy(spark):
    style_tree_df = build_style_tree(
        parse_outlines(make_pages(spark, make_non_semantic_pages("news.example", 8)[0]))
    )
    *_, article, boilerplate = values(
        style_tree_df, "mean_chars", "pages", "importance"
    )
    assert boilerplate[1:] == (8, pytest.approx(0.9 * (1 - math.log(8) / math.log(10))))
    assert article[2] > 0.85


def test_handles_standalone_edge_case_and_malformed_pages(spark):
    rows = [
        (n, f"http://site{n}.example/", html) for n, html in enumerate(STANDALONE_PAGES)
    ]
    edge_case_rows = [
        (None, None, "<p>no host"),
        (50, "http://[", "<p>bad host"),
        rows[0],
    ]
    expected = [
        *enumerate(STANDALONE_PAGES.values()),
        (50, "bad host"),
        (None, "no host"),
    ]
    assert values(
        extract_articles(make_pages(spark, rows + edge_case_rows)), "page_id", "text"
    ) == [expected[0], *expected]


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(make_pages(spark, [])).collect() == []
