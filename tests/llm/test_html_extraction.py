"""Tests for HTML text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendwheel.llm import queries
from lendwheel.llm.html_extraction import extract_main_text, build_site_style_tree
from lendwheel.llm.page_pruning import main_text
from lendwheel.llm.page_tree import PageTree
from tests.llm.support import generate_text, table, sort_rows, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = generate_text(40, 1)
HTML_FRAGMENTS = [
    *"<>/=\"' &x",
    "<p>",
    "<li>",
    "<div",
    "</div>",
    "<h1>",
    "<article>",
    "<nav>",
]
SINGLE_PAGE_CASES = {
    "plain &amp; <i>si</i>mple&#33; 1 < 2": "plain & simple! 1 < 2",
    "<p>one<p>two<br>three</p>\n\t<ul><li>four<li>five</ul>six": "one two three four five six",
    "<title>T</title><script>a='</p>'</SCRIPT><!-- <p>x --><p title='a>b'>y</b></div><style>z": "y",
    "<header><h1>Site</h1></header><nav>Menu</nav><main><article><header><h1>Head</h1></header>"
    "<p>Body <a href=x>link</a> text<span class='ad'>Buy</span></p>"
    "<form>Mail <button>Go</button></form>"
    "<section id=comments><article>Nice</article></section></article><aside>More</aside></main>"
    "<div class='cookie-notice'>OK?</div><footer>Foot</footer>": "Head Body link text",
    f"<form><div class='layout sidebar-left'><div class=a><h1>Head</h1><p>{ARTICLE_TEXT}</p></div>"
    "<div class=b><p>A reader's remark</p></div><div hidden>x</div></div></form>": f"Head {ARTICLE_TEXT}",
    f"<div><a href=1>Home</a> | <a href=2>News</a></div><div>{ARTICLE_TEXT}</div>": ARTICLE_TEXT,
    f"<div><h1>Head</h1>{ARTICLE_TEXT}</div><div>{'<div>I agree</div>' * 99}</div>": f"Head {ARTICLE_TEXT}",
    f"<section><h1>Head</h1>{ARTICLE_TEXT}</section><section>End</section>": f"Head {ARTICLE_TEXT} End",
    "<article><h1></h1></article><div class=ad>Buy</div>": "",
    "<div>" * 20_000 + "deep &#" + "1" * 5_000: "deep \ufffd",
}


def make_non_semantic_page(article, page_number):
    """Build a templated page with no semantic markup to separate content from boilerplate."""
    return (
        f"<div><div>Home News About</div><div>Page {page_number} of our fine site</div></div>"
        f"<div><div><p>{article}</p><p>Thanks for reading.</p></div>"
        f"<div>{generate_text(80, page_number % 2)}</div></div>"
        "<div>All rights reserved</div>"
    )


@pytest.mark.parametrize("page", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_main_text_from_single_page(page):
    assert (
        main_text(PageTree(page, "host"), {}, 0.5, trust_markup=True)
        == SINGLE_PAGE_CASES[page]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text(PageTree("".join(fragments), "host"), {}, 0.5, trust_markup=True)
    assert text == " ".join(text.split())


@pytest.mark.parametrize("trust_markup", [True, False])
def test_entropy_alone_removes_host_boilerplate(spark, trust_markup):
    articles = [generate_text(30, seed) for seed in range(10, 30)]
    rows = [
        (i, f"https://A.example/{i}", make_non_semantic_page(articles[i], i))
        for i in range(20)
    ]
    rows += [(0, f"http://a.example:80/?copy={i}", rows[0][2]) for i in range(200)]
    rows += [(99, "http://b.example", "<div>All rights reserved</div>")]
    result = extract_main_text(
        table(spark, rows, PAGES_SCHEMA), trust_markup=trust_markup
    ).collect()
    expected = {
        (i, f"{article} Thanks for reading.") for i, article in enumerate(articles)
    }
    assert {(row.page_id, row.text) for row in result} == expected | {
        (99, "All rights reserved")
    }
    assert len(result) == len(rows)


def test_site_style_tree_statistics(spark):
    bodies = ["<p>a", "<p>b", "<p>c<p>d", "<p>e<p>f"]
    rows = [
        (i, "http://x.example", f"<div>same</div>{body}")
        for i, body in enumerate(bodies)
    ]
    template, body = sorted(
        row[1:]
        for row in build_site_style_tree(table(spark, rows, PAGES_SCHEMA)).collect()
    )
    assert template == pytest.approx((4, 1, 0, math.log(4)))
    assert body == pytest.approx((4, 2, math.log(2), 0))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(50_000, 1)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, None, "<p>x"),
        (2, None, "<p>x"),
        (3, "::", long_text),
    ]
    result_df = extract_main_text(
        add_conflicting_columns(
            table(spark, rows, PAGES_SCHEMA), "page", "text", "_page"
        )
    )
    expected = [(None, ""), (1, ""), (2, "x"), (2, "x"), (3, long_text)]
    assert sort_rows(result_df.select("page_id", "text").collect()) == sort_rows(
        expected
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_exact_article_text_from_sample_data(spark, medium_data):
    expected = []
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, medium_data).collect()) == sorted(expected)
