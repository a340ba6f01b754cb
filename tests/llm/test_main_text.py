"""Tests that main text extraction keeps the full article and drops boilerplate, on synthetic pages."""

import html
import re

import numpy as np
import pandas as pd
import pytest

from legwork.llm.main_text import find_dense_line_ranges, extract_main_text, main_text
from tests.llm.samples import with_conflicting_columns
from tests.support import make_dataframe

LONG_PARAGRAPH = (
    "The river rose through the night and by morning the low fields were a lake. " * 2
    + "End."
)

BOILERPLATE_HTML = f"""
<header><h1>Daily Example</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">{LONG_PARAGRAPH}</div><div id="leftSidebar"><p>{LONG_PARAGRAPH}</div>
<script>var tag = "</p><p>" + "{LONG_PARAGRAPH}";</script><style>p {{ margin: 0 }}</style><!-- {LONG_PARAGRAPH} -->
<form><label>{LONG_PARAGRAPH}</label></form><p hidden>{LONG_PARAGRAPH}</p>
<section class="comments"><article>{LONG_PARAGRAPH}</article></section><footer>{LONG_PARAGRAPH}</footer>
"""


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_extracts_article_with_or_without_semantic_tags(container):
    article = f"""<h1>Flood</h1><p><b>{LONG_PARAGRAPH}<br><p>Fish &amp; chips&nbsp;&#233;&lt;p&gt;
        wer<i>e</i> <a href="?a>b">sold</a>.<p class="ad">Buy now<p>No.<ul><li>One<li>Two</ul>"""
    page = f"""<title>Flood</title><body class="has-sidebar">{BOILERPLATE_HTML}<div>Sign in</div>
        <{container}>{article}</{container}><div>Page 1 of 2</div>{BOILERPLATE_HTML}"""
    expected_lines = [
        "Flood",
        LONG_PARAGRAPH,
        "Fish & chips é<p> were sold.",
        "No.",
        "One",
        "Two",
    ]
    assert main_text(page) == "\n".join(expected_lines)


def test_falls_back_to_text_and_link_density():
    links = "".join(
        f'<li><a href="/{n}">Another story with a long title</a>' for n in range(30)
    )
    page = f"<div><ul>{links}</ul></div><div><p>{LONG_PARAGRAPH}</div><div>Print</div><div><p>{LONG_PARAGRAPH}</div>"
    assert main_text(page) == f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"


def test_accuracy_on_realistic_pages_with_and_without_semantic_tags(data_root):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = pd.read_parquet(data_root / "sf0.01" / "pages.parquet").html
    non_semantic_pages = pages.str.replace(
        "<(/?)(?:article|nav|footer|div).*?>", r"<\1div>", regex=True
    )
    expected = pages.map(extract_article_text)
    assert (pages.map(main_text) == expected).all()
    assert (non_semantic_pages.map(main_text) == expected).mean() >= 0.95


def test_inline_ad_does_not_truncate_article_element():
    page = f"<article><header><h1>A</h1></header><p>{LONG_PARAGRAPH}</p><div class=ad>x</div><p>B</article>"
    assert main_text(page) == f"A\n{LONG_PARAGRAPH}\nB"


def test_keeps_heading_with_boilerplate_like_id():
    page = f'<article><p>{LONG_PARAGRAPH}<h2 id="related-work">Related work</h2><h2 class=ad>Buy</h2>'
    assert main_text(page) == f"{LONG_PARAGRAPH}\nRelated work"


def test_extracts_article_nested_in_form():
    page = f"<form><label>{LONG_PARAGRAPH}</label><article><p>{LONG_PARAGRAPH}<form>Vote</form></article></form>"
    assert main_text(page) == LONG_PARAGRAPH


def test_dense_line_ranges_span_from_density_rise_to_drop():
    lengths = np.array([9, 0, 0, 5, 70, 60, 0, 4, 0, 0, 50, 0, 0, 200])
    assert find_dense_line_ranges(lengths, block_lines=2, surge_chars=120) == [
        (3, 8),
        (13, 14),
    ]
    assert find_dense_line_ranges(lengths[:4], block_lines=2, surge_chars=120) == [
        (0, 1)
    ]


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        BOILERPLATE_HTML: "",
        "just 🛫 text": "just 🛫 text",
        "</div></p><![odd]><p>a < b<script>never closed": "a < b",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{LONG_PARAGRAPH}" * 20_000: "\n".join([LONG_PARAGRAPH] * 20_000),
    }
    records = [(None, None, page) for page in [*expected_by_page, ""]]
    pages = with_conflicting_columns(
        make_dataframe(spark, records, "page_id long, url string, html string")
    )

    actual = extract_main_text(
        pages.selectExpr("*", "1 AS text", "2 AS n_chars")
    ).collect()

    assert actual == [
        (None, None, text, len(text)) for text in [*expected_by_page.values(), ""]
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
