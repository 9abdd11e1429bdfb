"""Tests for main text extraction on synthetic pages with and without semantic markup."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightledger.llm.main_text import extract_content_blocks, extract_main_text
from nightledger.llm.reports import page_texts
from tests.compare import assert_same_rows
from tests.llm.corpus import create_test_df

PROSE = " ".join(
    [
        "The keeper of the inn is at the door, and it is open to all who come by the road."
    ]
    * 3
)
LINKS = "<div><a href=/>Home</a> | <a href=/news>News of the week</a></div>"
KEYWORDS = "rooms breakfast sauna garden parking offers vouchers weddings seminars hiking cycling"
FRAGMENTS = [
    *"<>/=\"'&#; a1",
    "<p",
    "</p>",
    "<a ",
    "<li>",
    "<!--",
    "<script>",
    "<nav>",
    "</div>",
]

PAGES = {
    "short blocks inherit from both neighbours": (
        f"{LINKS}<div>Log in</div>{LINKS}<h2>Title</h2><div>{PROSE}</div><div>Yes.</div><div>{PROSE}</div>"
        f"<div>Print</div>{LINKS}<div>{KEYWORDS}</div><div>&copy; {PROSE}</div>",
        ["Title", PROSE, "Yes.", PROSE],
    ),
    "likely prose needs a good neighbour": (
        f"<div>{PROSE[:90]}</div>{LINKS}<div>{PROSE}</div><div>{PROSE[:99]}</div>",
        [PROSE, PROSE[:99]],
    ),
    "boilerplate goes even if it reads like prose": (
        f'<header>{PROSE}</header><div class="cookieNotice">{PROSE}</div><div class="has-sidebar"><p>{PROSE}</p>'
        f'<aside>{PROSE}</aside><form><p>{PROSE}</form><div id="comments"><p>{PROSE}</div></div><footer>{PROSE}',
        [PROSE],
    ),
    "a marked article keeps all but its own boilerplate": (
        f"<p>{PROSE}</p><article><header><h1>Title</h1><p>By someone</p></header><p>{KEYWORDS}</p>{LINKS}"
        f'<p class=ad>Buy<p>Short.<div class="ad">Buy</div><p>Also short.<p hidden>Unseen</p>'
        f"<article><p>{PROSE}</article></article>",
        [PROSE, "Title", KEYWORDS, "Short.", "Also short."],
    ),
    "a long teaser does not replace the story": (
        f"<article>{PROSE[:99]}</article>{LINKS}<h1>Title</h1><div>{PROSE}</div>",
        [PROSE[:99], "Title", PROSE],
    ),
    "a teaser does not replace a story of short paragraphs": (
        f"<article>{PROSE} {PROSE}</article>{LINKS}<p>{PROSE[:90]}<p>Yes.<p>{PROSE[:99]}<p>{PROSE[:90]}",
        [f"{PROSE} {PROSE}", PROSE[:90], "Yes.", PROSE[:99], PROSE[:90]],
    ),
    "an article lends nothing to the blocks around it": (
        f"<main><p>Log in</p><article>{PROSE}</article><p>{KEYWORDS}</p><div>{KEYWORDS * 3}</div></main>",
        [PROSE],
    ),
    "stop words decide between the links of an article": (
        f"<article>{LINKS}<div>{PROSE}</div>{LINKS}<div>{KEYWORDS * 3}</div>{LINKS}</article>",
        [PROSE],
    ),
    "paragraphs without known stop words": (
        f"{LINKS}<p>{KEYWORDS}<p>{KEYWORDS}!{LINKS}",
        [KEYWORDS, f"{KEYWORDS}!"],
    ),
    "a teaser is not the article": (
        f"<article>Next</article>{LINKS}<div>{PROSE}</div>",
        [PROSE],
    ),
    "markup, scripts and references": (
        '<TITLE>No</TITLE><main><script>a="</p><p>no"</script><style>p{}</style><!-- <p>no -->'
        '<p title="a>b">f<b>in</b>e &amp;lt;\n\t&#x1F600; 1 < 2<br>next&#99999999999;</p><p>cut <a href="',
        ["fine &lt; 😀 1 < 2 next\ufffd", "cut"],
    ),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_content_blocks(case):
    page, expected = PAGES[case]
    assert extract_content_blocks(page) == expected


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_nonempty_whitespace_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_content_blocks("<article>" + "".join(fragments))
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a b='", "<!--", "<script ", "</p>", "<p>x<b>", "&#1", "<", "1"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_content_blocks("&#" + unit * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<p>😀 word" * 100_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<nav>menu"),
        (3, "u", long_page),
        *[(4, "u", PROSE)] * 2,
    ]
    expected_texts = ["", "", "", " ".join(["😀 word"] * 100_000), PROSE, PROSE]
    schema = "page_id long, url string, html string"
    expected = [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    assert_same_rows(extract_main_text(create_test_df(spark, rows, schema)), expected)
    assert extract_main_text(create_test_df(spark, [], schema)).isEmpty()


def test_report_matches_article_text_of_every_page(spark, medium):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        page_texts(spark, medium),
        map(build_expected_row, pq.read_table(f"{medium}/pages.parquet").to_pylist()),
    )
