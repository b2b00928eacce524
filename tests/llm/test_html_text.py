"""Test main text extraction on several synthetic HTML layouts and on the sample pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm.html_text import extract_main_text, extract_page_text
from linetally.llm.queries import html_extraction, read_corpus_table
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = " ".join(
    ["The river rose in the night and it was over the bridge by dawn."] * 3
)
SECOND_PARAGRAPH = " ".join(
    ["Most of the town had left for the hills with all they could carry."] * 3
)
UNRELATED_PARAGRAPH = " ".join(
    ["This is one of the things that we have to say to you as a reader."] * 3
)
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>News and weather</a></ul>"
BODY_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>It rained.<p>{SECOND_PARAGRAPH}</p>"
HTML_FRAGMENTS = "< </ > <p> </p> <a <li> <![x <!-- & &#0; </div> <svg/> x".split()
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} It rained. {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><nav>{NAV_LINKS_HTML}</nav><article>{BODY_HTML}</article><footer>{UNRELATED_PARAGRAPH}</footer>",
        f"<header><h1>Site</h1></header><main>{BODY_HTML}<aside>{UNRELATED_PARAGRAPH}</aside></main><p>{UNRELATED_PARAGRAPH}",
        f"<div class=cookieBanner>{UNRELATED_PARAGRAPH}</div><div>{BODY_HTML}</div><div id=comments>{UNRELATED_PARAGRAPH * 9}</div>",
        f"<div>Welcome</div>{NAV_LINKS_HTML}<div>{BODY_HTML}</div>{NAV_LINKS_HTML}<div>All rights reserved.</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td>Page 1 of 1</table>",
        f"<form><div class=sidebar-left><article>{BODY_HTML}</article></div><input></form>",
        f"<main><article>{BODY_HTML}</article><article><p>{UNRELATED_PARAGRAPH * 9}</article></main>",
        f"<body class=sidebar><article class='post tag-social'>{BODY_HTML}<p>Share:{NAV_LINKS_HTML}</article>",
        f"<article><header>{BODY_HTML.replace('</h1>', '</h1><p>By A. Writer</header>')}</article>",
        f"<article>{BODY_HTML}<script>a='</p>x'</script><p hidden>{UNRELATED_PARAGRAPH}</p><!-- {UNRELATED_PARAGRAPH} -->",
        f"<article>{BODY_HTML.replace('<p>It', f'<div class=ad>{UNRELATED_PARAGRAPH}</div><p>It')}</article>",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_short_block_inherits_label_from_nearest_classified_neighbours():
    page = f"<div><p>{FIRST_PARAGRAPH}<p>kept<p>too<p>{SECOND_PARAGRAPH}{NAV_LINKS_HTML}<p>Dropped.</p>{NAV_LINKS_HTML}<p>{FIRST_PARAGRAPH}</div>"
    assert (
        extract_page_text(page)
        == f"{FIRST_PARAGRAPH} kept too {SECOND_PARAGRAPH} {FIRST_PARAGRAPH}"
    )


def test_stop_words_distinguish_prose_from_keyword_lists():
    keywords = "cheap flights hotels insurance loans casino " * 5
    page = f"<div>{BODY_HTML}</div><div><p>{keywords}</div><div><p>{UNRELATED_PARAGRAPH}</div>"
    assert extract_page_text(page) == f"{ARTICLE_TEXT} {UNRELATED_PARAGRAPH}"


def test_decodes_entities_collapses_whitespace_and_strips_inline_tags():
    page = "<article><p> A&amp;B &lt;i&gt;\n\t&#233;t<b>&eacute;</b><br>and <a href=x>so</a> on"
    assert extract_page_text(page) == "A&B <i> été and so on"


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_cases_return_non_null_text_and_preserve_extra_columns(spark):
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        "😀",
        "😀",
        "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 5000,
    ]
    rows = extract_main_text(
        table(spark, [(None, None, page) for page in pages], PAGES_SCHEMA)
    ).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        "😀",
        "😀",
        " ".join([FIRST_PARAGRAPH] * 5000),
    ]
    assert all((row.n_chars, row.row) == (len(row.text), "own row") for row in rows)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_extracts_article_text_from_each_sample_page(spark, sample_dir):
    expected = {}
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert (
        dict(html_extraction(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
