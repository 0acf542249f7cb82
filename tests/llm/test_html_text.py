"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.corpus import (
    collect_by_id,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm.html_text import main_text, with_main_text

FIRST = generate_text(60, seed=1)
SECOND = generate_text(50, seed=2)
REMARK = generate_text(150, seed=3)
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}<p>Short.</p><ul><li>Item</ul><p>{SECOND}</p><p>End.</p>"
)
EXPECTED_TEXT = "\n\n".join(["Title", FIRST, "Short.", "Item", SECOND, "End."])
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(30))


@pytest.mark.parametrize(
    "body",
    [
        f"<nav>{MENU_HTML}</nav><div class=ad>{REMARK}</div><article>{ARTICLE_HTML}</article><footer>(c)",
        f"<div>Site name</div><ul>{MENU_HTML}</ul><div>Buy now</div><div>{ARTICLE_HTML}</div><div>Imprint",
        f'<div class="has-sidebar"><div>{ARTICLE_HTML}</div></div><div id="userComments"><p>{REMARK}',
        f"<main><article>{ARTICLE_HTML}<section class=comments><article>{REMARK}</article></section>",
        f"<article>{ARTICLE_HTML}</article><div><p>{REMARK}</p></div><aside><article>{REMARK}</aside>",
        f"<article>{ARTICLE_HTML}<ul>{MENU_HTML}</ul></article>",
        f"<form><header><h1>Site</h1></header><div>{ARTICLE_HTML}</div></form>",
        f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td>Buy now</table>",
        "<div>"
        + ARTICLE_HTML.replace(
            "<ul>", '<div class="promo-box"><div><p>Buy</div></div><ul>'
        ),
        f"<article>{ARTICLE_HTML}<p hidden>x".replace(
            "<h1>Title</h1>", "<header><h1>Title</h1></header>"
        ),
    ],
)
def test_extracts_full_article_without_boilerplate(body):
    head = '<head><title>Site</title><style>p{}</style><script>let a = "</p>";</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body><!-- <p>x</p> -->{body}")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "page",
    [
        f'<X>{ARTICLE_HTML}<section id="discussion"><p>{REMARK}</section><p id="side-effects">None.</X>',
        f'<div class="content-sidebar-wrap"><X>{ARTICLE_HTML}</X><div class="sidebar">{{}}</div></div>',
        "<X>"
        + "".join(
            f"<div><p>{t}</p></div>" for t in ("A", FIRST, "Short.", "B", SECOND, "C")
        ),
        f"<X>{ARTICLE_HTML}<ul>{MENU_HTML}</ul><p>That is all.</p></X>",
        f"<X><div>{ARTICLE_HTML}</div><div><p>A<p>B</div><div><p>{SECOND}<p>C</div></X>",
    ],
)
def test_keeps_all_blocks_within_content_boundaries_for_any_container_tag(page, tag):
    blocks = [text for text in re.split("<[^>]*>", page.format("")) if text]
    assert main_text(page.format(REMARK).replace("X>", f"{tag}>")) == "\n\n".join(
        blocks
    )


def test_surge_thresholds_also_apply_to_pages_with_article_tags():
    page = f"<article>{ARTICLE_HTML}</article><article><h1>Next</h1><p>{generate_text(9)}</p></article>"
    assert main_text(page) == EXPECTED_TEXT
    assert main_text(page, surge_chars=10, surge_share=0.01).endswith(generate_text(9))


def test_teaser_in_article_tag_does_not_replace_main_content():
    teaser = "<article><h1>Also today</h1><p>{}</p></article>"
    assert (
        main_text(f"{teaser.format('Read on.')}<div>{ARTICLE_HTML}</div>")
        == EXPECTED_TEXT
    )
    assert EXPECTED_TEXT in main_text(
        f"{teaser.format(generate_text(70))}<div>{ARTICLE_HTML}</div>"
    )


def test_keeps_short_article_containing_the_only_title_alongside_longer_text():
    page = f"<article><h1>Title</h1><p>Short.</p></article><div><p>{REMARK}</p></div>"
    assert main_text(page) == f"Title\n\nShort.\n\n{REMARK}"


def test_decodes_entities_and_normalizes_whitespace_within_blocks():
    html = '<p title="a>b"> a&amp;b\n &lt;i&gt;<b>c</b>&nbsp;&#233; 1 < 2<br>d<br> <br>e</p>'
    assert main_text(html) == "a&b <i>c é 1 < 2 d\n\ne"


def test_keeps_tied_blocks_and_returns_empty_for_boilerplate_only_pages():
    page = (
        f"<div><p>{FIRST}</p></div><div><p>Buy now</p></div><div><p>{FIRST}</p></div>"
    )
    assert main_text(page) == f"{FIRST}\n\n{FIRST}"
    assert main_text(f"<ul>{MENU_HTML}</ul><footer>{REMARK}</footer>") == ""
    assert (
        main_text(f'<div class="ad">{FIRST}</div><div id="comments">{REMARK * 9}</div>')
        == ""
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{ARTICLE_HTML}</div><div><h2>Comments</h2><div><h4>Kim</h4><p>{REMARK}</div></div>",
        f"<article>{ARTICLE_HTML}<section><h3>12 Responses</h3><p>{REMARK}</section></article>",
        f"<div>{ARTICLE_HTML}<h2>Comments (2)</h2><p>{REMARK}<h2>Leave a reply</h2><p>{REMARK}</div>",
    ],
)
def test_drops_comment_sections_identified_only_by_heading(page):
    assert main_text(page) == EXPECTED_TEXT


def test_does_not_truncate_article_about_comments_or_with_comment_count():
    about_comments_html = (
        f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>{REMARK}</article>"
    )
    assert main_text(about_comments_html) == f"{EXPECTED_TEXT}\n\nComments\n\n{REMARK}"
    comment_count_html = (
        f"<article><h1>Title</h1><h4>3 comments</h4><p>{FIRST}<p>{SECOND}</article>"
    )
    assert main_text(comment_count_html).endswith(f"{FIRST}\n\n{SECOND}")
    assert main_text(f"<div><p>{FIRST}</div>{comment_count_html}").endswith(
        f"{FIRST}\n\n{SECOND}"
    )


def test_malformed_html_yields_trimmed_non_empty_blocks():
    tags = "<p> </p> <div> </div> <b> </b> <li> <td> <nav> <main> <![x <!-- < > & <svg> </svg> a"

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.sampled_from([*tags.split(), " "])).map("".join))
    def check(html):
        text = main_text(html)
        blocks = text.split("\n\n") if text else []
        assert all(block == " ".join(block.split()) != "" for block in blocks)

    check()


def test_with_main_text_handles_edge_case_rows(spark):
    rows = make_edge_case_rows("plain")
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", rows), "text", "n_chars"
    )
    expected_texts = {page_id: " ".join((html or "").split()) for page_id, html in rows}
    actual = collect_by_id(with_main_text(pages_df), "text", "n_chars")
    assert actual == {
        page_id: (text, len(text)) for page_id, text in expected_texts.items()
    }
