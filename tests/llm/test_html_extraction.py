"""Tests for main-text extraction on synthetic HTML pages with known article content."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.html_extraction import extract_main_text, main_text
from fitloom.sources.tables import create_dataframe
from tests.helpers import assert_same_rows

PARAGRAPH_1 = "The river rose overnight, and by morning the lower town, with all its shops, was under water."
PARAGRAPH_2 = "Volunteers came from the hills, bringing boats, blankets and bread."
PARAGRAPH_3 = "By the weekend, the water had gone, and the counting of losses began."
BOILERPLATE_TEXT = (
    "This is long, wordy, rich in commas, and still, for all that, no part of the article at all. "
    * 4
)
LINKS = "".join(
    f'<li><a href="/{i}">A link, with a long title, number {i}</a>' for i in range(9)
)
BODY = f"<p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p><p>{PARAGRAPH_3}</p>"
ARTICLE = f"<h1>Flood</h1>{BODY}"
BOILERPLATE_HTML = f"<p>{BOILERPLATE_TEXT}</p>" * 3

PAGES = {
    "landmarks": f"<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</header><nav><ul>{LINKS}</ul></nav><article>{ARTICLE}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
    "class names": f'<div class="cookie-notice"><p>{BOILERPLATE_TEXT}</div><div id=wrap><div class="post">{ARTICLE}</div>'
    f'<div id="sidebar"><p>{BOILERPLATE_TEXT}</div></div>',
    "no hints": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div><div><ul>{LINKS}</ul></div></div><div>2031</div>",
    "long comments": f'<div>{ARTICLE}</div><section class="comments">'
    + f"<article><p>{BOILERPLATE_TEXT}</article>" * 9,
    "unmarked comments": f"<div><div>{ARTICLE}</div><div>"
    + f"<div><b>A reader</b><p>{BOILERPLATE_TEXT}</div>" * 5,
    "unmarked notice": f"<body><div><p>{PARAGRAPH_2}</div><div>{ARTICLE}</div><div><p>{PARAGRAPH_2}</div>",
    "furniture inside": f'<article><header><h1>Flood</h1></header><p>{PARAGRAPH_1}</p><div class="ad">{BOILERPLATE_TEXT}</div><p>{PARAGRAPH_2}'
    f"<ul>{LINKS}</ul><form><p>{BOILERPLATE_TEXT}</form><p hidden>{BOILERPLATE_TEXT}<p style='display: none'>{BOILERPLATE_TEXT}<p>{PARAGRAPH_3}</article>",
    "split by an advert": f"<div><h1>Flood</h1><div><p>{PARAGRAPH_1}<p>{PARAGRAPH_2}</div><div class=promo>{BOILERPLATE_TEXT}</div>"
    f"<div><p>{PARAGRAPH_3}</div></div>",
    "sections": f"<article><h1>Flood</h1><section><p>{PARAGRAPH_1}<p>{PARAGRAPH_2}</section><section><p>{PARAGRAPH_3}</section></article>",
    "nested parts": f'<body><p>A notice.</p><div><div class="postHeader"><h1>Flood</h1></div><div class=part><div><p>'
    f"{PARAGRAPH_1}</div><p>{PARAGRAPH_2}</div><div class=part><div><p>{PARAGRAPH_3}</div></div><div id=userComments><p>{BOILERPLATE_TEXT}</div></div>",
    "main landmark": f"<div><p>{PARAGRAPH_2}</div><main><div>{ARTICLE}</div></main><p>{BOILERPLATE_TEXT[:90]}",
    "div paragraphs": f"<div><h1>Flood</h1><div>{PARAGRAPH_1}</div><div>{PARAGRAPH_2}</div><div>{PARAGRAPH_3}</div></div><ul>{LINKS}</ul>",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td>Flood<br>{PARAGRAPH_1}<br><br>{PARAGRAPH_2}<br>{PARAGRAPH_3}</table>",
    "form around all": f'<body class="sidebar"><form><nav>{LINKS}</nav><div>{ARTICLE}</div></form>',
    "scripts": f'<title>{BOILERPLATE_TEXT}</title><STYLE>p>b{{}}</STYLE><div title="a>b">{ARTICLE}<!-- <p>{BOILERPLATE_TEXT} -->'
    f'<script>let end = "</div><p>{BOILERPLATE_TEXT}";</script><script>never closed <p>{BOILERPLATE_TEXT}',
    "announced comment": f"<div><div>{ARTICLE}</div><div><h3>1 comment</h3><div><b>A reader</b>{BOILERPLATE_HTML}</div></div>",
    "announced inside": f"<article>{ARTICLE}<section><h2>Comments (3)</h2>{BOILERPLATE_HTML}</section></article>",
    "announced advert": f"<div><h1>Flood</h1><p>{PARAGRAPH_1}<div><i>Advertisement</i><p>{PARAGRAPH_2}</div><p>{PARAGRAPH_2}<p>{PARAGRAPH_3}"
    f"<div aria-label=Advertisement>{PARAGRAPH_1}</div><ins class=adsbygoogle>{PARAGRAPH_1}</ins></div>",
    "articles inside": f"<article>{ARTICLE}<section><article><b>A reader</b>{BOILERPLATE_HTML}</article></section></article>",
    "longer unmarked box": f"<div><article>{ARTICLE}</article><div>{BOILERPLATE_HTML}</div></div>",
    "longer box after main": f"<main>{ARTICLE}</main><div>{BOILERPLATE_HTML}</div>",
    "longer teaser": f"<article>{ARTICLE}</article><article><h2><a href=x>Other</a></h2>{BOILERPLATE_HTML}</article>",
    "headline before article": f"<main><h1>Flood</h1><article>{BODY}</article></main>",
    "headline in its own box": f"<div><div class=t><h1>Flood</h1></div><div class=b>{BODY}</div></div><ul>{LINKS}</ul>",
    "header in a plain box": f"<div><header><h1>Flood</h1></header>{BODY}</div>",
    "wrapper named for its sidebar": f"<div class=content-sidebar-wrap><div class=entry><h2>Flood</h2>{BODY}</div>"
    f"<div class=sidebar>{BOILERPLATE_HTML}</div></div>",
    "post open to comments": f"<div class='post comments-open'>{ARTICLE}</div><div id=comments>{BOILERPLATE_HTML}</div>",
    "post in widget": f"<div class=widget><div class=post><h3>Flood</h3>{BODY}</div></div><div class=widget>{BOILERPLATE_HTML}",
    "pager and copyright": f"<body>{ARTICLE}<p><a href=1>Previous</a> | <a href=2>Next</a><div>© 2031 Example</div>",
}


@pytest.mark.parametrize("page", PAGES.values(), ids=PAGES)
def test_extracts_only_article_text(page):
    assert main_text(page).split("\n") == [
        "Flood",
        PARAGRAPH_1,
        PARAGRAPH_2,
        PARAGRAPH_3,
    ]


def test_decodes_entities_normalizes_whitespace_and_keeps_short_blocks():
    page = f"<div><p> a&amp;b &lt;p&gt;\n\t&#233;&nbsp;un<i>be</i>lievable <a href=x>so</a><p>{PARAGRAPH_1}<ul><li>x<li>y</div>"
    assert main_text(page) == f"a&b <p> é unbelievable so\n{PARAGRAPH_1}\nx\ny"


def test_keeps_content_with_boilerplate_like_attributes_and_headings():
    extra_html = "<h2 id=related-work>Related work</h2><pre>x <i class=comment># y</i></pre><table><tr><th>Comments<td>none"
    assert main_text(f"<article>{ARTICLE}{extra_html}").split("\n")[4:] == [
        "Related work",
        "x # y",
        "Comments",
        "none",
    ]


def test_boilerplate_only_page_returns_empty_text():
    teaser = f"<div class=post><h3>Other</h3>{BOILERPLATE_HTML}</div>"
    assert (
        main_text(
            f"<nav>{LINKS}</nav><aside>{teaser}</aside><div id=comments>{teaser}</div>"
        )
        == ""
    )


def test_keeps_labelled_entries_when_page_has_no_other_content():
    assert (
        main_text(f"<div><b>Monday</b><p>{PARAGRAPH_1}</div>" * 3).split("\n")
        == ["Monday", PARAGRAPH_1] * 3
    )


def test_container_score_rewards_commas_and_penalizes_links():
    no_commas = PARAGRAPH_1.replace(",", "")
    link_html = f"<a href=x>{PARAGRAPH_1}</a>"
    template = (
        "<div><div><p>{}</div><b>x</b></div><hr><div><div><p>{}</div><b>x</b></div>"
    )
    assert main_text(template.format(no_commas, PARAGRAPH_1)) == PARAGRAPH_1
    assert main_text(template.format(link_html, no_commas)) == no_commas


@pytest.mark.parametrize(
    "page",
    [
        "<div>" * 50_000 + PARAGRAPH_1,
        PARAGRAPH_1 + "</i>" * 50_000,
        PARAGRAPH_1 + "<a b='" * 50_000,
    ],
)
def test_parses_deeply_nested_and_malformed_html_in_one_pass(page):
    assert main_text(page) == PARAGRAPH_1


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& x",
                "<p>",
                "<li>",
                "<a href>",
                "</div>",
                "<!--",
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(parts):
    assert all(
        line and line == line.strip() for line in main_text("".join(parts)).splitlines()
    )


def test_preserves_rows_and_other_columns_for_edge_case_pages(spark):
    long_page = f"<p>{PARAGRAPH_1}" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, f"<nav>{BOILERPLATE_TEXT}</nav>"),
        (4, "bare text"),
        (4, "bare text"),
        (5, long_page),
    ]
    pages_df = create_dataframe(spark, rows, "page_id int, html string").selectExpr(
        "'old' AS text", "*", "7 AS `a.b`"
    )
    expected_texts = [
        "",
        "",
        "",
        "bare text",
        "bare text",
        "\n".join([PARAGRAPH_1] * 30_000),
    ]

    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, 7, text) for (page_id, _), text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
