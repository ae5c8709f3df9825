"""Tests for main-text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from canvass.llm.html_extraction import LineBlocks, extract_main_text
from tests.comparison import to_sorted_rows

FIRST_PARAGRAPH = " ".join(
    ["The river rose overnight and the town woke to wet cellars."] * 4
)
SECOND_PARAGRAPH = " ".join(
    ["Engineers expect the water to fall again by the weekend."] * 4
)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nNo.\n{SECOND_PARAGRAPH}\nEnd."
LINKS = (
    "<ul>"
    + "<li><a href='/'>A link to another section of this site</a></li>" * 9
    + "</ul>"
)
LONG_COMMENT = "<p>" + "A reader goes on at length about something else. " * 30 + "</p>"
COOKIE_NOTICE = "<p>" + "This site stores cookies on your device. " * 5 + "</p>"
COMMENTS = "<h3>Replies</h3>" + f"<div><p>A reader</p>{COOKIE_NOTICE}</div>" * 4

PAGES = {
    "semantic": f"<title>T</title><header><h1>Site</h1></header><nav>{LINKS}</nav>"
    f"<article>{BODY}</article><aside>{LONG_COMMENT}</aside><footer>{LONG_COMMENT}</footer>",
    "named divs": f"<body class='has-sidebar'><div id='cookieNotice'>{LONG_COMMENT}</div>"
    f"<div class='post with-sidebar'>{BODY}</div><div class='user-comments'>{LONG_COMMENT}</div>",
    "nameless divs": f"<div>Site name</div><div>{LINKS}</div><div>Buy now!</div><div>{BODY}</div>"
    f"<div>{LINKS}</div><div><p>Copyright 2020</p></div>",
    "nameless prose": f"<div>{COOKIE_NOTICE}</div><div><div>{BODY}</div><div>{COMMENTS}</div></div>"
    f"<div>{COOKIE_NOTICE}</div>",
    "layout table": f"<table><tr><td>{LINKS}<td>{BODY}<td><p>Buy now!</table>",
    "furniture within": f"<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}</p></div>"
    f"<div class='ad'>{LONG_COMMENT}</div><p>No.<form>{LONG_COMMENT}</form><p class='promo'>Buy!<p>{SECOND_PARAGRAPH}"
    f"{LINKS}<p hidden>x</p><p>End.</p><article>{LONG_COMMENT}</article></article>",
    "form around all": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "menu never closed": f"<nav>{LINKS}<main>{BODY}</main>",
    "headline apart": f"<div><h1>Flood</h1></div><div>{BODY.removeprefix('<h1>Flood</h1>')}</div>",
    "scripts": f"<script>s='<p>{FIRST_PARAGRAPH}</p>'</script><style>p{{}}</style><!-- {LONG_COMMENT} -->"
    f"<![if old]><DIV title='a > b'>{BODY}</DIV>",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    assert LineBlocks().main_text(PAGES[name]) == ARTICLE


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;amp; <b>ch</b>ips&#33;\n\t&lt;p&gt;&nbsp; <a href=x>here</a> <br>next"
    assert LineBlocks().main_text(page) == "Fish &amp; chips! <p> here\nnext"


def test_keeps_dense_regions_and_drops_boilerplate_between_them():
    page = f"<div><p>{FIRST_PARAGRAPH}</div><div><p>Buy now!</div><div><p>Or later!</div><div><p>{SECOND_PARAGRAPH}</div>"
    assert LineBlocks().main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize("headline", ["", "<h1>Flood</h1>"])
def test_keeps_small_dense_region_inside_article_container(headline):
    article_html = f"<div><p>{FIRST_PARAGRAPH * 9}</div><div>{LINKS}</div><div><div><p>{SECOND_PARAGRAPH}</div></div>"
    text = LineBlocks().main_text(
        f"<div>{headline}{article_html}</div><div>{COMMENTS}</div>"
    )
    assert text.removeprefix("Flood\n") == f"{FIRST_PARAGRAPH * 9}\n{SECOND_PARAGRAPH}"


_HTML_FRAGMENTS = "< > </ <! <![ <!-- --> <p> </p> <div> </div> <nav> <article> <h1> <li> <a> & &# ' x"


@given(
    st.lists(
        st.sampled_from([*_HTML_FRAGMENTS.split(), " ", "\n", FIRST_PARAGRAPH])
    ).map("".join)
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(page):
    text = LineBlocks().main_text(page)
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_preserves_edge_case_rows_and_columns(table):
    large_page = "<div>" * 3000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>Hi"),
        (None, "<p>Hi"),
        (3, f"<nav>{LINKS}"),
        (4, large_page),
    ]
    pages_df = table("page_id long, html string, text int", [(*row, 0) for row in rows])
    assert to_sorted_rows(extract_main_text(pages_df).drop("html")) == [
        *[(None, "Hi")] * 2,
        *[(page_id, "") for page_id in (1, 2, 3)],
        (4, "\n".join([FIRST_PARAGRAPH] * 5000)),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
