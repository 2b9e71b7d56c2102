"""Tests that extraction keeps the full article and removes boilerplate, with or without semantic markup."""

import pytest

from skyledger.llm.main_text import extract_main_text, extract_page_text
from tests.building import make_df, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 80)
CHATTER = generate_text(3, 60)
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5))
BODY = f"<h1>Headline</h1><p>Short start.<p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><p>{SECOND}</p><p>The end.</p>"
ARTICLE = f"Headline\nShort start.\n{FIRST}\nPart two\nYes.\n{SECOND}\nThe end."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div>{CHATTER}</div>
        <main><article>{BODY}<footer>Filed today</footer></article><aside><p>{CHATTER}</p></aside></main>""",
    "class names": f"""<div id=cookieNotice>{CHATTER}</div><div class='page has-sidebar'><div class=story>{BODY}
        <div class='ad-slot'>{CHATTER}</div></div><div id=comments><article><p>{CHATTER}</p></article></div></div>""",
    "no hints": f"""<div>My site</div><ul>{LINKS}</ul><div>{BODY}</div><div>Follow us</div>
        <div>{"keyword, " * 30}</div><div><a href=/a>{CHATTER}</a></div><div>&copy; 2024 {CHATTER}</div>""",
    "unmarked comments": f"<div><p>{CHATTER}</div><div><div>{BODY}</div><div><div>Kim<p>{CHATTER}</div></div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>Buy now<tr><td>All rights reserved</table>",
    "form around all": f"<form><ul>{LINKS}</ul><div>{BODY}</div><form><p>{CHATTER}<input></form></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>x='</p><p>'+1</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>old</p> -->{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


def test_short_block_inherits_classification_from_neighbours():
    assert (
        extract_page_text(f"<div>{FIRST}</div><div>Maybe</div><div>{SECOND}</div>")
        == f"{FIRST}\nMaybe\n{SECOND}"
    )
    assert (
        extract_page_text(
            f"<div>{FIRST}</div><div><a>x</a></div><div>Maybe</div><div><a>y</a></div>"
        )
        == FIRST
    )


@pytest.mark.parametrize(
    "clutter",
    [
        f"<div>{'keyword, ' * 30}</div>",
        "<div>&copy; 2024 Site</div>",
        f"<ul>{LINKS}</ul>Follow us<ul>{LINKS}</ul>",
    ],
    ids=["keywords", "copyright", "between links"],
)
def test_both_classification_passes_apply_inside_article_tag(clutter):
    html = f"<article><h1>Headline</h1>{clutter}<p>{FIRST}</p>{clutter}<p>{SECOND}</p><div>End</div>{clutter}</article>"
    assert extract_page_text(html) == f"Headline\n{FIRST}\n{SECOND}\nEnd"


def test_keeps_non_english_article_and_drops_copyright():
    texts = [*(generate_text(seed, 80, small="ja ettei") for seed in range(3)), CHATTER]
    body = "".join(f"<div>{text}</div><ul>{LINKS}</ul>" for text in texts)
    assert (
        extract_page_text(
            f"<article>{body}<div>&copy; 2024 Site</div></article>"
        ).split("\n")
        == texts
    )


def test_extraction_continues_past_lead_paragraph_and_link_lists():
    lead = generate_text(4, 45)
    middle = generate_text(5, 20)
    body = (
        f"<p>{FIRST}</p><ul>{LINKS}</ul><p>{middle}</p><ul>{LINKS}</ul><p>{SECOND}</p>"
    )
    html = f"<div><div><h1>Headline</h1><p>{lead}</p></div><div>{body}</div></div>"
    assert extract_page_text(html) == f"Headline\n{lead}\n{FIRST}\n{middle}\n{SECOND}"


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<article><p> a &amp;amp; b&#33;\n\tcaf&eacute; <b>bo</b>ld<br>next<span hidden>no</span><br> <br>1 &lt; 2"
    assert extract_page_text(html) == "a &amp; b! café bold next\n1 < 2"


def test_keeps_article_without_stop_words():
    assert (
        extract_page_text(f"<nav>Home</nav><article><p>{'x | ' * 90}y</p></article>")
        == f"{'x | ' * 90}y"
    )


def test_handles_edge_case_rows_and_empty_input():
    long_page = f"<p>{FIRST}</p>" * 4000
    deep_page = f"{'<div>' * 20_000}{FIRST}{'</span>' * 20_000}"
    records = [
        (1, None),
        (2, ""),
        (None, "<nav>Home</nav>"),
        (3, "plain"),
        (3, "plain"),
        (4, long_page),
        (5, deep_page),
    ]
    pages = make_df(
        "page_id bigint, html string",
        *records,
        (6, "<p>cut off</p><![odd[ ]]><a href='"),
    )
    extracted_df = extract_main_text(
        add_conflicting_columns(pages).selectExpr("*", "0 AS TEXT")
    )
    assert_conflicting_columns_preserved(extracted_df)
    long_text = "\n".join([FIRST] * 4000)
    assert rows(extracted_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
        (4, long_text),
        (5, FIRST),
        (6, "cut off"),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
