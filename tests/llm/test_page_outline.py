"""Tests that non-article prose is excluded based on its position in the page. All pages and comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.html_blocks import parse_page
from skyledger.llm.main_text import extract_page_text
from tests.llm.corpora import generate_text

PARAGRAPHS = [generate_text(seed, 70) for seed in (1, 2, 3)]
TEXT = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
STORY = f"<h1>Headline</h1>{TEXT}"
NOTICE = f"<div><p>{generate_text(4, 60)}</p></div>"
MENU = "<ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul>"
COMMENT_THREAD = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(10 + n, 90)}</p></div>" for n in range(9)
)
COMMENT_LIST_ITEMS = "".join(
    f"<li><a href=/u>reader{n}</a> wrote:<p>{generate_text(10 + n, 90)}</p></li>"
    for n in range(9)
)

PAGES = {
    "more comments than article": f"{MENU}<div><div>{STORY}</div><div>{COMMENT_THREAD}</div></div>",
    "comments within the article": f"<article>{STORY}<section>{COMMENT_THREAD}</section></article>",
    "a list of comments within it": f"<div>{STORY}<ol>{COMMENT_LIST_ITEMS}</ol></div>",
    "comments as nested articles": f"<article>{STORY}<article>{NOTICE}</article></article>",
    "comments below a label": f"<div>{STORY}<h3>2 Comments</h3><p>{generate_text(5, 60)}</p><p>Thanks!</p></div>",
    "notices within main": f"<main>{NOTICE}<article>{STORY}</article>{NOTICE}</main>",
    "a teaser": f"<article>{STORY}</article><article><h2><a href=/x>Other</a></h2>{NOTICE}</article>",
    "the site's name as h1": f"<div><h1>Site</h1><p>{generate_text(5, 60)}</p></div>{MENU}<div>{STORY}</div>{NOTICE}",
    "the headline as h2": f"<h1><a href=/>Site</a></h1>{NOTICE}<div><h2>Headline</h2>{TEXT}</div>{NOTICE}",
    "the article's own header": f"<article><header><h2>Headline</h2><p>By Kim</p></header>{TEXT}</article>",
    "a named header": f"<div><div class=entry-header><h1>Headline</h1></div><div>{TEXT}</div></div>{NOTICE}",
    "the headline above the article": f"{NOTICE}<h1>Headline</h1><article>{TEXT}</article>{NOTICE}",
    "a wrapper named like furniture": f"<div class=sidebar-left><div>{STORY}</div></div><div id=comments>{COMMENT_THREAD}",
    "an inline advert": f"<article>{STORY}<span class=ad>Buy now</span></article>",
    "a pointer to another article": f"<article>{STORY}<p>Read more: <a href=/x>{generate_text(5, 12)}</a></p></article>",
    "a copyright line": f"{STORY}<p>&copy; 2024 Site</p>",
}


@pytest.mark.parametrize("title", ["Headline | Site", "Welcome"])
@pytest.mark.parametrize("page", PAGES)
def test_extracts_only_article_text(page, title):
    assert extract_page_text(f"<title>{title}</title><body>{PAGES[page]}</body>").split(
        "\n"
    ) == ["Headline", *PARAGRAPHS]


def test_prefers_short_article_over_longer_notices():
    assert (
        extract_page_text(
            f"{NOTICE}<div><h1>Headline</h1><p>A few words.</p></div>{NOTICE}"
        )
        == "Headline\nA few words."
    )


def test_extracts_article_without_headline():
    assert (
        extract_page_text(f"{NOTICE}{MENU}<div>{TEXT}</div>{NOTICE}").split("\n")
        == PARAGRAPHS
    )
    assert (
        extract_page_text(
            f"{NOTICE}{MENU}<div>{TEXT}</div><div>{COMMENT_THREAD}</div>"
        ).split("\n")
        == PARAGRAPHS
    )
    assert (
        extract_page_text(
            "".join(f"<div><p>{paragraph}</p></div>" for paragraph in PARAGRAPHS)
        ).split("\n")
        == PARAGRAPHS
    )


def test_blocks_next_to_headline_do_not_require_stop_words():
    assert (
        extract_page_text(f"{NOTICE}<div><h1>題</h1><div>{'漢字' * 80}</div></div>")
        == f"題\n{'漢字' * 80}"
    )


@pytest.mark.parametrize(
    "part",
    [
        "<div><h2>Part</h2>{}</div>",
        "<div><p>Part</p>{}</div>",
        "<li><b>Part</b>{}</li>",
    ],
)
def test_article_sections_are_not_classified_as_comment_thread(part):
    sections = "".join(part.format(f"<p>{paragraph}</p>") for paragraph in PARAGRAPHS)
    lines = [line for paragraph in PARAGRAPHS for line in ("Part", paragraph)]
    assert extract_page_text(f"<article>{STORY}{sections}</article>").split("\n") == [
        "Headline",
        *PARAGRAPHS,
        *lines,
    ]


SECTION_TEMPLATES = [
    "<section>{}{}</section>",
    "<div>{}{}</div>",
    "<div><div>{}</div><div>{}</div></div>",
    "<div>{}{}<div><a href=#top>Top</a></div></div>",
]


@pytest.mark.parametrize("page", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize("section", SECTION_TEMPLATES)
@pytest.mark.parametrize("sizes", [(2, 2), (1, 3), (3, 1, 1, 1), (1, 9, 1)])
@pytest.mark.parametrize("top", ["h1", "h2"])
def test_extracts_all_article_sections(page, section, sizes, top):
    sections, lines = [], []
    for n, size in enumerate(sizes):
        tag, paragraphs = "h2" if n else top, [
            generate_text(100 + 10 * n + i, 70) for i in range(size)
        ]
        sections.append(
            section.format(
                f"<{tag}>Part {n}</{tag}>",
                "".join(f"<p>{text}</p>" for text in paragraphs),
            )
        )
        lines += [f"Part {n}", *paragraphs]
    html = f"{NOTICE}{MENU}{page.format(''.join(sections))}<div>{COMMENT_THREAD}</div>{NOTICE}"
    # Without a headline or a wrapper element, a notice is indistinguishable from an opening or closing paragraph.
    notices = (
        [generate_text(4, 60)] if (top, page) == ("h2", "{}") and max(sizes) < 9 else []
    )
    assert extract_page_text(html).split("\n") == [*notices, *lines, *notices]


@pytest.mark.parametrize("body", ["<div>{}</div>", "{}"])
@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div><p>{}</p></div>"])
def test_keeps_body_shorter_than_lead_section(body, paragraph):
    body_texts = [generate_text(seed, 70) for seed in (6, 7)]
    html = f"<div><div>{STORY}</div>{body.format(''.join(map(paragraph.format, body_texts)))}</div>{NOTICE}"
    assert extract_page_text(html).split("\n") == ["Headline", *PARAGRAPHS, *body_texts]


FRAGMENTS = [
    f"<{slash}{tag}>"
    for tag in "a article div h1 h2 header li main p title".split()
    for slash in ("", "/")
]


@settings(deadline=None, max_examples=1500, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "Comments", "word", "©", PARAGRAPHS[0]]),
        max_size=40,
    )
)
def test_output_is_subsequence_of_blocks_for_any_markup(fragments):
    page = "".join(fragments)
    remaining = (block.text for block in parse_page(page)[1])
    assert all(line in remaining for line in extract_page_text(page).splitlines())
