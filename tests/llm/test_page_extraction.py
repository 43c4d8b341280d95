"""Tests for main text extraction from HTML. All sites and pages are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewscope.llm.alignment import lcs_positions
from reviewscope.llm.page_extraction import extract_main_text
from reviewscope.llm.page_lines import page_lines
from tests.comparing import assert_rows
from tests.llm import made_up

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [f"Welcome to {site}", "Home News About", *paragraphs, f"Made by {site}"]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_texts(
    spark, pages: list[tuple[str | None, str | None]], **options
) -> list[str]:
    pages_df = spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = (
                lengths[i][j] + 1
                if a == b
                else max(lengths[i][j + 1], lengths[i + 1][j])
            )
    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lengths[-1][-1]
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<title>t</title><style>p{}</style><script>var a='</p>x';</script><!-- <p>c</p> -->text",
            ["text"],
        ),
        (
            "<p>a &amp;lt; b&#33; \n\t caf&eacute;</p><p><b>un</b>closed<br>line<p>1 < 2",
            ["a &lt; b! café", "unclosed line", "1 < 2"],
        ),
        (
            "<header>h</header><nav><ul><li>m</nav><p title='a>b'>kept</p><aside>s</aside><form>f</form><footer>f",
            ["kept"],
        ),
        (
            "<div class='cookie-banner'>n</div><div class='has-sidebar shadow'>kept</div><p hidden>h<p>too",
            ["kept", "too"],
        ),
        (
            "<p>outside</p><article><h1>Title</h1><div class=ad>buy</div><p><a href=x>link</a></article>",
            ["Title", "link"],
        ),
        (
            "<p>story</p><div id=comments><article>reply</article></div><a href=a>Prev</a> | <a href=b>Next</a>",
            ["story"],
        ),
        ("<form><main>all in a form</main></form>", ["all in a form"]),
    ],
)
def test_parses_html_into_content_lines(html, lines):
    assert [line.text for line in page_lines(html)] == lines


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<p>",
                "</p>",
                "<li>",
                "<b>",
                "</div>",
                "<![",
                "<!--",
                "&#",
                "'",
                "x ",
                "<td>",
            ]
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    assert all(
        line.text == " ".join(line.text.split()) != ""
        for line in page_lines("".join(fragments))
    )


@pytest.mark.parametrize("huge", [False, True])
def test_removes_site_and_section_boilerplate_without_semantic_markup(
    spark, request, huge
):
    if huge:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(0)
    sections = (
        ["hot.example/news"] * 70
        + ["hot.example/shop"] * 31
        + ["small.example/news"] * 2
    )
    articles = [made_up.prose(rng).split("\n") for _ in sections]
    articles[20] = []
    pages = [
        (f"https://{section}/{i}", make_non_semantic_page(section, *articles[i]))
        for i, section in enumerate(sections)
    ]
    assert extract_texts(spark, pages) == [" ".join(article) for article in articles]


def test_preserves_content_of_duplicate_and_near_duplicate_pages(spark):
    rng = random.Random(0)
    story, first, last = (made_up.make_sentence(rng, 40) for _ in range(3))
    articles = {
        "a": [first],
        "story": [story],
        "story?ref=feed": [story],
        "story2": [story, "Update."],
        "z": [last],
    }
    pages = [
        (f"http://WWW.site.example:80/{path}", make_non_semantic_page("site", *article))
        for path, article in articles.items()
    ]
    assert extract_texts(spark, pages) == [
        " ".join(article) for article in articles.values()
    ]


def test_preserves_shared_article_text_unless_trust_articles_is_disabled(spark):
    html = "<article><p>The long story of page {}.</p><p>Quote.</p><div>Print</div></article>"
    pages = [(f"http://site.example/{i}", html.format(i)) for i in range(2)]
    assert extract_texts(spark, pages)[0] == "The long story of page 0. Quote."
    assert (
        extract_texts(spark, pages, trust_articles=False)[0]
        == "The long story of page 0."
    )


def test_handles_edge_case_pages(spark):
    long_page_lines = [f"line {i} 👍" for i in range(20_000)]
    rows = [
        (1, None, "<p>same"),
        (2, "no url", "<p>same"),
        (None, "http://a.example", None),
        (3, "http://a.example/", ""),
    ]
    rows += [
        (4, "http://b.example/x", "<div>" * 5_000 + "<p>".join(long_page_lines))
    ] * 2
    pages = made_up.add_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ).selectExpr("*", "0 AS text")
    expected_texts = [
        "same",
        "same",
        "",
        "",
        " ".join(long_page_lines),
        " ".join(long_page_lines),
    ]
    assert_rows(
        extract_main_text(pages),
        [(*row[:2], text, len(text), 0) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages.limit(0)).count() == 0
