"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.html_extraction import composite_density, extract_main_text, main_text
from tests.llm.corpora import read_rows, table, with_conflicting_columns
from tests.llm.layouts import generate_random_page

ARTICLE_PARAGRAPHS = [
    f"Paragraph {n} tells more of the story, "
    + "and it goes on for a while, " * 8
    + "ok."
    for n in "123"
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader{n}</a><p>I liked this piece, thanks for it.</p></div>'
    for n in range(5)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>(c) Someone, 2026</div>",
        f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></div><div>We use cookies.</div>",
        f"<div><div><h1>Title</h1>{ARTICLE_HTML}</div><div><h3>Readers say</h3>{f'<div>{ARTICLE_HTML}</div>' * 9}</div></div>",
        f"<div>{ARTICLE_HTML.upper()}</div><div>{NAV_LINKS_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div>",
        f'<main><h1>Title</h1><p>{ARTICLE_PARAGRAPHS[0]}<div><a href="/">Buy</a></div><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}{COMMENTS_HTML}</main>',
        f'{NAV_LINKS_HTML}<div><h1>Title</h1><div class="a"><p>{ARTICLE_PARAGRAPHS[0]}</div><div class="b"><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}</div>',
        f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<td>Buy now</table>",
        f"<div>{NAV_LINKS_HTML}</div><div><b>Title</b><br>{'<br><br>'.join(ARTICLE_PARAGRAPHS)}</div><div>Imprint</div>",
        f'<h1>Title</h1><div class="t"><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}</div>{NAV_LINKS_HTML}<div class="t"><p>{ARTICLE_PARAGRAPHS[2]}</div>',
    ],
)
def test_extracts_article_by_text_density_alone(page):
    assert extract_main_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{ARTICLE_HTML}<footer>Tags</footer></article>",
        f'<article><h1>Title</h1>{ARTICLE_HTML}</article><section id="comments"><article>{ARTICLE_HTML * 5}</article></section>',
        f'<form><div class="sidebar-layout"><div><h1>Title</h1>{ARTICLE_HTML}</div><div id="sideNav">Hi</div></div></form>',
        f'<main><h1>Title</h1><div class="ad-slot">Buy</div>{ARTICLE_HTML}{NAV_LINKS_HTML}<form>Name <input></form><p hidden>x</main>',
        f'<div class="page has-sidebar"><div><h2>Title</h2>{ARTICLE_HTML}</div><ol class="commentlist">{ARTICLE_HTML * 2}</ol></div>',
        f'<div role="dialog">{ARTICLE_HTML * 2}</div><article class="tag-social"><h1>Title</h1>{ARTICLE_HTML}<aside>More</aside>',
    ],
)
def test_removes_marked_boilerplate_regardless_of_density(page):
    assert extract_main_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize(
    ("marked_by", "exact_share"), [("tags", 1), ("classes", 1), ("nothing", 0.95)]
)
def test_extracts_articles_from_random_layouts(dice, marked_by, exact_share):
    pages = [generate_random_page(dice, marked_by) for _ in range(600)]
    assert sum(
        extract_main_text(page).split("\n") == lines for page, lines in pages
    ) >= exact_share * len(pages)


@pytest.mark.parametrize(
    "page",
    [
        f"<h1>Site</h1><div><h1>Title</h1>{ARTICLE_HTML}</div>",
        f"<div><h1>Site</h1></div><article><h2>Title</h2>{ARTICLE_HTML}</article>",
        f"<div><header><h1>Site</h1></header><div><h2>Title</h2>{ARTICLE_HTML}</div></div>",
        f'<div><h1><a href="https://example.com/">Site</a></h1><div><h2>Title</h2>{ARTICLE_HTML}</div></div>',
    ],
)
def test_site_name_is_not_extracted_as_headline(page):
    assert extract_main_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        (
            "<h2>Comments</h2><p>They start with a hash.</p>",
            ["Comments", "They start with a hash."],
        ),
        ("<p>Advertisement</p>", ["Advertisement"]),
        ("<div><time>May 3</time><p>An update.</p></div>", ["May 3", "An update."]),
        (
            "<ul><li><p>Ask</p>Reply</li><li><p>Thank</p>Reply</li></ul>",
            ["Ask", "Reply", "Thank", "Reply"],
        ),
    ],
)
def test_preserves_content_that_resembles_boilerplate(part, lines):
    page = f"<article><h1>Title</h1>{ARTICLE_HTML}{part}{ARTICLE_HTML}</article>"
    assert extract_main_text(page).split("\n") == [
        "Title",
        *ARTICLE_PARAGRAPHS,
        *lines,
        *ARTICLE_PARAGRAPHS,
    ]


def test_preserves_short_and_nested_article_elements():
    page = f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>T</h1><section><h2 id="comments-on-x">A</h2>{ARTICLE_HTML}</section>
        <section><ul><li>one<li>two <a href="/">link</a></ul><table><tr><td>1<td>2</table></section></article>"""
    assert extract_main_text(page).split("\n") == [
        "T",
        "A",
        *ARTICLE_PARAGRAPHS,
        "one",
        "two link",
        "1",
        "2",
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; &#233;&#x1F600;&nbsp; b\n\tc<b>d</b> </p>", "a &lt; é😀 b cd"),
        (
            '<title>T</title><script>t="</p>x"</script><style>p{}</style><!-- note --><p>a<p>b',
            "a\nb",
        ),
        ("<p>a < b <![odd]> c</span></div><p>d <a hre", "a < b c\nd"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
        ("plain text", "plain text"),
        (f"<nav>Menu</nav>{NAV_LINKS_HTML}<footer>Legal</footer>", ""),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(page, text):
    assert extract_main_text(page) == text


def test_random_markup_does_not_raise(dice):
    fragments = [
        *"<>/!-[]&#;\"'= ?x",
        "<p",
        "<a href",
        "</",
        "<div ",
        "<script>",
        "<![",
        "<!--",
        "<li>",
        "<td>",
        "</h1>",
    ]
    for _ in range(3000):
        extract_main_text("".join(dice.choices(fragments, k=30)))


def test_links_and_tags_reduce_density():
    plain, tagged, linked = (
        composite_density(400, *counts, 0.1)
        for counts in [(1, 0, 0), (8, 0, 0), (8, 300, 6)]
    )
    assert plain > tagged > linked > composite_density(400, 8, 400, 8, 0.1) == 0


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>word</p>" * 50_000
    pages_df = table(
        spark,
        [(0, None), (1, ""), (2, nested_html), (2, nested_html), (None, long_html)],
        "page_id long, html string",
    )
    extracted_df = with_conflicting_columns(pages_df).withColumn(
        "text", main_text(F.col("html"))
    )
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "deep",
        "deep",
        "\n".join(["word"] * 50_000),
    ]
    assert pages_df.limit(0).select(main_text(F.col("html"))).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_reference_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        row["page_id"]: extract_reference_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    rows = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
