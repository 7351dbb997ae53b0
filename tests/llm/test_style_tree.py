"""Test main text extraction. All sites, ads and comments are synthetic."""

import html
import re

import pytest

from corate.llm import queries
from corate.llm.dom import Page
from corate.llm.style_tree import extract_main_text
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import generate_text, read_columns, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_article_blocks(seed):
    return [
        generate_text(seed, 5),
        *(generate_text(1000 * seed + n, 25) for n in range(1 + seed % 3)),
    ]


def render_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def make_plain_div_page(seed):
    """Build a page where only site statistics distinguish the article from the longer boilerplate."""
    blocks = "".join(f"<div>{block}</div>" for block in make_article_blocks(seed))
    widgets = f"<div>{generate_text(3, 150)}</div><div>Visitor number {seed}</div>"
    return f"<div><div>{generate_text(1, 200)}</div><div>{blocks}</div><div>{widgets}</div></div>"


def make_opaque_class_page(seed):
    links = "".join(
        f"<li><a href='/{n}'>{generate_text(seed * 77 + n, 6)}</a>" for n in range(5)
    )
    return f"""<body class="page-{seed}"><div class="k1">{generate_text(4, 30)}</div>
        <div id="post-{seed}">{render_html(make_article_blocks(seed))}<div class="k2">{generate_text(5, 12)}</div></div>
        <ul class="k3">{links}</ul><div class="k4"><p>{generate_text(-seed - 500, 20)}</p></div>"""


def make_semantic_page(seed):
    return f"""<!doctype html><head><title>{generate_text(seed, 5)}</title><style>p {{}}</style></head>
        <form id="all"><div class="has-sidebar"><header><p>{generate_text(seed + 1, 9)}</p></header>
        <div role="dialog">{generate_text(seed + 2, 30)}</div><main><article>{render_html(make_article_blocks(seed))}
        <div class="inlineAd">{generate_text(seed + 3, 9)}</div><p hidden>{generate_text(seed + 4, 9)}</p></article>
        <section id="comments"><article><p>{generate_text(seed + 5, 300)}</p></article></section></main>
        <aside><p>{generate_text(seed + 6, 40)}</aside><footer>{generate_text(seed + 7, 9)}</footer></div></form>"""


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_extracts_only_article_text(request, session):
    pages = [
        (n, f"https://a.example/{n}", make_plain_div_page(n), make_article_blocks(n))
        for n in range(10, 50)
    ]
    pages += [
        (n, f"http://B.example:{n}/", make_opaque_class_page(n), make_article_blocks(n))
        for n in range(50, 56)
    ]
    pages += [
        (n, f"https://only{n}.example", make_semantic_page(n), make_article_blocks(n))
        for n in (100, 200)
    ]
    pages += [
        (n, "https://copies.example", make_semantic_page(300), make_article_blocks(300))
        for n in (1, 1, 2, None)
    ]
    pages += [
        (n, f"https://two.example/{n}", make_plain_div_page(n), make_article_blocks(n))
        for n in (60, 62)
    ]
    long_article = [generate_text(n, 20) for n in range(3000)]
    pages += [
        (3, None, render_html(long_article), long_article),
        (4, "", None, []),
        (5, None, "", []),
    ]
    pages += [
        (6, "no url", "just text", ["just text"]),
        (7, "//c.example", "<nav>Home</nav>", []),
    ]
    pages_df = make_df(
        request.getfixturevalue(session), [page[:3] for page in pages], PAGES_SCHEMA
    )
    expected = [
        (n, url, "\n".join(blocks), len("\n".join(blocks)))
        for n, url, _, blocks in pages
    ]
    assert_same_rows(extract_main_text(with_conflicting_columns(pages_df)), expected)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p> a \n b&nbsp;&amp;lt; &#233;&#x1F600;</p>", ["a b &lt; é😀"]),
        (
            "<p><b>open<br><p>un<i>broken</i></b></p></p></div>end",
            ["open", "unbroken", "end"],
        ),
        (
            '<script>x = "</p>"</script><!-- <p>no</p> --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<UL><LI>one<LI>two</UL><table><tr><td>a<td>b<tr><td>c",
            ["one", "two", "a", "b", "c"],
        ),
        (
            "<p>in<span class='ad'><span>x</span>y</span>line<button>Go</button>",
            ["inline"],
        ),
        (
            "<article><header><h1>Title</h1></header>text<script>never closed",
            ["Title", "text"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_html_parsing_matches_browser_behavior(markup, blocks):
    assert [block.text for block in Page("site", markup).blocks] == blocks


def test_main_texts_returns_each_article(spark, medium_tables):
    expected = []
    for page_id, url, markup in read_columns(
        medium_tables, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, medium_tables), expected)


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).count() == 0
