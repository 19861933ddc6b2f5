"""Tests for main-text extraction on synthetic sites."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsloom.llm.html_extraction import extract_main_text
from newsloom.llm.html_tree import parse
from newsloom.llm.queries import page_texts, read_table
from newsloom.llm.wrappers import extract_article_texts
from tests.llm.corpus import generate_sentence, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def read(*pages: str) -> list[str]:
    return extract_article_texts([parse(page) for page in pages])


def article(number: int) -> list[str]:
    return [
        generate_sentence(30, 100 * number + block) for block in range(2 + number % 3)
    ]


def build_html_paragraphs(number: int) -> str:
    return "".join(f"<p>{block}</p>" for block in article(number))


def unmarked_page(number: int) -> str:
    """Build a page without semantic markup, so only cross-page alignment can find the article."""
    optional_block = f"<div><div>{generate_sentence(25, -3)}</div></div>" * (number % 2)
    return (
        f"<div>{generate_sentence(60, -1)}</div>{optional_block}"
        f"<div>{build_html_paragraphs(number)}<p>Tell your friends about us.</p></div>"
        f"<div>{generate_sentence(200, -2)}</div>"
    )


def test_removes_constant_nodes_as_boilerplate():
    assert read(*map(unmarked_page, range(1, 9))) == [
        "\n\n".join(article(n)) for n in range(1, 9)
    ]


def test_drops_variable_content_outside_article_container():
    def build_page(number: int) -> str:
        return (
            f"<div class=x1><div class=k><h1>Title {number}</h1></div>"
            f"<div class=q>{generate_sentence(8, -number)}</div><div class=z>{build_html_paragraphs(number)}</div>"
            f"<div class=w><ul><li><a href=/>{generate_sentence(90, -number)}</a></ul></div></div>"
        )

    expected = ["\n\n".join([f"Title {n}", *article(n)]) for n in range(1, 5)]
    assert read(*map(build_page, range(1, 5))) == expected


def test_duplicate_and_revised_articles_are_not_boilerplate():
    page = f"<div>{build_html_paragraphs(2)}</div>"
    assert read(page, page, page) == ["\n\n".join(article(2))] * 3
    versions = [
        f"<div>{build_html_paragraphs(2)}<p>Update {n}</p></div>" for n in range(6)
    ]
    assert read(*versions) == [
        "\n\n".join([*article(2), f"Update {n}"]) for n in range(6)
    ]


def test_single_page_uses_markup_heuristics():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head>
        <body class="has-sidebar"><header>Site</header><nav>Menu</nav>
        <div id="cookieNotice">Cookies</div><main><article><header><h1>Head</h1></header>
        <p>One<script>var s = "</p>";</script> two</p><div class="ad-slot">Buy</div>
        <form>Search<button>Go</button></form><p hidden>Secret</p><!-- <p>Note</p> -->
        <p><a href="/x?a>b">Only a link</a></p><section class="comments"><article>Nice</article>
        </section></article></main><aside>More</aside><footer>Imprint</footer>"""
    assert read(page) == ["Head\n\nOne two\n\nOnly a link"]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x41; &lt;i&gt;", "a &amp; b éA <i>"),
        ("<p> a \n\t <b>b</b>c<br>d </p>", "a bc d"),
        ("<p><b>open<br><p>next", "open\n\nnext"),
        ("<ul><li>one<li>two</ul>three<br> <br>four", "one\n\ntwo\n\nthree\n\nfour"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"),
        ("1 < 2 <svg/> and </b> 3 > 2 <p unfinished", "1 < 2 and 3 > 2"),
        ("<h2 id=related-work>A</h2><pre><i class=comment># b</i></pre>", "A\n\n# b"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_splits_blocks_and_normalises_text(page, text):
    assert read(page) == [text]


HTML_FRAGMENTS = (
    "<div> </div> <p> </p> <a> </a> <li> <td> <tr> <main> <article> <nav> <h1> < & x y"
)


@given(
    st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS.split())).map("".join), max_size=4)
)
def test_malformed_html_yields_trimmed_text(pages):
    assert all(text == text.strip() for text in read(*pages))


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    long_text = generate_sentence(200_000, 0)
    rows = [
        (n, f"https://Site.example:80/{n}", unmarked_page(n)) for n in range(1, 121)
    ]
    edge_case_rows = [
        (0, None, None),
        (None, "?", ""),
        (-1, None, long_text),
        *[(-2, "b", "<p>é🙂")] * 2,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows + edge_case_rows, PAGES_SCHEMA)
    )
    result = extract_main_text(pages_df, panel_pages=30).collect()
    expected = {n: "\n\n".join(article(n)) for n in range(1, 121)}
    assert len(result) == 125
    assert {row.page_id: row.text for row in result} == expected | {
        0: "",
        None: "",
        -1: long_text,
        -2: "é🙂",
    }
    assert all(row.n_chars == len(row.text) for row in result)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_groups_pages_that_share_a_rare_layout(spark):
    def build_page(number: int) -> str:
        if number == 11:
            return f"{unmarked_page(number)}<figure></figure>"
        css_class = "archive" if number <= 8 else "gallery"
        body = f"<div>{generate_sentence(150, -7)}</div><div>{build_html_paragraphs(number)}</div>"
        return (
            f"<div class={css_class}>{body}</div>"
            if number <= 10
            else unmarked_page(number)
        )

    rows = [(n, f"https://site.example/{n}", build_page(n)) for n in range(1, 801)]
    result = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert len(result) == 800
    assert [
        row.page_id for row in result if row.text != "\n\n".join(article(row.page_id))
    ] == []


def test_query_extracts_every_generated_article(spark, large_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table(spark, large_dir, "pages").collect()
    actual = {row.page_id: row.text for row in page_texts(spark, large_dir).collect()}
    assert actual == {page.page_id: extract_expected_text(page.html) for page in pages}
