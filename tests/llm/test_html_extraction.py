"""Tests for main text extraction from HTML, using synthetic pages and the sample data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import dom, queries
from skyledger.llm.html_extraction import extract_main_text
from tests.llm.support import generate_text
from tests.support import assert_same_rows, rows

SCHEMA = "page_id long, url string, html string"


def run_extraction(table, pages):
    results = rows(
        extract_main_text(table([(n, *page) for n, page in enumerate(pages)], SCHEMA))
    )
    assert [(url, length) for _, url, _, length in results] == [
        (page[0], len(row[2])) for page, row in zip(pages, results)
    ]
    return [text for _, _, text, _ in results]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e&nbsp;<p><b>f &amp &lt;i&gt; &#x1F600; &am",
            ["a bc d e", "f & <i> 😀 &am"],
        ),
        (
            '<script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>x --><title>t</title>a < b<!-- open',
            ["a < b"],
        ),
        (
            "<a title='>' href=\"x\">a</a></div></b><ul><li>b<li>c</ul><table><tr><td>d<td>e",
            list("abcde"),
        ),
        (
            "<nav>x</nav><form>x</form><div class='top ad'>x<p>x</div>a<span hidden>x</span><p id=comments-3>x",
            ["a"],
        ),
        (
            "<header>x</header><div class='has-sidebar'><article><header>a</header></article></div>",
            ["a"],
        ),
        ("<form><main>a<aside>x</aside></main>x</form>", ["a"]),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, ["deep"]),
    ],
    ids=["inline", "raw text", "unclosed", "furniture", "headers", "wrapped", "deep"],
)
def test_parses_content_blocks_from_edge_case_markup(page, texts):
    assert [
        block.text for block in dom.parse_html(page)[1] if not block.furniture
    ] == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <a> </a> <td> <nav> </nav> <br> x y".split()
        )
    )
)
def test_parser_preserves_text_and_order_for_any_tag_nesting(fragments):
    parsed_text = "".join(block.text for block in dom.parse_html("".join(fragments))[1])
    assert parsed_text.replace(" ", "") == "".join(
        fragment for fragment in fragments if len(fragment) == 1
    )


def test_align_trees_returns_maximum_order_preserving_alignment():
    template_tree, _ = dom.parse_html("<div><h1>a</h1><p>b</p></div><pre>c</pre>")
    page_tree, _ = dom.parse_html(
        "<pre>c</pre><div>new</div><div><h1>a</h1><h2>new</h2><p>b</p></div>"
    )
    assert dom.align_trees(template_tree, page_tree) == {
        (): (),
        (2,): (0,),
        (2, 0): (0, 0),
        (2, 0, 0): (0, 0, 0),
        (2, 2): (0, 1),
        (2, 2, 0): (0, 1, 0),
    }


def test_learns_template_per_host_without_markup_hints(table):
    def build_page(n):
        body = "".join(
            f"<p>{generate_text(10 * n + line, 12)}</p>" for line in range(1 + n % 4)
        )
        return f"<div>Gazette</div><div><a>Story {n}</a></div><div><h1>Title {n}</h1>{body}<p>Tell a friend</p></div>"

    def build_article_text(n):
        return " ".join(
            [
                f"Title {n}",
                *(generate_text(10 * n + line, 12) for line in range(1 + n % 4)),
            ]
        )

    pages = [
        (
            f"https://{'News.example' if n % 2 else 'me@news.example:80'}/{n}",
            build_page(n),
        )
        for n in range(8)
    ]
    pages += [
        ("http://news.example/gone", "<h2>Not found</h2>"),
        ("http://other.example/", build_page(9)),
    ]
    pages += [
        (
            "http://news.example/about",
            "<div>Gazette</div><div><h1>Gazette</h1><p>Since 1900</p></div>",
        )
    ]
    other_texts = [
        "Not found",
        f"Gazette {build_article_text(9)} Tell a friend",
        "Gazette Since 1900",
    ]
    assert run_extraction(table, pages) == [
        *map(build_article_text, range(8)),
        *other_texts,
    ]


def test_duplicate_error_pages_are_not_chosen_as_template(table):
    def build_page(n, body):
        return f"<div><p>Gazette</p></div><div><h1>Title {n}</h1><p>{body}</p></div>"

    pages = (
        [build_page(n, f"Story {n}") for n in range(6)]
        + [build_page(6, "Gazette")]
        + ["<h2>Not found</h2>"] * 40
    )
    expected = [
        *(f"Title {n} Story {n}" for n in range(6)),
        "Title 6 Gazette",
        *["Not found"] * 40,
    ]
    assert (
        run_extraction(table, [("http://news.example/", markup) for markup in pages])
        == expected
    )


def test_removes_boilerplate_inside_articles_but_keeps_duplicate_articles(table):
    boilerplate_pages = [
        (
            "http://a.example/",
            f"<article><p>Story {n}</p><p>Join us</p></article><p>{n}</p>",
        )
        for n in range(6)
    ]
    duplicates = [
        ("http://b.example/", f"<nav>{n}</nav><p>One story</p>") for n in range(30)
    ]
    near_duplicates = [
        ("http://c.example/", f"<article><p>Shared</p><p>Own {n}</p></article>")
        for n in range(3)
    ]
    expected = [
        *(f"Story {n}" for n in range(6)),
        *["One story"] * 30,
        *(f"Shared Own {n}" for n in range(3)),
    ]
    assert (
        run_extraction(table, boilerplate_pages + duplicates + near_duplicates)
        == expected
    )


def test_handles_edge_case_rows(table):
    long_html = "".join(f"<h2>é {n}</h2><p>{n}</p>" for n in range(20_000))
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, None, "<p>a"),
        (3, "?", "<p>a<p>b"),
        (4, "//x", "b"),
        (4, "//x", "b"),
    ]
    pages += [(5, "http://y", long_html), (6, "http://y", "<p")]
    texts = [
        "",
        "",
        "a",
        "a b",
        "b",
        "b",
        " ".join(f"é {n} {n}" for n in range(20_000)),
        "",
    ]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(pages, texts)
    ]
    assert_same_rows(extract_main_text(table(pages, SCHEMA)), expected)


def test_handles_empty_input(table):
    assert run_extraction(table, []) == []


def test_query_extracts_article_text_from_sample_data(spark, sample_tables):
    pages_df = queries.read_corpus_table(spark, sample_tables, "pages")
    expected = []
    for page_id, url, page in pages_df["page_id", "url", "html"].collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_tables), expected)
