"""HTML extraction tests. Pages and hosts are synthetic, often with deliberately malformed HTML."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows, table
from tests.llm.corpus import (
    get_executed_plan,
    prose,
    extra_columns_preserved,
    with_conflicting_columns,
)
from tickloom.llm import html_extraction, queries
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.html_outline import Outline

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
ONE = prose(1, 30)
TWO = prose(2, 40)
OTHER = prose(3, 25)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\n{TWO}"
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <aside>{OTHER}</aside><footer>By us</footer></article><p>Read on</p></main>""",
    "classes": f"""<div id=cookieBanner>{OTHER}</div><div class="page has-sidebar">
        <div class="entry-content">{BODY}<div class="ad-slot">Buy</div></div>
        <div class=sidebar><p>{OTHER * 5}</div></div><div class=site-footer>{OTHER}</div>""",
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><p>{OTHER}<p>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{OTHER}<tr><td>Imprint</table>",
    "comments inside": f"""<article>{BODY}<section id=comments><h2>Replies</h2>
        <article><p>{OTHER * 9}</article></section><form>Name <input></form></article>""",
    "wrapped in a form": f"<form><div class=menu>{LINKS}</div><div>{BODY}</div></form>",
    "sections": f"""<article><header><h1>Title</h1><p>Today</p></header>
        <section><p>{ONE}</section><ul>{LINKS}</ul><section id=related-work><p>{TWO}</section>""",
    "title outside": f"<div><h1>Title</h1><div class=text><p>{ONE}<p>{TWO}</div></div><p>Imprint",
    "line breaks": f"<div class=x1>{LINKS}</div><div class=x2>Title<br>{ONE}<BR/><br>{TWO}</div>",
    "bare": f"{BODY}<p class=notice>{OTHER}<p hidden>x<p style='display: none'>y",
}


def extract_single_page(markup):
    return Outline(markup).extract()[0]


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_single_page(name):
    assert extract_single_page(LAYOUTS[name]) == TEXT


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x41; &bogus; 1 < 2",
            "a &lt; b éA &bogus; 1 < 2",
        ),
        (
            "<p title='a > b'> un<b>bro</b>ken \n\t <a href=x>link</a> </p>",
            "unbroken link",
        ),
        ("<script>'</p><p>x'</script><!-- <p>y --><style>p{}</style><p>z<title>t", "z"),
        (
            "<p><b>open<p>next</b></i></div> more<p>cut <a href='",
            "open\nnext more\ncut",
        ),
        (
            "<p>same<p>same<svg><path/><text>t</text></svg><button>Go</button>",
            "same\nsame",
        ),
        ("<nav>only a menu</nav>", ""),
        pytest.param(
            "<div>" * 20_000 + "deep &#" + "9" * 5000,
            "deep \N{REPLACEMENT CHARACTER}",
            id="deep",
        ),
    ],
)
def test_decodes_entities_and_handles_malformed_markup(markup, text):
    assert extract_single_page(markup) == text


HTML_FRAGMENTS = "< > </ /> <!-- ' = & x <p> </p> <div> </div> <a> </a> <li> <td> <article> <h1> <nav>"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([" ", "<header>", "</br>", *HTML_FRAGMENTS.split()])).map(
        "".join
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_lines(markup):
    assert all(
        line and line == line.strip()
        for line in extract_single_page(markup).splitlines()
    )


def make_misleading_pages():
    """Yield (page, expected text) pairs with opaque class names and shared boilerplate.

    The last two pages consist mostly of comments.
    """
    for page_id in range(10):
        paragraphs = [prose(page_id, 30), prose(page_id + 50, 30)]
        comments = f"<p>{prose(page_id + 99, 200 if page_id > 7 else 5)}<p>Agreed."
        markup = f"""<div class="q7 item-{page_id}"><div class=k><p>{paragraphs[0]}
            <div class=z>Please support us</div><p>{paragraphs[1]}</div>
            <div class=m>{comments}</div></div>"""
        yield (page_id, f"https://Blog.example:{page_id}/{page_id}", markup), "\n".join(
            paragraphs
        )


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "salted"])
def test_host_consensus_overrides_misleading_page_despite_duplicates(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(html_extraction, "BROADCAST_ROWS", limit)
    pages, articles = map(list, zip(*make_misleading_pages()))
    assert extract_single_page(pages[-1][2]) != articles[-1]
    other_template_page = (10, "http://blog.example/about", LAYOUTS["semantic"])
    extracted_df = extract_main_text(
        table(
            spark, PAGE_SCHEMA, pages + pages[-1:] * 30 + [other_template_page]
        ).coalesce(2)
    )
    expected = [(article, True) for article in articles + articles[-1:] * 30] + [
        (TEXT, False)
    ]
    assert [
        row[1:] for row in rows(extracted_df, "page_id", "text", "by_consensus")
    ] == expected
    assert ("salt" in get_executed_plan(extracted_df)) == (limit == 0)


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "salted"])
def test_host_consensus_keeps_content_and_boilerplate_paths_for_all_templates(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(html_extraction, "BROADCAST_ROWS", limit)
    pages = [(None, None, None)]
    expected = [(None, "", False)]
    for topic in map("".join, product("bcdfghj", repeat=2)):
        for (_, url, markup), article in make_misleading_pages():
            expected.append((len(pages), article, True))
            pages.append((len(pages), url, markup.replace("q7", f"topic-{topic}")))
    expected.append((len(pages), extract_single_page(pages[-1][2]), False))
    pages.append((len(pages), "https://other.example/", pages[-1][2]))
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, pages)).coalesce(2)
    )
    assert rows(extracted_df, "page_id", "text", "by_consensus") == expected
    assert extra_columns_preserved(extracted_df)


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "salted"])
def test_prefers_consensus_path_with_higher_support(spark, monkeypatch, limit):
    monkeypatch.setattr(html_extraction, "BROADCAST_ROWS", limit)
    make_div = "<div class={}><p>{}<p>{}</div>".format
    ambiguous_markup = make_div("k", ONE, ONE) + make_div("m", OTHER, OTHER)
    pages = [(1, "//a.example", ambiguous_markup), (2, "//b.example", ambiguous_markup)]
    for url, classes in (("//a.example", "kkkkkkmm"), ("//b.example", "kkmmmmmm")):
        pages += [
            (None, url, make_div(name, prose(seed, 9), TWO))
            for seed, name in enumerate(classes)
        ]
    extracted_df = extract_main_text(
        table(spark, PAGE_SCHEMA, pages).coalesce(1)
    ).filter("page_id > 0")
    assert rows(extracted_df, "page_id", "path") == [
        (1, "body>div.k"),
        (2, "body>div.m"),
    ]


def test_handles_edge_case_pages(spark):
    long_text = prose(4, 100_000)
    pages = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "::", f"<p>{long_text}"),
        (3, "//h", ""),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [*pages, (None, None, None)])
    ).coalesce(1)
    extracted_df = extract_main_text(pages_df)
    expected = [(None, ""), (1, "a"), (1, "a"), (2, long_text), (3, "")]
    assert rows(extracted_df, "page_id", "text") == expected
    assert extra_columns_preserved(extracted_df)
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, markup in rows(
        queries.load(spark, sample_dir, "pages"), "page_id", "html"
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page_id, text, len(text)))
    assert (
        rows(queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )
