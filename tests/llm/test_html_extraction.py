"""Test main text extraction on synthetic sites, with and without semantic markup."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwise.llm import extract_main_text
from foldwise.llm.kernels.page_outline import OutlineParser, describe
from foldwise.llm.kernels.page_pruning import Pruner
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    has_shuffle_or_join,
    generate_text,
)

PAGE_SCHEMA = "page_id long, url string, html string"
TAGS = b"<p>,</p>,<div>,</div>,<li>,<article>,<h1>,<a href>,<b hidden>,</b>,<!--".split(
    b","
)


def make_article(article_id):
    """Return an article as (HTML, plain text). All articles share the same last paragraph."""
    blocks = [
        f"Story {article_id}",
        *generate_text(article_id, 12 * (1 + article_id % 4)).split("\n"),
        "The end.",
    ]
    markup = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    return markup, "\n".join(blocks)


def make_semantic_page(page_id, article):
    return f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header><h1>Site {page_id}</h1></header>
        <div><a href="/">Home</a> <a href="/{page_id}">Section {page_id}</a></div>
        <form><div class="page with-sidebar">{article}<aside>Tip {page_id}</aside></div></form>
        <div class="adSlot ad-{page_id}">Buy {page_id}</div><form><p>Subscribe {page_id}</p><input></form>
        <section id="comments"><article><p>{generate_text(-page_id, 90)}</p></article></section>
        <footer>&copy; {page_id}</footer><script>var end = "</p>";</script>"""


def test_entropy_alone_removes_per_host_templates(spark, either_path):
    pages, expected = [], []
    for i in range(24):
        markup, text = make_article(i)
        static_block = "<div>Welcome to our site</div>"
        rotating_block = f"<div>Offer {i % 4}</div>"
        article = f"<div>{markup}</div>".replace("h1>", "h2>")
        parts = (
            [static_block, article, rotating_block]
            if i % 2
            else [article, static_block]
        )
        pages.append(
            (i, f"https://{'aA'[i % 4 // 2]}{i % 2}.example:{i}/x", "".join(parts))
        )
        expected.append((i, text))
    extracted_df = extract_main_text(
        make_corpus_df(spark, pages, PAGE_SCHEMA), furniture_weight=1
    )
    assert_same_rows(
        collect_sorted_rows(extracted_df.select("page_id", "text")), expected
    )


def test_handles_optional_blocks_comments_and_duplicates_without_markup_hints(
    spark, either_path
):
    pages, expected = [], []
    for i in range(40):
        markup, text = make_article(min(i, 25) * 4 + 1)
        notice = "<div>We use cookies.</div>" * (i % 3 == 0)
        comments = "".join(
            f"<div>{generate_text((i + 1) * -j, 6)}</div>" for j in range(1, i % 4)
        )
        article = f'<div class="k7">{markup}<div>Tell your friends.</div></div>'
        page = (
            f"{notice}<div>{article}<div>{comments}</div></div><div>Visitor {i}</div>"
        )
        pages.append((i, "http://a.example/", page))
        expected.append((i, text))
    extracted_df = extract_main_text(make_corpus_df(spark, pages, PAGE_SCHEMA))
    assert_same_rows(
        collect_sorted_rows(extracted_df.select("page_id", "text")), expected
    )


def test_falls_back_to_semantic_markup_and_handles_edge_cases(spark, either_path):
    cases = [
        (
            (i, url, make_semantic_page(i, f"<{tag}>{make_article(i)[0]}</{tag}>")),
            make_article(i)[1],
        )
        for i, (url, tag) in enumerate(
            [("http://a.example/", "article")] * 3
            + [("http://b.example/", "div")] * 3
            + [
                ("http://lone.example/", "div"),
                (None, "main"),
                ("::not a url", "article"),
            ]
        )
    ]
    long_text = generate_text("long", 40_000, per_line=40_000)
    cases += [
        ((50, "http://copies.example/", "<div>Fetched twice</div>"), "Fetched twice")
    ] * 2
    cases += [
        ((50, "http://a.example/", make_semantic_page(50, "")), ""),
        ((None, None, None), ""),
        ((None, "", ""), ""),
        ((51, None, "plain text"), "plain text"),
        ((52, None, "<div>" * 5000 + long_text), long_text),
    ]
    extracted_df = extract_main_text(
        make_corpus_df(spark, [page for page, _ in cases], PAGE_SCHEMA)
    )
    expected = [(*page, text) for page, text in cases]
    assert_same_rows(
        collect_sorted_rows(extracted_df.select("page_id", "url", "html", "text")),
        expected,
    )
    assert_extra_columns_intact(extracted_df)


def test_entropy_takes_precedence_over_article_element(spark, either_path):
    pages, expected = [], []
    static_block = f"<div>{generate_text('fixed', 60)}</div>"
    about = "<h1>About us</h1><p>We write stories.</p>"
    for i in range(12):
        (markup, text), extra_text = make_article(i), generate_text(
            f"rest {i}", 30, per_line=30
        )
        split_page = f"<article>{markup}</article><div>{extra_text}</div>{static_block}<div>Visitor {i}</div>"
        mistagged_page = f"<article>{about}</article><div>{extra_text}</div>"
        pages += [
            (i, "http://a.example/", split_page),
            (100 + i, "http://b.example/", mistagged_page),
        ]
        expected += [(i, f"{text}\n{extra_text}"), (100 + i, extra_text)]
    extracted_df = extract_main_text(make_corpus_df(spark, pages, PAGE_SCHEMA))
    assert_same_rows(
        collect_sorted_rows(extracted_df.select("page_id", "text")), expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x41; &amp;amp;", "a&b <p> éA &amp;"),
        (
            "<P> one\n\t<B>t</b>wo<br>three <p><b>open<p></p><p>next",
            "one two three\nopen\nnext",
        ),
        (
            "<ul><li>a<li>b</ul>c<table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            '<p title="a>b">1 < 2<!-- <p>no -->, <svg><g>x</g></svg>3</div></span>',
            "1 < 2, 3",
        ),
        (
            "a<span hidden><span>b</span>c</span><button>d</button>e<p hidden>f<p>g",
            "ae\ng",
        ),
        ('<p class="not hidden">a<script>never closed <p>b', "a"),
    ],
)
def test_extracts_text_blocks_from_malformed_html(page, text):
    assert (
        Pruner(min_importance=0, furniture_weight=1).by_own_nodes(page.encode(), None)
        == text
    )


@given(st.lists(st.sampled_from(TAGS) | st.binary(max_size=4)).map(b"".join))
def test_described_node_paths_match_text_block_paths(page):
    _, nodes = describe(page)
    assert {node.path for node, _ in OutlineParser(page).blocks} == {
        path for path, *_ in nodes
    }


def test_does_not_shuffle_pages_for_large_hosts(spark, size_limit):
    size_limit(1000)
    pages = [
        (i, "a.example", f"<div>Menu</div><div>Story {i}</div>") for i in range(500)
    ]
    extracted_df = extract_main_text(make_corpus_df(spark, pages, PAGE_SCHEMA))
    assert not has_shuffle_or_join(extracted_df)
    assert all(row.text == f"Story {row.page_id}" for row in extracted_df.collect())


def test_handles_empty_input(spark):
    assert not extract_main_text(make_corpus_df(spark, [], PAGE_SCHEMA)).collect()
