"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    collect_sorted_rows,
    with_extra_columns,
)
from touchline.frames.columns import create_local_df
from touchline.llm.html_tokens import tokenize
from touchline.llm.main_text import (
    max_sum_subarray,
    extract_main_text,
    fit_token_weights,
)
from touchline.llm.page_examples import generate_labelled_pages
from touchline.llm.queries import page_main_texts
from touchline.queries.inputs import load_table

FIRST, SECOND, OTHER = (generate_text(60, seed) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/'>Home page</a>" * 6 + "</ul>"


@pytest.fixture(scope="module")
def weights(spark):
    return fit_token_weights(generate_labelled_pages(spark))


def extract_texts(spark, weights, pages):
    pages_df = create_local_df(
        spark, list(enumerate(pages)), "page_id bigint, html string"
    )
    return [
        row.text
        for row in extract_main_text(pages_df, weights).orderBy("page_id").collect()
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_sum_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[max_sum_subarray(scores)]) == max_sum


def test_words_score_positive_and_tags_negative(weights):
    tokens = tokenize(
        f"<nav>{MENU_HTML}</nav><article><p>{FIRST}<aside>ad</aside></article><footer>x</footer>"
    )
    assert all(
        weights.score(token) > 0 if token.words else weights.score(token) < 0
        for token in tokens
    )


def test_handles_varied_layouts_and_malformed_html(spark, weights):
    both_paragraphs = f"{FIRST}\n\n{SECOND}"
    expected_by_html = {
        f"<div>{MENU_HTML}</div><div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>"
        f"<div>{MENU_HTML}</div><div>© Someone</div>": f"Title\n\n{both_paragraphs}",
        f"<table><tr><td>{MENU_HTML}<td>{FIRST}<br><br>{SECOND}<tr><td><a href=x>Imprint</a></table>": both_paragraphs,
        f"<div class='entry-content'><p>{FIRST}</p><div class='adSlot'>{OTHER}</div><p>{SECOND}</p></div>"
        f"<div id=comments><article><p>{OTHER} {OTHER} {OTHER}</p></article></div>": both_paragraphs,
        f"<body class='sidebar'><header>{OTHER}</header><form><article><header><h1>T</h1></header><p>{FIRST}<p>End."
        f"<footer>{OTHER}</footer></article></form>": f"T\n\n{FIRST}\n\nEnd.",
        "<title>no</title><script>a='</p><p>no'</script><!-- <p>no --><ARTICLE><P title='a>b'>x &lt;b&gt; &amp;amp;"
        " <i>in</i>line\n\t 1 < 2<br>caf&#233;<style>p{}</style><p hidden>no</p>": "x <b> &amp; inline 1 < 2 café",
        f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>": "",
        "just text": "just text",
    }
    assert extract_texts(spark, weights, list(expected_by_html)) == list(
        expected_by_html.values()
    )


ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd."


def test_extracts_article_inside_boilerplate_like_wrapper(spark, weights):
    pages = [
        f"<div class=content-sidebar-wrap><div class=content>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}</div></div>",
        f"<div class='page sidebar-right'><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside></div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=respond>{OTHER}</div>",
        f"<div class='post category-social tag-menu'>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
        f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></form>",
    ]
    assert extract_texts(spark, weights, pages) == [ARTICLE_TEXT] * len(pages)


def test_excludes_unmarked_boilerplate_around_article(spark, weights):
    sections = ARTICLE_HTML.replace("<p>", "<section><div><p>").replace(
        "</p>", "</p></div></section>"
    )
    pages = [
        f"<div class=a>{MENU_HTML}</div><div class=b><p>Offer</p></div><div class=c>{ARTICLE_HTML}</div><div>{OTHER}</div>",
        f"<table><tr><td>Site name<tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</td></tr><tr><td>All rights reserved</table>",
        f"<main><div>{ARTICLE_HTML}<h3>2 Comments</h3><p>{OTHER} {OTHER}</p><p>{OTHER}</p></div></main>",
        f"<main><article>{ARTICLE_HTML}</article><article><h3><a href=x>Next</a></h3><p>{OTHER}</p></article></main>",
        f"<aside><h1>About</h1><p>{OTHER} {OTHER} {OTHER}</p></aside><div>{sections}</div>",
        f"<div><section><h1>Title</h1><p>{FIRST}</section><section><p>{SECOND}<p>End.</section></div>",
        f"<div><h1>Site</h1><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML.replace('h1', 'h2')}</article><div>Imprint</div></div>",
    ]
    assert extract_texts(spark, weights, pages) == [ARTICLE_TEXT] * len(pages)


TAGS = "div article main form nav h1 h2 h3 p a li br".split()
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<div class=ad>",
    " Comments ",
    f" {FIRST} ",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_tokenize_preserves_all_words_in_malformed_html(fragments):
    expected_words = [
        word
        for fragment in fragments
        if fragment[0] != "<"
        for word in fragment.split()
    ]
    assert [
        word for token in tokenize("".join(fragments)) for word in token.text.split()
    ] == expected_words


def test_accuracy_on_held_out_pages(spark, weights):
    pages_df = generate_labelled_pages(spark, seed=1).withColumnRenamed("text", "truth")
    assert (
        extract_main_text(pages_df, weights)
        .selectExpr("avg(int(text = truth))")
        .first()[0]
        > 0.9
    )


def test_training_labels_determine_extracted_content(spark):
    page = f"<div><p>{FIRST}</p></div><div><ul><li>{SECOND}</li></ul></div>"
    for expected in (FIRST, SECOND):
        labelled_df = create_local_df(
            spark, [(page, expected)] * 30 + [(None, None)], "html string, text string"
        )
        fitted_weights = fit_token_weights(labelled_df)
        assert extract_texts(spark, fitted_weights, [page]) == [expected]


def test_extracts_articles_from_sample_pages(spark, medium_data):
    pages_by_id = collect_by_id(load_table(spark, medium_data, "pages"), "page_id")
    for row in page_main_texts(spark, medium_data).collect():
        article = re.search(
            "<article>(.*)</article>", pages_by_id[row.page_id].html, re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            text := "\n\n".join(filter(None, blocks)),
            len(text),
        )


def test_handles_edge_case_rows(spark, weights):
    long_page = "<article>" + "<p><b>one word" * 30_000
    tied_page = f"<p>a b</p>{'<div></div>' * 9}<p>c d</p>"
    adversarial_pages = [
        "<" * 50_000,
        "<a " * 50_000,
        "<div>" * 50_000 + "</p>" * 50_000,
        "&#" + "9" * 5000,
    ]
    texts = extract_texts(
        spark, weights, [None, "", long_page, tied_page, *adversarial_pages]
    )
    assert texts == [
        "",
        "",
        "\n\n".join(["one word"] * 30_000),
        "a b",
        adversarial_pages[0],
        "",
        "",
        "�",
    ]

    pages_df = with_extra_columns(
        create_local_df(spark, [(None, "<p>a")] * 2, "page_id bigint, html string"),
        "text",
    )
    assert (
        collect_sorted_rows(extract_main_text(pages_df, weights))
        == [(None, "<p>a", "a", "clutter")] * 2
    )
    assert (
        extract_main_text(
            pages_df.limit(0), fit_token_weights(pages_df.limit(0))
        ).count()
        == 0
    )
