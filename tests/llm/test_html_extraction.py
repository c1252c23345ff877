import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobsieve.llm import queries
from jobsieve.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from jobsieve.llm.min_cut import solve_min_cut
from tests.llm.corpora import read_stored_rows

# Building blocks for synthetic HTML pages.
ONE = "The river rose for three days and then, just as the town gave up, it began to fall again."
SECOND_PARAGRAPH = "Nobody could say why the old bridge had held, though everybody had a theory to offer."
ARTICLE_HTML = f"<h1>Flood</h1><p>{ONE}<p>So.<p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = "<ul>" + "<li><a href='/a>b'>Section</a>" * 5 + "</ul>"
COMMENT_HTML = (
    "<p>I was there at the time and it was nothing like that at all, believe me.</p>"
)
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU_HTML}</header><article>{ARTICLE_HTML}</article><footer>{COMMENT_HTML}</footer>",
    f"<div>{MENU_HTML}</div><div>Buy now!</div><div>{ARTICLE_HTML}</div><div>&copy; 2024 Paper Ltd.</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    f"<main>{ARTICLE_HTML}<section id=comments>{f'<article>{COMMENT_HTML}</article>' * 9}</section></main>",
    f"<form><div class='with-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_HTML}</form>",
    f"<div class=cookieNotice>{COMMENT_HTML}</div><article>{ARTICLE_HTML}{MENU_HTML}<form>{COMMENT_HTML}</form></article>",
    f"<article><header><h1>Flood</h1>By us</header><p>{ONE}<div class='ad-slot'>{COMMENT_HTML}</div>"
    f"<p>So.<aside>{COMMENT_HTML}</aside><p hidden>x<p>{SECOND_PARAGRAPH}<button>Share</button></article><p>Next</p>",
]


def extract(page_html, smoothness=1.5):
    return extract_page_text(page_html, list(PRIOR_WEIGHTS.values()), smoothness)


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_weights(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@given(st.data(), st.lists(st.integers(-9, 9), min_size=2, max_size=7))
def test_min_cut_returns_minimum_cost_labelling(data, node_scores):
    nodes = st.integers(0, len(node_scores) - 1)
    edges = data.draw(st.lists(st.tuples(nodes, nodes, st.integers(0, 6)), max_size=12))

    def compute_cost(labels):
        unary_cost = sum(
            max(-score if label else score, 0)
            for score, label in zip(node_scores, labels)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    all_labellings = product([False, True], repeat=len(node_scores))
    assert tuple(solve_min_cut(node_scores, edges)) == min(
        all_labellings, key=compute_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(layout, fitted):
    assert (
        extract(layout)
        == extract_page_text(layout, fitted, 1.5)
        == f"Flood {ONE} So. {SECOND_PARAGRAPH}"
    )


def test_smoothing_keeps_link_block_between_content_blocks():
    page = f"<div><p>{ONE}<p><a href=x>the full report</a><p>{SECOND_PARAGRAPH}</div>"
    assert extract(page, smoothness=0) == f"{ONE} {SECOND_PARAGRAPH}"
    assert extract(page) == f"{ONE} the full report {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "body, text",
    [
        (
            "<p>a<b>b</b>\n c<br>d &amp;lt; &#x41;&nbsp;&eacute; 1 < 2",
            "ab c d &lt; A é 1 < 2",
        ),
        (
            "<p>a<script>'</p>'</SCRIPT><style>p{}</style><!-- <p>x -->b<p>c<a href='",
            "ab c",
        ),
        ("</div></b><p>a<!-- never closed <p>b", "a"),
        ("<p>&#" + "9" * 5000 + ";&#xD800;", "��"),
        ("<div>deep " * 20_000, " ".join(["deep"] * 20_000)),
    ],
    ids=["inline", "unrendered", "stray", "references", "deep"],
)
def test_decodes_entities_and_handles_malformed_html(body, text):
    assert extract(f"<title>T</title><article>{body}") == text


def test_handles_null_empty_and_duplicate_pages_and_empty_input(spark):
    rows = [(None, None), (2, ""), (3, f"<nav>{MENU_HTML}</nav>"), (4, ONE), (4, ONE)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    actual = (
        extract_main_text(pages_df, fit_block_weights(pages_df))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == ["", "", "", ONE, ONE]
    assert fit_block_weights(pages_df.limit(0)) == list(PRIOR_WEIGHTS.values())
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_text_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, page_html in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("(?s)<article>.*</article>", page_html)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        queries.extract_page_main_texts(spark, sample_dir).collect()
    ) == sorted(expected)
