"""Tests for parsing HTML and embedded JSON. The malformed markup is synthetic test data."""

import html
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from jobsieve.functions import markup
from jobsieve.functions.json_text import (
    get_json_path,
    extract_embedded_json,
    find_last_member_with_key,
)
from jobsieve.functions.markup import Selector
from tests import plain_pages
from tests.support import evaluate_expression

CARD = Selector("div", "class", "card")
DATA_SCRIPT_SELECTOR = Selector("script", "id", "data")

_LEAF_STRATEGY = st.sampled_from(
    [
        "a",
        " ",
        "ż",
        "1 < 2",
        "&amp;lt;",
        "<br>",
        "<!-- <div class=card> -->",
        '<img alt="</div>">',
    ]
    + ["<script>'<div class=card>'</script>", "<style>div > p {}</style>"]
)
_START_TAG_STRATEGY = st.sampled_from(
    [
        "div",
        "DIV class=card",
        "div id='a>b' class='x card'",
        'div class="cards"',
        "span class=card",
    ]
    + ['div data-class="card"', "div title=' class=card '", 'div\nclass = "card\ty"']
)
_HTML_TREE_STRATEGY = st.recursive(
    _LEAF_STRATEGY,
    lambda child_strategy: st.builds(
        lambda start_tag, children: f"<{start_tag}>{''.join(children)}</{start_tag.split()[0]}>",
        _START_TAG_STRATEGY,
        st.lists(child_strategy, max_size=4),
    ),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_HTML_TREE_STRATEGY, min_size=25, max_size=25))
def test_element_text_matches_tree_parser(spark, pages):
    element_texts = evaluate_expression(
        spark, transform(markup.elements("x", CARD), markup.text), pages
    )
    trees = map(plain_pages.parse, pages)
    assert element_texts == [
        [card.text for card in tree.find_all("div", "class", "card")] for tree in trees
    ]


def test_unclosed_elements_extend_to_end_of_input_and_unmatched_end_tags_are_ignored(
    spark,
):
    pages = [
        "</div><div class=card>a<div>b</div>c",
        "<div class=card>a<b hre",
        "",
        None,
    ]
    assert evaluate_expression(spark, markup.text(markup.first("x", CARD)), pages) == [
        "abc",
        "a",
        None,
        None,
    ]


def test_unclosed_element_ends_with_its_parent(spark):
    cases = {
        "<div><span class=x>Acme</div>Other text<span>WFH</span>": "Acme",
        "<div><span class=x>A<b>c</b><div>m</div>e</DIV>Other text": "Acme",
        "<span><p><span class=x>Acme</p>Other text</span>": "Acme",
        "<div><span class=x>Ac</i><!-- </div> --><script>'</div>'</script>me</div>Other": "Acme",
    }
    text_expr = markup.text(markup.first("x", Selector("span", "class", "x")))
    assert evaluate_expression(spark, text_expr, list(cases)) == list(cases.values())


def test_unclosed_list_item_ends_at_next_sibling(spark):
    cases = {
        "<ul><li class=x>Contract<li><span>Berlin</span></ul>": "Contract",
        "<ul><li class=x>a<ul><li>b<li>c</ul>d</li> <li>e</li></ul>": "abcd",
        "<ol><li>a<li class=x>b</ol>c": "b",
    }
    text_expr = markup.text(markup.last("x", Selector("li", "class", "x")))
    assert evaluate_expression(spark, text_expr, list(cases)) == list(cases.values())


def test_outermost_excludes_nested_matches(spark):
    page = "<div class=card>a<div class=card>b</div></div><div class=card>c</div>"
    outermost = transform(markup.elements("x", CARD, outermost=True), markup.text)
    assert evaluate_expression(spark, outermost, [page]) == [["ab", "c"]]


def test_class_selector_with_space_requires_exact_attribute_match(spark):
    page = '<p class="a b">1</p><p class="b a">2</p><p class="a b c">3</p><p class="A b">4</p>'
    assert evaluate_expression(
        spark, markup.text(markup.last("x", Selector("p", "class", "a b"))), [page]
    ) == ["1"]


def test_extracts_attribute_values(spark):
    cases = {
        '<a href="/x?a=1&amp;b=2&copy=3">': "/x?a=1&b=2&copy=3",
        "<a title='href=\"no\"' HREF = 'it\"s'>": 'it"s',
        "<a data-href=no href=/bare class=x>": "/bare",
        "<a href>": "",
        "<a hreflang=en><b href=inner>": None,
    }
    assert evaluate_expression(
        spark, markup.attribute("x", "href"), list(cases)
    ) == list(cases.values())


def test_entity_decoding_matches_stdlib(spark):
    named = [f"a&{name} b" for name in html.entities.html5]
    numeric = [
        "&#322;",
        "&#X17c",
        "&#0000065;",
        "&#128021;",
        "&#150;",
        "&#0;",
        "&#xD800;",
        "&#65279;",
    ]
    edge_cases = [
        "&#99999999999999999999;",
        "&amp;amp;",
        "R&D",
        "&",
        "&;",
        "&#;",
        "&nosuch;",
    ]
    cases = named + numeric + edge_cases
    assert evaluate_expression(spark, markup.decode_entities("x"), cases) == list(
        map(html.unescape, cases)
    )


@pytest.mark.parametrize(
    "noise",
    ["<a ", '<a b="', "<!--", "<script>", "<p>text</p>", "<div></div>", "<div>"],
)
def test_large_page_does_not_overflow_stack_or_hang(spark, noise):
    page = "<div class=card>found</div>" + noise * 200_000
    for select_element in (markup.first, markup.last):
        assert evaluate_expression(
            spark, markup.text(select_element("x", CARD)), [page]
        ) == ["found"]


def test_embedded_json_is_null_for_invalid_json_or_unclosed_script(spark):
    malformed = [
        '{"a": 1} x',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "",
    ]
    malformed += ['{"a": 1},"page":"x"', '{"a": 1},{}', '{},"reached_end":true}']
    pages = [f"<script id=data>{text}</script>" for text in malformed] + [
        '<script id=data>{"a": 1}'
    ]
    assert evaluate_expression(
        spark, extract_embedded_json("x", DATA_SCRIPT_SELECTOR), pages
    ) == [None] * len(pages)
    assert all(
        evaluate_expression(spark, markup.has_script("x", DATA_SCRIPT_SELECTOR), pages)
    )


def test_json_numbers_keep_original_formatting(spark):
    document = r'{"s": "1 \" 2", "a": {"b": [100.50, -1e4, 12345678.5, "7", null]}}'
    page = f"<script id=data>{document}</script>"
    numbers = get_json_path(
        extract_embedded_json("x", DATA_SCRIPT_SELECTOR), "a.b", "array<string>"
    )
    assert evaluate_expression(spark, numbers, [page]) == [
        ["100.50", "-1e4", "12345678.5", "7", None]
    ]


def test_finds_last_member_in_document_order_even_with_null_title(spark):
    document = json.dumps(
        {
            "z": {"b": {"title": 1}},
            "a": {"b": {"title": None}},
            "m": {"b": ["title"]},
            "n": 5,
        }
    )
    assert evaluate_expression(
        spark, find_last_member_with_key("x", "b", "title")["key"], [document, "[]"]
    ) == ["a", None]


def test_json_encoded_string_is_not_treated_as_object(spark):
    object_member = {"b": {"title": 'The "real" one\\'}}
    document = json.dumps({"real": object_member, "decoy": '{"b":{"title":"Decoy"}}'})
    documents = [document, document.replace('\\"D', "\\u0022D")]
    members = evaluate_expression(
        spark, find_last_member_with_key("x", "b", "title"), documents
    )
    assert [(key, json.loads(value)) for key, value in members] == [
        ("real", object_member)
    ] * 2
