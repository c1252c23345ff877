"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

Each text block is a graph node. A logistic classifier predicts its log-odds of being content,
which become the capacity of an edge from the source or, if negative, to the sink. Smoothness edges
connect adjacent and sibling blocks, with higher capacities for blocks that are closer in the DOM.
After computing the maximum flow, blocks still reachable from the source are labelled as content.
This keeps short lines inside an article and drops isolated sentences among menus.

Pages are unlabelled, so the classifier is trained on weak labels derived from semantic markup
(``article`` versus ``nav``, ``footer``, etc.). It uses only shallow text and structural features,
so it also generalizes to pages without such markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobsieve.llm.documents import bounded_sample, map_texts, text_or_empty
from jobsieve.llm.html_blocks import Block, Element, Page, parse_page
from jobsieve.llm.min_cut import solve_min_cut
from jobsieve.operators.skew import ensure_min_parallelism

# Prior weight of each block feature, used as both the initial value and the regularization target.
PRIOR_WEIGHTS = {
    "bias": -3.5,
    "log_length": 0.5,
    "link_share": -3.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 0.8,
    "in_densest_element": 3.0,
}
_PRIOR_STRENGTH = 0.02

# The cap on the classifier's log-odds, and the log-odds offsets derived from markup.
_MAX_SHAPE_LOG_ODDS = 4.0
_IN_BOILERPLATE = -10.0
_BESIDE_ARTICLE = -4.0
_IN_ARTICLE = 6.0
_UNITS_PER_NAT = 100
_MAX_TREE_DISTANCE = 8

_PARAGRAPH_TAGS = {"p", "pre", "blockquote"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SENTENCE_ENDS = '.!?…。！？"”»'


def fit_block_weights(
    pages: DataFrame,
    *,
    html_col: str = "html",
    sample_pages: int = 500,
    blocks_per_page: int = 200,
) -> list[float]:
    """Fit the classifier on up to ``blocks_per_page`` blocks from each of ``sample_pages`` pages.

    Returns the :data:`PRIOR_WEIGHTS` values if the input is empty or its markup yields no labels.
    """
    sample_df = bounded_sample(pages.select(html_col), sample_pages, html_col)
    examples_col = map_texts(
        partial(_build_training_examples, blocks_per_page),
        "array<double>",
        text_or_empty(html_col),
    )
    values = (
        sample_df.select(examples_col)
        .toArrow()[0]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    examples = values.reshape(-1, len(PRIOR_WEIGHTS) + 1)
    features = examples[:, :-1]
    labels = examples[:, -1]

    # A fixed Hessian bound guarantees monotonic convergence (Böhning and Lindsay, 1988).
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    l2_penalty = _PRIOR_STRENGTH * max(len(labels), sample_pages)
    hessian_bound = features.T @ features / 4 + l2_penalty * np.eye(len(prior))
    for _ in range(100):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights = weights - np.linalg.solve(
            hessian_bound, features.T @ errors + l2_penalty * (weights - prior)
        )
    return weights.round(4).tolist()


def extract_main_text(
    pages: DataFrame,
    weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values()),
    *,
    html_col: str = "html",
    smoothness: float = 1.5,
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks, space-separated in document order.

    Character references are decoded and Unicode whitespace is collapsed. Null, empty and
    all-boilerplate pages produce an empty string. Truncated or malformed HTML is parsed on a
    best-effort basis. ``smoothness`` is the penalty, in nats, for giving adjacent siblings
    different labels. Ties are resolved by dropping the block.

    Long pages are not truncated, and empty input returns no rows. Other columns are preserved,
    but an existing ``text`` column is overwritten. Duplicate rows get identical results.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(source, weights, smoothness)
            for source in sources.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return ensure_min_parallelism(pages).withColumn(
        "text", map_texts(extract_batch, "string", text_or_empty(html_col))
    )


def extract_page_text(source: str, weights: Sequence[float], smoothness: float) -> str:
    page = parse_page(source)
    features, markup_log_odds = _extract_block_features(page)
    log_odds = (features @ weights).clip(
        -_MAX_SHAPE_LOG_ODDS, _MAX_SHAPE_LOG_ODDS
    ) + markup_log_odds
    node_scores = np.rint(log_odds * _UNITS_PER_NAT).astype(int).tolist()
    content_mask = solve_min_cut(
        node_scores, _build_smoothness_edges(page.blocks, smoothness * _UNITS_PER_NAT)
    )
    return " ".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _build_training_examples(blocks_per_page: int, sources: pa.Array) -> pa.Array:
    """Return flattened features and weak labels for evenly spaced labelled blocks of each page."""
    examples = []
    for source in sources.to_pylist():
        features, markup_log_odds = _extract_block_features(parse_page(source))
        labelled = np.column_stack([features, markup_log_odds > 0])[
            markup_log_odds != 0
        ]
        examples.append(labelled[:: len(labelled) // blocks_per_page + 1].ravel())
    return pa.array(examples, pa.list_(pa.float64()))


def _extract_block_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's feature vector and markup-based log-odds offset."""
    boilerplate = _find_boilerplate_elements(page)
    candidates = [block for block in page.blocks if block.element not in boilerplate]
    densest_subtree = _with_descendants(page, _find_densest_element(candidates))
    article_elements = _find_article_elements(page, candidates)

    features, markup_log_odds = [], []
    for block in page.blocks:
        element = block.element
        link_density = block.link_chars / len(block.text)
        features += (
            1,
            math.log(len(block.text)),
            link_density,
            block.text[-1] in _SENTENCE_ENDS,
            element.tag in _PARAGRAPH_TAGS,
            element.tag in _HEADING_TAGS,
            element in densest_subtree,
        )
        if element in boilerplate:
            markup_log_odds.append(_IN_BOILERPLATE)
        elif element in article_elements:
            markup_log_odds.append(_IN_ARTICLE * (1 - link_density))
        else:
            markup_log_odds.append(_BESIDE_ARTICLE if article_elements else 0)
    return np.array(features, float).reshape(-1, len(PRIOR_WEIGHTS)), np.array(
        markup_log_odds, float
    )


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants.

    Weak signals, such as a ``with-sidebar`` class or a form tag, are ignored on wrappers that
    contain the headline and most of the non-link text. An ``h1`` inside its article's own header
    is not treated as boilerplate either.
    """
    non_link_chars: Counter[Element] = Counter()
    for block in page.blocks:
        non_link_chars[block.element] += len(block.text) - block.link_chars
    has_headline = {
        element for element in page.elements if element.tag in ("h1", "main")
    }
    for element in reversed(page.elements[1:]):
        if element in has_headline:
            has_headline.add(element.parent)
        if not element.surrounds or element in has_headline:
            non_link_chars[element.parent] += non_link_chars[element]
    wrappers = {
        el
        for el in has_headline
        if 2 * non_link_chars[el] > non_link_chars[page.elements[0]]
    }

    boilerplate_roots = {el for el in page.elements if el.surrounds > (el in wrappers)}
    boilerplate = _with_descendants(page, boilerplate_roots)
    articles = {
        el for el in page.elements if el.tag in ("article", "main")
    } - boilerplate
    return boilerplate - {
        el for el in _with_descendants(page, articles) if el.tag == "h1"
    }


def _find_article_elements(page: Page, candidates: list[Block]) -> set[Element]:
    for tag in ("article", "main"):
        elements = _with_descendants(
            page, {el for el in page.elements if el.tag == tag}
        )
        if any(block.element in elements for block in candidates):
            return elements
    return set()


def _find_densest_element(candidates: list[Block]) -> set[Element]:
    """Find the element with the most non-link text directly below it; grandchildren count half."""
    scores: Counter[Element] = Counter()
    for block in candidates:
        container = block.element
        if container.tag in _PARAGRAPH_TAGS or container.tag in _HEADING_TAGS:
            container = container.parent
        scores[container] += 2 * (len(block.text) - block.link_chars)
        if container.parent:
            scores[container.parent] += len(block.text) - block.link_chars
    return {element for element, _ in scores.most_common(1)}


def _with_descendants(page: Page, roots: set[Element]) -> set[Element]:
    elements = set(roots)
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements


def _build_smoothness_edges(
    blocks: list[Block], strength: float
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between adjacent blocks and between non-adjacent same-tag siblings."""
    for index, (block_a, block_b) in enumerate(pairwise(blocks)):
        distance = _tree_distance(block_a.element, block_b.element)
        yield index, index + 1, round(strength / max(distance - 1, 1))
    last_sibling: dict[tuple[Element | None, str], int] = {}
    for index, block in enumerate(blocks):
        sibling_key = (block.element.parent, block.element.tag)
        if last_sibling.get(sibling_key, index) < index - 1:
            yield last_sibling[sibling_key], index, round(strength / 2)
        last_sibling[sibling_key] = index


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
