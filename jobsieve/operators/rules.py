"""Apply the two manually maintained rule tables: value translations and exclusion patterns.

Rules are compiled into column expressions, so applying them needs neither a join nor a shuffle.
Rules are collected to the driver one page at a time, and larger tables are applied page by page.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    lower,
    nvl2,
    size,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from jobsieve.functions.binding import bind
from jobsieve.operators.skew import lookup_join
from jobsieve.schemas import ATTRIBUTE_COLUMNS
from jobsieve.sources.scratch import materialize

RULES_PER_PAGE = 1_000

# Maps each allowed ``pcolumn`` value of a filter rule to the posting column it targets.
FILTER_TARGETS = {
    "key_words": "key_words",
    "title": "title",
    "company": "company_name",
    "experience": "experience",
}


def trim_attributes(
    postings: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Trim leading and trailing spaces, preserving tabs and line breaks."""
    return postings.withColumns({name: trim(name) for name in columns})


def translate_values(
    postings: DataFrame, rules: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Apply the exact-match translation rules in a single pass, ordered by ``id_``.

    Rules chain: a later rule can rewrite an earlier rule's output, but not the reverse.
    """
    pages = _paginate_rules(rules.where("pkey IS NOT NULL"))
    page = next(pages)
    if len(page) < RULES_PER_PAGE:
        mapping = _compose_translation_map(page)
        return postings.withColumns(
            {name: _lookup_translation(mapping, name) for name in columns}
        )

    values_df = postings.select(explode(array(*columns)).alias("raw")).distinct()
    initial_df = values_df.selectExpr("raw", "raw AS translated", "0 AS rules_fired")
    lookup_df = materialize(
        _apply_rule_pages(initial_df, chain([page], pages), _apply_translation_page)
    )
    column_order = postings.columns
    for name in columns:
        joined_df = lookup_join(
            postings, lookup_df.selectExpr(f"raw AS {name}", "translated"), name
        )
        postings = joined_df.withColumn(name, col("translated")).select(*column_order)
    return postings


def trace_translation(values: DataFrame, rules: DataFrame, column: str) -> DataFrame:
    """Translate ``column`` in one pass, adding ``translated`` and a ``rules_fired`` count."""
    initial_df = values.withColumns({"translated": col(column), "rules_fired": lit(0)})
    return _apply_rule_pages(
        initial_df,
        _paginate_rules(rules.where("pkey IS NOT NULL")),
        _apply_translation_page,
    )


def is_active_filter() -> Column:
    """Return whether a filter rule is active. Only rules with 'exclude' logic take effect."""
    has_known_target = col("pcolumn").isin(list(FILTER_TARGETS))
    return (
        expr("pkey IS NOT NULL AND plogic = 'exclude'") & has_known_target
    ).eqNullSafe(True)


def match_filters(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matched_rules``, the ids of the active filter rules that a posting matches."""
    active_df = rules.where(is_active_filter()).selectExpr(
        "id_", "lower(pkey) AS pkey", "pcolumn"
    )
    initial_df = postings.withColumn(
        "matched_rules", expr("CAST(array() AS array<bigint>)")
    )
    return _apply_rule_pages(initial_df, _paginate_rules(active_df), _apply_filter_page)


def flag_excluded(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add an ``excluded`` flag that is true when any active filter rule matches."""
    matched_df = match_filters(postings, rules)
    return matched_df.withColumn("excluded", size("matched_rules") > 0).drop(
        "matched_rules"
    )


def contains_pattern(text: Column, key: str) -> Column:
    """Return whether ``text`` is LIKE '%key%', where a backslash escapes any next character.

    Each segment between two ``%`` is matched at its first occurrence with an atomic group, so a
    key with many wildcards cannot stall a task with catastrophic backtracking.
    """
    segments: list[list[str]] = [[]]
    for token in re.findall(r"\\?.", f"{key}%", re.DOTALL):
        if token == "%":
            segments.append([])
        else:
            segments[-1].append(token)
    *unanchored, suffix = segments
    if len(unanchored) == 1 and not suffix and "_" not in unanchored[0]:
        return text.contains("".join(token[-1] for token in unanchored[0]))

    def to_regex(segment: list[str]) -> str:
        return "".join(
            "." if token == "_" else rf"\x{{{ord(token[-1]):x}}}" for token in segment
        )

    pattern = "".join(f"(?>.*?{to_regex(segment)})" for segment in unanchored)
    return text.rlike(rf"(?s)\A{pattern}.*{to_regex(suffix)}\z")


def _paginate_rules(rules: DataFrame) -> Iterator[list[Row]]:
    remaining_df = rules
    while True:
        page = remaining_df.orderBy("id_").limit(RULES_PER_PAGE).collect()
        yield page
        if len(page) < RULES_PER_PAGE:
            return
        remaining_df = rules.where(col("id_") > page[-1].id_)


def _apply_rule_pages(
    rows: DataFrame,
    pages: Iterable[list[Row]],
    apply_page: Callable[[DataFrame, list[Row]], DataFrame],
) -> DataFrame:
    for page_index, page in enumerate(pages):
        rows = apply_page(materialize(rows) if page_index else rows, page)
    return rows


def _compose_translation_map(page: list[Row]) -> Column:
    """Map each key to the final result of its rule chain, composing the rules in reverse order."""
    mapping: dict[str, dict] = {}
    for rule in reversed(page):
        resolved = mapping.get(rule.pvalue, {"value": rule.pvalue, "fired": 0})
        mapping[rule.pkey] = {
            "value": resolved["value"],
            "fired": resolved["fired"] + 1,
        }
    return from_json(
        lit(json.dumps(mapping)), "map<string, struct<value string, fired int>>"
    )


def _lookup_translation(mapping: Column, column: str) -> Column:
    translation = try_element_at(mapping, column)
    return nvl2(translation, translation["value"], column)


def _apply_translation_page(values: DataFrame, page: list[Row]) -> DataFrame:
    mapping = _compose_translation_map(page)
    fired_count = zeroifnull(try_element_at(mapping, "translated")["fired"])
    return values.withColumns(
        {
            "translated": _lookup_translation(mapping, "translated"),
            "rules_fired": col("rules_fired") + fired_count,
        }
    )


def _apply_filter_page(postings: DataFrame, page: list[Row]) -> DataFrame:
    def match_rules(rules: list[Row], text: Column) -> Column:
        return array(
            *(when(contains_pattern(text, rule.pkey), rule.id_) for rule in rules)
        )

    matches = []
    for target, column in FILTER_TARGETS.items():
        if rules := [rule for rule in page if rule.pcolumn == target]:
            matches.append(bind(lower(column), partial(match_rules, rules)))
    return postings.withColumn(
        "matched_rules", array_compact(concat("matched_rules", *matches))
    )
