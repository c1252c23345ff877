"""Extract elements, attributes and text from HTML.

Parsing runs entirely in the JVM. A regex splits a page on tags of a given name, skipping comments,
scripts and quoted attribute values, and ``aggregate`` pairs the start and end tags. All quantifiers
are possessive or lazy to avoid catastrophic backtracking on large or malformed pages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    try_element_at,
)

from jobsieve.functions.binding import ColumnOrName, bind, sql_let, sql_text

_NAME_END = r"(?=[\s/>])"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
# The attributes and the closing '>' of a tag. Quotes delimit a value only after '='.
_TAG_REST = rf"[^>=]*+(?:=\s*+(?:{_QUOTED})?+[^>=]*+)*+>?+"


def _raw_content_pattern(tag: str) -> str:
    """Build a regex for script or style content, which only the element's own end tag closes."""
    return rf"[^<]*+(?:<(?!/{tag}{_NAME_END})[^<]*+)*+"


def _raw_element_pattern(tag: str) -> str:
    return rf"{tag}{_NAME_END}{_TAG_REST}{_raw_content_pattern(tag)}[^>]*+>?+"


# Matches the markup that can follow an opening '<'. Any other '<' is literal text.
_MARKUP = "|".join(
    [
        r"/[a-z][^>]*+>?+",
        _raw_element_pattern("script"),
        _raw_element_pattern("style"),
        f"[a-z]{_TAG_REST}",
        r"!--.*?(?:-->|\z)",
        r"[!?][^>]*+>?+",
    ]
)


def _skip_to_tag_pattern(pattern: str) -> str:
    """Build a regex that consumes text and markup up to the next tag matching ``pattern``."""
    return rf"[^<]*+(?:(?!{pattern})<(?:{_MARKUP}|)[^<]*+)*+"


def _skip_to_attribute_pattern(name: str) -> str:
    """Build a regex that skips a tag's other attributes and matches the given attribute name."""
    target_attr = rf"{re.escape(name)}(?=[\s/>=])"
    other_attr = rf"(?!{target_attr})[^\s/>=]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
    return rf"(?:[\s/]++|{other_attr})*+{target_attr}"


@dataclass(frozen=True)
class Selector:
    """Selects elements by tag name and, optionally, by attribute value.

    A class value without spaces matches any one of an element's classes. Any other value must
    match the whole attribute.
    """

    tag: str
    attribute: str | None = None
    value: str = ""

    @property
    def boundary(self) -> str:
        """Regex for the beginning of any start or end tag with this name."""
        return f"</?{re.escape(self.tag)}{_NAME_END}"

    @property
    def start(self) -> str:
        """Regex for the beginning of a matching start tag."""
        tag_prefix = f"<{re.escape(self.tag)}{_NAME_END}"
        if self.attribute is None:
            return tag_prefix
        value = f"(?-i:{re.escape(self.value)})"
        is_single_word = " " not in self.value
        if is_single_word and self.attribute == "class":
            patterns = [
                rf"{q}(?:[^{q}]*?\s)??{value}(?:\s[^{q}]*+)?+{q}" for q in "\"'"
            ]
        else:
            patterns = [f"{q}{value}{q}" for q in "\"'"]
        if is_single_word:
            patterns.append(rf"{value}(?=[\s>])")
        return rf"{tag_prefix}{_skip_to_attribute_pattern(self.attribute)}\s*+=\s*+(?:{'|'.join(patterns)})"


def elements(
    html: ColumnOrName, selector: Selector, *, outermost: bool = False
) -> Column:
    """Return matching elements in document order, each as its start tag followed by its content.

    An unclosed element ends with its parent, at the next sibling if it is a list item, or otherwise
    at the end of the page. With ``outermost``, matches nested inside another match are excluded.
    """
    return bind(
        html,
        f"html -> if(html IS NULL, NULL, {_matching_elements_sql(selector, outermost)})",
    )


def first(html: ColumnOrName, *path: Selector) -> Column:
    """Follow nested selectors, taking the first match of each. Return null if any has no match."""
    for selector in path:
        # Fast path for a simple closed element. An empty capture group falls back to tag pairing.
        content = rf"(?![^<]*+(?!{selector.boundary})</){_skip_to_tag_pattern(selector.boundary)}"
        simple_element = rf"{selector.start}{_TAG_REST}{content}(?=</)"
        pattern = sql_text(
            rf"(?is)\A{_skip_to_tag_pattern(selector.start)}(?=<)({simple_element}|)"
        )
        fast_match = f"get(regexp_extract_all(html, {pattern}), 0)"
        remainder_pattern = sql_text(
            rf"(?is)\A{_skip_to_tag_pattern(selector.start)}(.*+)"
        )
        element_sql = _element_until_end_tag_sql(
            selector.tag, "rest", "left(html, length(html) - length(rest))"
        )
        fallback = sql_let(
            "rest", f"regexp_extract(html, {remainder_pattern})", element_sql
        )
        html = bind(
            html,
            "html -> "
            + sql_let("found", fast_match, f"if(found = '', {fallback}, found)"),
        )
    return html


def last(html: ColumnOrName, selector: Selector) -> Column:
    """Return the last matching element by start position, or null if there is none."""
    return try_element_at(elements(html, selector), lit(-1))


def attribute(element: ColumnOrName, name: str) -> Column:
    """Return an attribute of an element's start tag with entities decoded, or null if missing."""
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?+"""
    pattern = rf"(?is)\A<[^\s/>]++{_skip_to_attribute_pattern(name)}{value_pattern}"
    return decode_entities(get(_extract_matches(element, pattern, 1), 0))


def text(html: ColumnOrName) -> Column:
    """Strip tags, comments, scripts and styles, and decode entities. Whitespace is unchanged."""
    return decode_entities(
        regexp_replace(html, f"(?is)<(?:{_MARKUP})(?:<(?:{_MARKUP}))*+", "")
    )


def has_script(html: ColumnOrName, selector: Selector) -> Column:
    """Return whether the HTML contains a matching script element, even an unclosed one."""
    return rlike(html, lit(_skip_to_script_pattern(selector)))


def extract_script_text(html: ColumnOrName, selector: Selector) -> Column:
    """Return the content of the first matching script, or null if it is missing or unclosed."""
    pattern = (
        f"{_skip_to_script_pattern(selector)}({_raw_content_pattern('script')})</script"
    )
    return get(_extract_matches(html, pattern, 1), 0)


def decode_entities(escaped: ColumnOrName) -> Column:
    """Decode numeric and named HTML5 entities in a single, non-recursive pass."""
    return bind(escaped, _DECODE_ENTITIES_SQL)


def _matching_elements_sql(selector: Selector, outermost: bool) -> str:
    """Build SQL that extracts the matching elements from ``html``, which must not be null."""
    token_pattern = rf"(?is)(?:{selector.boundary}{_TAG_REST}|\A){_skip_to_tag_pattern(selector.boundary)}"
    start_pattern = sql_text(rf"(?is)\A{selector.start}")
    starts_match = f"pieces[at - 1] RLIKE {start_pattern}"
    if outermost:
        starts_match += " AND size(seen.open) = 0"
    # Other tags are inspected only when tags with this name are unbalanced.
    # `open` is a stack of unclosed matches as [token index, depth]; `spans` holds [start, end].
    empty_array = "CAST(array() AS array<array<int>>)"
    is_end_tag = "startswith(pieces[at - 1], '</')"
    ends_match = "get(seen.open, 0)[1] = seen.depth"
    element = "array_join(slice(pieces, s[0], s[1] - s[0]), '')"
    fallback = _element_until_end_tag_sql(
        selector.tag, element, "array_join(slice(pieces, 1, s[0] - 1), '')"
    )
    matches = f"""
        aggregate(
            sequence(1, size(pieces)),
            struct(0 AS depth, {empty_array} AS open, {empty_array} AS spans),
            (seen, at) -> CASE
                WHEN {is_end_tag} AND {ends_match} THEN struct(
                    seen.depth - 1 AS depth,
                    slice(seen.open, 2, size(seen.open)) AS open,
                    concat(seen.spans, array(array(seen.open[0][0], at))) AS spans)
                WHEN {is_end_tag} THEN struct(
                    seen.depth - 1 AS depth, seen.open AS open, seen.spans AS spans)
                WHEN {starts_match} THEN struct(
                    seen.depth + 1 AS depth,
                    concat(array(array(at, seen.depth + 1)), seen.open) AS open,
                    seen.spans AS spans)
                ELSE struct(seen.depth + 1 AS depth, seen.open AS open, seen.spans AS spans) END,
            seen -> transform(
                sort_array(concat(
                    seen.spans, transform(seen.open, head -> array(head[0], size(pieces) + 1)))),
                s -> if(seen.depth = 0 AND size(seen.open) = 0, {element}, {fallback})))"""
    return sql_let(
        "pieces", f"regexp_extract_all(html, {sql_text(token_pattern)}, 0)", matches
    )


def _element_until_end_tag_sql(tag_name: str, markup: str, preceding: str) -> str:
    """Build SQL that extracts the leading element of ``markup``, up to its own or implied end tag.

    The end tag of any element left open in the ``preceding`` HTML implicitly closes this one.
    """
    paired_tag = rf"(?is)</?(?!(?:script|style|br|hr|img|input){_NAME_END})[a-z]"
    token_pattern = sql_text(
        f"{paired_tag}{_TAG_REST}{_skip_to_tag_pattern(paired_tag)}"
    )
    # Each tag is stored as a regex that matches it, such as '</li(?=[\s/>])'. The stack of open
    # tags is a concatenated string.
    tag = f"concat(lower(regexp_extract(part, '^(</?[-:0-9A-Za-z]++)')), {sql_text(_NAME_END)})"
    start_tag = "replace(tag, '</', '<')"
    pop_offset = f"instr(walk.open, {start_tag}) + length({start_tag})"
    ends_parent = f"regexp_count(lower({preceding}), {start_tag}) > regexp_count(lower({preceding}), tag)"
    if tag_name not in ("a", "span"):
        # A paragraph cannot contain a block element, so ignore an unmatched </p> inside a block.
        ends_parent += " AND NOT startswith(tag, '</p(')"
    starts_sibling = "false"
    if tag_name == "li":
        in_same_list = "walk.seen > 0 AND walk.open NOT RLIKE '<[uo]l'"
        starts_sibling = f"startswith(tag, '<li(') AND {in_same_list}"
    token_count = f"""aggregate(
        transform(parts, part -> {tag}),
        struct(0 AS seen, '' AS open),
        (walk, tag) -> struct(walk.seen + int(walk.open IS NOT NULL) AS seen, CASE
            WHEN walk.open IS NULL OR {starts_sibling} THEN NULL
            WHEN NOT startswith(tag, '</') THEN concat(tag, walk.open)
            WHEN contains(walk.open, {start_tag})
                THEN if({pop_offset} > length(walk.open), NULL, substr(walk.open, {pop_offset}))
            WHEN NOT ({ends_parent}) THEN walk.open END AS open),
        walk -> walk.seen - int(walk.open IS NULL))"""
    element = f"array_join(slice(parts, 1, {token_count}), '')"
    return sql_let(
        "parts", f"regexp_extract_all({markup}, {token_pattern}, 0)", element
    )


def _skip_to_script_pattern(selector: Selector) -> str:
    return rf"(?is)\A{_skip_to_tag_pattern(selector.start)}{selector.start}{_TAG_REST}"


def _extract_matches(value: ColumnOrName, pattern: str, group: int) -> Column:
    return regexp_extract_all(value, lit(pattern), group)


def _build_entity_decoder_sql() -> str:
    # The lookup table is one string, " &amp; & &lt; < ...", with the common HTML4 entities first.
    entity_names = sorted(
        html5, key=lambda name: name.rstrip(";") not in name2codepoint
    )
    lookup_table = sql_text("".join(f" &{name} {html5[name]}" for name in entity_names))
    decoded = "substring_index(substr(names, found + length(part) + 2, 2), ' ', 1)"
    named_entity_sql = sql_let(
        "names",
        lookup_table,
        sql_let(
            "found",
            "instr(names, concat(' ', part, ' '))",
            f"if(found = 0, part, {decoded})",
        ),
    )
    # Browsers interpret code points 128 to 159 as Windows-1252.
    cp1252_chars = sql_text("".join(unescape(f"&#{code};") for code in range(128, 160)))
    digits = "regexp_extract(part, '(?i)^&#x?0*+([0-9a-f]{1,8});?$')"
    numeric_entity_sql = sql_let(
        "code",
        f"try_cast(conv({digits}, if(part ILIKE '&#x%', 16, 10), 10) AS int)",
        f"""CASE
            WHEN code BETWEEN 128 AND 159 THEN substr({cp1252_chars}, code - 127, 1)
            WHEN code BETWEEN 1 AND {0xD7FF} OR code BETWEEN {0xE000} AND {0x10FFFF}
                THEN decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32')
            ELSE '\ufffd' END""",
    )
    token_pattern = "(?i)[^&]++|&#[0-9]++;?|&#x[0-9a-f]++;?|&[a-z0-9]++[;=]?|&"
    return f"""escaped -> if(
        contains(escaped, '&'),
        array_join(transform(regexp_extract_all(escaped, '{token_pattern}', 0), part -> CASE
            WHEN part = '&' OR NOT startswith(part, '&') THEN part
            WHEN startswith(part, '&#') THEN {numeric_entity_sql}
            ELSE {named_entity_sql} END), ''),
        escaped)"""


_DECODE_ENTITIES_SQL = _build_entity_decoder_sql()
