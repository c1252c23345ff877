"""Format and parse lists stored as PostgreSQL-style array literals: ``{SQL,"Apache Spark"}``."""

from __future__ import annotations

from pyspark.sql import Column

from jobsieve.functions.binding import ColumnOrName, bind, sql_text

_NEEDS_QUOTES = sql_text(r'(?i)\A(?:null)?\z|[\s,{}"\\]')
_NEEDS_BACKSLASH = sql_text(r'["\\]')
_BACKSLASH_REPLACEMENT = sql_text(r"\\$0")
_ESCAPE_SEQUENCE = sql_text(r"(?s)\\(.)")
_ELEMENT = r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^,{}"\\]++)'
_FLAT_LIST = sql_text(rf"\A\{{{_ELEMENT}(?:,{_ELEMENT})*+\}}\z")

_FORMAT_ELEMENT_SQL = f"""item -> if(
    item RLIKE {_NEEDS_QUOTES},
    concat('"', regexp_replace(item, {_NEEDS_BACKSLASH}, {_BACKSLASH_REPLACEMENT}), '"'),
    item)"""


def _format_list_sql(items: str, formatter: str) -> str:
    return f"{items} -> concat('{{', array_join(transform({items}, {formatter}), ',', 'NULL'), '}}')"


def format_list(items: ColumnOrName) -> Column:
    """Serialize an array of strings as an array literal."""
    return bind(items, _format_list_sql("items", _FORMAT_ELEMENT_SQL))


def format_nested_list(lists: ColumnOrName) -> Column:
    """Serialize an array of arrays, which may differ in length, as ``{{1,2},{3}}``."""
    return bind(
        lists, _format_list_sql("lists", _format_list_sql("items", _FORMAT_ELEMENT_SQL))
    )


def format_bullet_list(items: ColumnOrName) -> Column:
    """Serialize an array in the format used for bullet points in descriptions: ``['a', 'b']``."""
    return bind(
        items,
        r"""items -> concat(
            '[', array_join(transform(items, item -> concat('\'', item, '\'')), ', '), ']')""",
    )


def parse_list(text: ColumnOrName) -> Column:
    """Parse a flat array literal, returning an empty array for any other input."""
    return bind(
        text,
        f"""text -> transform(
            if(text RLIKE {_FLAT_LIST}, regexp_extract_all(text, {sql_text(_ELEMENT)}, 0), array()),
            item -> if(
                startswith(item, '"'),
                regexp_replace(substr(item, 2, length(item) - 2), {_ESCAPE_SEQUENCE}, '$1'),
                if(item = 'NULL', NULL, item)))""",
    )
