"""Strict, typed parsing of the JSON embedded in job board pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_json

from jobsieve.functions import markup
from jobsieve.functions.binding import ColumnOrName, bind, sql_let, sql_text

_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
)
_ESCAPED_QUOTE_PATTERN = r'\\(?:[\\"]|u0022)'

# Spark's parser stops after the first value and tolerates errors in the fields it converts.
# Wrapping the document in a field outside the schema forces every token to be validated. Only a
# single JSON value is valid both as an object's field value and inside an array, so check both.
_IS_VALID_JSON_SQL = " AND ".join(
    f"""from_json(
        concat('{{"document":{prefix}', document, '{suffix},"reached_end":true}}'),
        'reached_end boolean',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')).reached_end"""
    for prefix, suffix in (("", ""), ("[", "]"))
)


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether ``text`` is exactly one valid JSON object."""
    starts_with_brace = f"document RLIKE {sql_text(r'\A\s*[{]')}"
    return bind(
        text, f"document -> ({starts_with_brace} AND {_IS_VALID_JSON_SQL}) IS TRUE"
    )


def extract_embedded_json(html: ColumnOrName, selector: markup.Selector) -> Column:
    """Extract the JSON string from the first matching script, or null if missing or invalid.

    If the document contains decimals, all its numbers are quoted so that ``from_json`` preserves
    their original formatting, such as ``100.50``.
    """
    quoted = f"""if(
        document RLIKE '[0-9][.eE][0-9+-]',
        regexp_replace(document, {sql_text(_NEXT_NUMBER_PATTERN)}, '$1"$2"'),
        document)"""
    return bind(
        markup.extract_script_text(html, selector),
        f"document -> if({_IS_VALID_JSON_SQL}, {quoted}, NULL)",
    )


def get_json_path(document: ColumnOrName, path: str, sql_type: str) -> Column:
    """Extract the value at a dotted path as ``sql_type``. Fields of a different type are null."""
    field_names = path.split(".")
    for field_name in reversed(field_names):
        sql_type = f"struct<`{field_name}`: {sql_type}>"
    value = from_json(document, sql_type)
    for field_name in field_names:
        value = value[field_name]
    return value


def find_last_member_with_key(document: ColumnOrName, child: str, key: str) -> Column:
    """Find the last top-level member whose ``child`` field is an object containing ``key``.

    The result is a struct of the member's name (``key``) and its JSON text (``value``).
    """
    # Spark returns string members unquoted, so they can be mistaken for serialized objects. Masking
    # escaped quotes leaves no quotes inside strings, so none can look like an object with members.
    masked = f"regexp_replace(document, {sql_text(_ESCAPED_QUOTE_PATTERN)}, '_')"
    masked_values = f"map_values(from_json({masked}, 'map<string,string>'))"
    is_candidate = f"""contains(get(shapes, at), {sql_text(f'"{child}":{{')})"""
    child_object = f"from_json(member.value, '`{child}` map<string,string>').`{child}`"
    matches = f"""filter(
        map_entries(from_json(document, 'map<string,string>')),
        (member, at) -> {is_candidate} AND map_contains_key({child_object}, {sql_text(key)}))"""
    return bind(
        document,
        f"document -> try_element_at({sql_let('shapes', masked_values, matches)}, -1)",
    )
