"""Extract tags, seniority, skills and pay from posting text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    zip_with,
)

from jobsieve.functions.binding import ColumnOrName, bind, sql_let, sql_text
from jobsieve.functions.lists import parse_list

TagRules = Sequence[tuple[str, Sequence[str]]]

# (tag, lowercase keywords) pairs, in output order.
TAG_RULES: TagRules = (
    ("sql", ["sql"]),
    ("databricks", ["databricks"]),
    ("python", ["python"]),
    ("ADF", ["azure data factory", "adf"]),
    ("migration", ["migration"]),
    ("spark", ["spark"]),
    ("education", ["higher education"]),
    ("education", ["abgeschlossenes studium"]),
    ("education", ["wykształcenie"]),
)
NO_TAGS = "none"

# Amounts outside this range are hourly rates or typos, not monthly pay.
LOWEST_PAY, HIGHEST_PAY = 1_000, 999_999

# Salary formats matched after removing whitespace: concatenated ranges and an upper bound only.
_SPACES = r"[\s\xA0\u202F]"
_CONCATENATED_RANGES_PATTERN = sql_text("^[0-9.]*-[0-9.]*-[0-9.-]*$")
_UPPER_BOUND_ONLY_PATTERN = sql_text(
    r"(?i)^(?:-|do|bis|upto|ma(?:x|ks))[^0-9]*[0-9.]+[^0-9]*$"
)


def extract_keyword_tags(
    description: ColumnOrName, rules: TagRules = TAG_RULES
) -> Column:
    """Return the comma-separated tags whose keywords occur as substrings of the description."""
    tag_exprs = []
    for tag, keywords in rules:
        has_keyword = " OR ".join(
            f"contains(lowered, {sql_text(keyword)})" for keyword in keywords
        )
        tag_exprs.append(f"if({has_keyword}, {sql_text(tag)}, NULL)")
    tags = f"concat_ws(',', array({', '.join(tag_exprs)}))"
    tags_or_default = sql_let("tags", tags, f"if(tags = '', '{NO_TAGS}', tags)")
    return bind(lower(description), f"lowered -> {tags_or_default}")


def seniority_by_words(title: ColumnOrName, description: ColumnOrName) -> Column:
    """Infer seniority from keywords, checking 'junior' then 'senior' and defaulting to 'middle'.

    Matching is case-sensitive for the title only.
    """
    return bind(
        concat_ws("\n", title, lower(description)),
        """text -> CASE
            WHEN contains(text, 'junior') THEN 'junior'
            WHEN contains(text, 'senior') THEN 'senior'
            ELSE 'middle' END""",
    )


def parse_skill_list(key_words: ColumnOrName) -> Column:
    """Parse, lowercase and trim a skill list. Blank elements become '' to preserve indexes."""
    return bind(
        parse_list(key_words),
        "items -> transform(items, item -> coalesce(trim(lower(item)), ''))",
    )


def parse_skill_set(key_words: ColumnOrName) -> Column:
    """Parse a skill list into a sorted array of distinct, non-blank skills."""
    return sort_array(array_distinct(array_remove(parse_skill_list(key_words), "")))


def parse_starting_pay(salary: ColumnOrName) -> Column:
    """Return the first amount in a salary string, or null if it is not plausible monthly pay."""
    first_number = regexp_extract(salary, r"[0-9][0-9 \xA0]*+", 0)
    # Prepend a zero to avoid a slow, failing cast on the many values without digits.
    amount = concat(lit("0"), regexp_replace(first_number, "[^0-9]", "")).try_cast(
        "bigint"
    )
    return bind(
        amount, f"pay -> if(pay >= {LOWEST_PAY} AND pay <= {HIGHEST_PAY}, pay, NULL)"
    )


def format_salary(lows: Column, highs: Column, separator: str = "") -> Column:
    """Format a 'low - high' range per contract type. Bronze stores them without a separator."""
    ranges = zip_with(
        lows, highs, lambda low, high: array_join(array(low, high), " - ", "")
    )
    return array_join(ranges, separator)


def parse_pay_ranges(salary: ColumnOrName) -> Column:
    """Parse any board's salary string into ``[low, high]`` ranges, with null for missing bounds.

    Supports decimal commas, periods or commas as thousands separators, and 'up to' in English,
    Polish and German. Reversed bounds are swapped.

    In concatenated ranges such as '9000 - 1200011000 - 14000', the digits between two dashes are
    split so that both amounts are closest to the preceding one, or are parsed as a single amount.
    """
    number_pattern = sql_text(r"(?<![0-9]\.|[0-9])[0-9]++(?:\.[0-9]++)?+(?!\.[0-9])")
    thousands_separator = sql_text(r"(?<=[0-9])(?<![0-9]{4})[.,](?=[0-9]{3}(?![0-9]))")
    single_range = sql_let(
        "amounts",
        f"regexp_extract_all(plain, {number_pattern}, 0)",
        f"array(if(plain RLIKE {_UPPER_BOUND_ONLY_PATTERN}, array_prepend(amounts, NULL), amounts))",
    )
    normalized = f"replace(regexp_replace(text, {thousands_separator}, ''), ',', '.')"
    raw_ranges = f"""CASE
        WHEN text RLIKE {_CONCATENATED_RANGES_PATTERN} THEN {_split_concatenated_ranges_sql()}
        WHEN startswith(text, '{{')
            THEN transform(split(text, '[}}],'), part -> regexp_extract_all(part, {number_pattern}, 0))
        ELSE {sql_let("plain", normalized, single_range)} END"""
    ranges = f"""transform(
        transform({raw_ranges}, ends -> array({_parse_amount_sql("get(ends, 0)")}, {_parse_amount_sql("get(ends, 1)")})),
        ends -> if(ends[0] > ends[1], reverse(ends), ends))"""
    return bind(
        regexp_replace(salary, _SPACES, ""), f"text -> if(text IS NULL, NULL, {ranges})"
    )


def has_ambiguous_ranges(salary: ColumnOrName, ranges: Column) -> Column:
    """Return whether an amount could be one range's upper bound or the next range's lower bound.

    An example is '9000 - 11000 - 14000'. ``ranges`` is the output of ``parse_pay_ranges``.
    """
    middle_amount = "coalesce(own[1], next[0])"
    is_ambiguous = f"""(own[1] IS NULL) <> (next[0] IS NULL)
        AND ({middle_amount} < own[0]) IS NOT TRUE AND ({middle_amount} > next[1]) IS NOT TRUE"""
    return bind(
        struct(regexp_replace(salary, _SPACES, "").alias("text"), ranges.alias("all")),
        f"""pay -> pay.text RLIKE {_CONCATENATED_RANGES_PATTERN} AND array_contains(zip_with(
            slice(pay.all, 1, size(pay.all) - 1), slice(pay.all, 2, size(pay.all)),
            (own, next) -> {is_ambiguous}), true)""",
    )


def _split_concatenated_ranges_sql() -> str:
    """Build SQL that splits the digits and dashes in ``text`` into ``[low, high]`` string pairs."""
    low = _parse_amount_sql("run.low")
    high = _parse_amount_sql("left(piece, n)")
    next_low = _parse_amount_sql("substr(piece, n + 1)")
    last_high = (
        f"if(at = size(pieces) - 2, {_parse_amount_sql('pieces[at + 1]')}, NULL)"
    )
    # A missing upper bound is penalized like a 7x pay difference; a missing lower bound costs more.
    split_cost = f"""CASE
        WHEN {high} < {low} OR {next_low} > {last_high} THEN double('inf')
        WHEN n BETWEEN 1 AND length(piece) - 1 AND substr(piece, n, 2) RLIKE '[.]|.0' THEN 1e6
        ELSE coalesce(abs(ln({high}) - ln({low})), 2) + coalesce(abs(ln({next_low}) - ln({low})), 2)
            + if(run.low = '' AND n > 0, 1, 0)
            + if(n = length(piece) AND pieces[at + 1] <> '', 1, 0)
        END"""
    candidates = (
        f"transform(sequence(0, length(piece)), n -> struct({split_cost}, -n AS cut))"
    )
    step = """named_struct(
        'low', substr(piece, cut + 1),
        'found', concat(run.found, array(array(run.low, left(piece, cut)))))"""
    step = sql_let(
        "piece", "pieces[at]", sql_let("cut", f"-array_min({candidates}).cut", step)
    )
    return sql_let(
        "pieces",
        "split(text, '-')",
        f"""aggregate(
            sequence(1, size(pieces) - 2),
            named_struct('low', pieces[0], 'found', CAST(array() AS array<array<string>>)),
            (run, at) -> {step},
            run -> concat(run.found, array(array(run.low, element_at(pieces, -1)))))""",
    )


def _parse_amount_sql(digits: str) -> str:
    return f"if({digits} <> '', try_cast({digits} AS double), NULL)"
