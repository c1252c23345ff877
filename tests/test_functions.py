"""Tests for list serialization, CSV parsing and field extraction from posting text."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from jobsieve.functions import csv_text, lists, postings, text
from tests import plain_pages
from tests.support import evaluate_expression

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
_CELL_STRATEGY = st.text('ab ,"\\{}\r\n\tż🐕', max_size=5) | st.sampled_from(
    [None, "NULL", "null"]
)


@hypothesis_settings
@given(st.lists(st.lists(_CELL_STRATEGY, max_size=4), min_size=30, max_size=30))
def test_format_and_parse_list_round_trip(spark, arrays):
    formatted = evaluate_expression(
        spark, lists.format_list("x"), arrays, "array<string>"
    )
    assert formatted == list(map(plain_pages.list_text, arrays))
    assert evaluate_expression(spark, lists.parse_list("x"), formatted) == arrays


def test_formats_nested_and_bullet_lists(spark):
    nested = [[["1", "2"], ["3"], [], None], [], None]
    formatted = evaluate_expression(
        spark, lists.format_nested_list("x"), nested, "array<array<string>>"
    )
    assert formatted == ["{{1,2},{3},{},NULL}", "{}", None]
    bullets = evaluate_expression(
        spark, lists.format_bullet_list("x"), [["a", "it's"], [], None], "array<string>"
    )
    assert bullets == ["['a', 'it's']", "[]", None]


def test_parse_list_returns_empty_array_for_malformed_input(spark):
    malformed = [
        None,
        "",
        "a,b",
        "{a,}",
        "{,a}",
        "{{a}}",
        '{"a}',
        '{"a"b}',
        "{a}\n",
        " {a}",
        "{a\\b}",
    ]
    assert evaluate_expression(spark, lists.parse_list("x"), malformed) == [[]] * len(
        malformed
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.lists(_CELL_STRATEGY, min_size=2, max_size=4), max_size=3),
        min_size=15,
        max_size=15,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parses_csv_written_by_stdlib(spark, files, quoting):
    def format_csv(rows):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(rows)
        return buffer.getvalue()

    parsed = evaluate_expression(
        spark, transform(csv_text.records("x"), csv_text.fields), map(format_csv, files)
    )
    assert parsed == [
        [[cell or None for cell in row] for row in rows] for rows in files
    ]


def test_unclosed_quote_invalidates_remaining_csv_text(spark):
    parsed = evaluate_expression(
        spark, transform(csv_text.records("x"), csv_text.fields), ['a,b\n\nc,"d\ne,f\n']
    )
    assert parsed == [[["a", "b"], [None], None]]


def test_extracts_keyword_tags(spark):
    cases = {
        "PostgreSQL and PySpark in Bradford": "sql,ADF,spark",
        "Azure Data Factory (ADF)": "ADF",
        "Higher education; Abgeschlossenes Studium; WYKSZTAŁCENIE": "education,education,education",
        "higher  education": "none",
        None: "none",
    }
    assert evaluate_expression(
        spark, postings.extract_keyword_tags("x"), list(cases)
    ) == list(cases.values())


def test_extracts_keyword_tags_with_custom_rules(spark):
    rules = [("it's", ["o'b", "c\\"])]
    assert evaluate_expression(
        spark, postings.extract_keyword_tags("x", rules), ["O'B", "C\\", "sql"]
    ) == [
        "it's",
        "it's",
        "none",
    ]


def test_seniority_is_case_sensitive_only_in_title(spark):
    cases = {
        ("Senior Dev", ""): "middle",
        ("senior dev", "JUNIOR"): "junior",
        (None, "Seniority"): "senior",
        ("sen", "ior"): "middle",
    }
    seniority = postings.seniority_by_words(col("x")[0], col("x")[1])
    assert evaluate_expression(
        spark, seniority, map(list, cases), "array<string>"
    ) == list(cases.values())


def test_parses_starting_pay(spark):
    cases = {
        "9000 - 1200011000 - 14000": 9000,
        "{{9000,12000}}": 9000,
        "9\u00a0000–12 000 zł / mies.": 9000,
        "83–108 zł / godz.": None,
        "1" * 30: None,
        " - ": None,
    }
    assert evaluate_expression(
        spark, postings.parse_starting_pay("x"), list(cases)
    ) == list(cases.values())


def test_salary_ranges_are_concatenated_with_given_separator(spark):
    bounds = [[["100", "150", None], ["200", "250", None]]]
    for separator, expected in (
        ("", "100 - 200150 - 250 - "),
        ("|", "100 - 200|150 - 250| - "),
    ):
        salary = postings.format_salary(col("x")[0], col("x")[1], separator)
        assert evaluate_expression(spark, salary, bounds, "array<array<string>>") == [
            expected
        ]


def test_parses_pay_ranges_in_all_formats(spark):
    cases = {
        "9000 - 1200011000 - 14000": [[9000, 12000], [11000, 14000]],
        "8000 - 88009400.5 - 12800": [[8000, 8800], [9400.5, 12800]],
        "100 - 1000200 - 300": [[100, 1000], [200, 300]],
        " - 5000 - 6000 - ": [[None, None], [5000, 6000], [None, None]],
        "{{9000,12000},{5300}}": [[9000, 12000], [5300, None]],
        "9\u00a0000–12 000 zł / mies.": [[9000, 12000]],
        "21600 - 18000 - 19300": [[21600, None], [18000, 19300]],
        "24000 - 3020019800 - ": [[24000, 30200], [19800, None]],
        "31,50–45,00 zł / godz.": [[31.5, 45]],
        "45.000 - 60.000 €": [[45000, 60000]],
        "$1,200,000.50": [[1200000.5, None]],
        "do 12 000 zł": [[None, 12000]],
        "od 9 000 do 12 000 zł": [[9000, 12000]],
        "bis zu 60.000 €": [[None, 60000]],
        "9000 - 8000": [[8000, 9000]],
        " - 8000": [[None, 8000]],
        "1.2.3 - ...": [[None, None]],
        "": [[None, None]],
        None: None,
    }
    assert evaluate_expression(
        spark, postings.parse_pay_ranges("x"), list(cases)
    ) == list(cases.values())


def test_pay_ranges_are_ambiguous_only_with_multiple_valid_parses(spark):
    cases = {
        "9000 - 11000 - 14000": True,
        "9000 - 11000 - ": True,
        "21600 - 18000 - 19300": False,
        "9000 - 1200011000 - 14000": False,
        "{{9000},{11000,14000}}": False,
        " -  - ": False,
    }
    is_ambiguous = postings.has_ambiguous_ranges("x", postings.parse_pay_ranges("x"))
    assert evaluate_expression(spark, is_ambiguous, list(cases)) == list(cases.values())


def test_name_key_trims_spaces_but_not_other_whitespace(spark):
    names = ["  ŁOŚ ", "\tAcme\u00a0", None]
    assert evaluate_expression(spark, text.name_key("x"), names) == [
        "łoś",
        "\tacme\u00a0",
        None,
    ]
