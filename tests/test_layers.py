"""Tests for deduplication, rules and the layer refresh against hand-computed results."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from jobsieve import schemas
from jobsieve.operators import dedupe, layers, rules
from jobsieve.operators.companies import AmbiguousCompanyError
from jobsieve.plans import ingest, refresh
from jobsieve.queries import all_queries
from jobsieve.schemas import (
    COMPANIES,
    EXCLUDED,
    FILTER_RULES,
    POSITIONS,
    SILVER,
    TRANSLATION_RULES,
)
from jobsieve.sources.store import Store
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    evaluate_expression,
    make_df,
    make_timestamp,
    offer,
    posting,
    values,
    write_tables,
)

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def make_translation_rows(*pairs):
    return [
        {"id_": n, "pkey": key, "pvalue": value} for n, (key, value) in enumerate(pairs)
    ]


def make_exclusion_rows(*pairs):
    return [
        {"id_": n, "pkey": key, "plogic": "exclude", "pcolumn": column}
        for n, (column, key) in enumerate(pairs)
    ]


@pytest.fixture
def store(spark, tmp_path):
    columns = (
        "title",
        "company_name",
        "date_registered",
        "description",
        "key_words",
        "experience",
    )
    postings = [
        ("Data Engineer", "Acme", day(20), "SQL", "{SQL}", "Mid"),
        ("Data Engineer", "Acme", day(21), "SQL", "{SQL}", "Mid"),
        (
            "Analyst",
            " ACME ",
            day(21),
            "PostgreSQL and PySpark in Bradford",
            "{SQL}",
            " {Mid} ",
        ),
        (None, "Beta", day(21), None, None, None),
        (None, "Beta", day(21), "Higher education; WYKSZTAŁCENIE", "{}", "Trainee"),
        ("Architect", "Beta", day(21), "Python migration", "{Python}", "Expert"),
        ("Developer", "Gamma", day(21), "Python", "{JavaScript}", "Mid"),
        ("Tester", "Spam Corp", day(21), "", "{}", "Mid"),
        ("Sales Lead", "Gamma", day(21), "ADF", "{Java}", "Mid"),
        ("Sales Rep", "Gamma", day(20), "", "{}", "Mid"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        positions=[
            posting(n, **dict(zip(columns, row)))
            for n, row in enumerate(postings, start=1)
        ],
        companies=[
            {"company_id": n, "company_name": name}
            for n, name in enumerate(["Acme", "Gamma", "Twin", "twin "], start=1000)
        ],
        translation_rules=make_translation_rows(
            ("{Mid}", "Mid"),
            ("Mid", "middle"),
            ("Expert", "senior"),
            ("Trainee", "Mid"),
        ),
        filter_rules=make_exclusion_rows(
            ("key_words", "java"),
            ("title", "SALES"),
            ("company", "sp_m"),
            ("experience", "senior"),
            ("company_name", "beta"),
        ),
    )
    return Store(spark, str(tmp_path / "store"), input_dir)


def test_refresh_builds_each_layer_and_is_idempotent(store):
    for _ in range(2):
        refresh.refresh(store)
        outcomes_df = layers.with_outcome(store.read(SILVER), store.read(EXCLUDED))
        columns = ("position_id", "company_id", "k_words_desc", "experience", "outcome")
        assert values(outcomes_df, *columns) == [
            (1, 1000, "sql", "middle", "stale"),
            (3, 1000, "sql,ADF,spark", "middle", "gold"),
            (4, None, "none", None, "gold"),
            (5, None, "education,education", "Mid", "gold"),
            (6, None, "python,migration", "senior", "excluded"),
            (7, 1001, "python", "middle", "excluded"),
            (8, None, "none", "middle", "excluded"),
            (9, 1001, "ADF", "middle", "excluded"),
            (10, 1001, "none", "middle", "stale"),
        ]
        assert values(refresh.read_published_gold(store.snapshot()), "position_id") == [
            3,
            4,
            5,
        ]
        bronze_df = store.read(POSITIONS)
        assert (
            bronze_df.where("k_words_desc IS NOT NULL AND company_id IS NULL").count()
            == 10
        )


def test_preferring_newest_duplicate_adds_repost_to_gold(store):
    refresh.refresh(store, prefer=dedupe.ORDER_BY_NEWEST)
    assert values(refresh.read_published_gold(store.snapshot()), "position_id") == [
        2,
        3,
        4,
        5,
    ]


def test_failed_refresh_preserves_layers_until_ambiguity_is_resolved(spark, store):
    refresh.refresh(store)
    ambiguous_offer = offer("new", make_timestamp(22), title="Dev", company_name="TWIN")
    ingest.load_offers(store, make_df(spark, schemas.OFFERS, [ambiguous_offer]))
    with pytest.raises(AmbiguousCompanyError, match="twin"):
        refresh.refresh(store)
    assert values(refresh.read_published_gold(store.snapshot()), "position_id") == [
        3,
        4,
        5,
    ]
    assert values(layers.pending_tags(store.read(POSITIONS)), "url") == ["new"]

    with store.transaction() as transaction:
        transaction.replace(
            COMPANIES, transaction.read(COMPANIES).where("company_id < 1003")
        )
    assert refresh.try_refresh(store)
    assert values(
        refresh.read_published_gold(store.snapshot()), "url", "company_id"
    ) == [("new", 1002)]


def test_gold_reads_only_latest_monthly_silver_partition(spark, tmp_path):
    dates = [None, day(-200), day(0), day(1), day(2)]
    postings = [
        posting(position_id, date_registered=date)
        for position_id, date in enumerate(dates)
    ]
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path / "in", positions=postings),
    )
    refresh.refresh(store)
    assert values(store.read(SILVER), "date_registered") == dates

    files = (tmp_path / "store").glob("silver/*/*/*.parquet")
    older_files = [file for file in files if file.parent.name != "part=202407"]
    assert len(older_files) == 3
    for file in older_files:
        file.write_text("deliberately corrupted for the test")
    assert values(refresh.read_published_gold(store.snapshot()), "position_id") == [4]


def test_interrupted_refresh_commits_nothing(store, monkeypatch):
    def interrupt(_transaction):
        raise InterruptedError

    monkeypatch.setattr(refresh, "rebuild_excluded", interrupt)
    with pytest.raises(InterruptedError):
        refresh.refresh(store)
    assert store.read(SILVER).isEmpty()
    assert layers.pending_tags(store.read(POSITIONS)).count() == 10


@pytest.mark.parametrize(
    "name",
    [
        "refresh_layers",
        "link_companies",
        "gold_shortlist",
        "review_export",
        "review_queue",
        "adhoc_sql_read",
        "daily_run",
    ],
)
def test_ambiguous_company_yields_no_rows_and_is_logged(spark, tmp_path, caplog, name):
    tables = make_edge_case_tables(1)
    tables["companies"].append({"company_id": 50, "company_name": "Acme"})
    assert all_queries()[name](spark, write_tables(tmp_path, **tables)).collect() == []
    assert "acme" in caplog.text


def test_retagging_and_company_registration_are_idempotent(spark, store):
    with store.transaction() as transaction:
        transaction.replace(
            POSITIONS, transaction.read(POSITIONS).fillna("sql", "k_words_desc")
        )
    assert [refresh.retag_postings(store).count() for _ in range(2)] == [8, 0]
    assert values(refresh.register_companies(store), "company_id") == [1004, 1005]
    assert refresh.register_companies(store).isEmpty()
    new_companies_df = store.read(COMPANIES).where("company_id > 1003")
    assert values(new_companies_df, "company_name", "score") == [
        ("Beta", None),
        ("Spam Corp", None),
    ]


def test_gold_does_not_fall_back_to_older_date_when_latest_postings_are_excluded(spark):
    silver_df = make_df(
        spark,
        POSITIONS,
        [posting(1, title="a"), posting(2, title="", date_registered=day(2))],
    )
    excluded_df = layers.find_excluded_ids(
        silver_df, make_df(spark, FILTER_RULES, make_exclusion_rows(("title", "")))
    )
    assert values(excluded_df, "position_id") == [2]
    assert layers.gold(silver_df, excluded_df).isEmpty()


def test_deduplication_keeps_smallest_url_or_newest_record(spark):
    dates = {1: None, 2: day(2), 3: day(2)}
    duplicates = [
        posting(n, title="", company_name="", date_registered=dates[n]) for n in dates
    ]
    bronze_df = make_df(
        spark, POSITIONS, [*duplicates, posting(4, title=""), posting(5, title="")]
    )
    assert values(dedupe.deduplicate_postings(bronze_df), "position_id") == [1, 4, 5]
    newest_df = dedupe.deduplicate_postings(bronze_df, dedupe.ORDER_BY_NEWEST)
    assert values(newest_df, "position_id") == [2, 4, 5]
    assert_same_rows(dedupe.deduplicate_postings(newest_df), newest_df)


def test_find_duplicates_matches_candidates_on_concatenated_key(spark):
    bronze_rows = [posting(n, company_name="ab", title="c") for n in (1, 2)]
    candidates = [posting(n, company_name="a", title="bc") for n in (3, 4)]
    candidates += [posting(n, company_name="only", title="here") for n in (5, 6)]
    duplicates_df = dedupe.find_duplicates(
        make_df(spark, POSITIONS, candidates), make_df(spark, POSITIONS, bronze_rows)
    )
    assert values(duplicates_df, "pos_id") == [4]


_STRING_STRATEGY = st.sampled_from([None, "", "a", "b", "c", 'ż"\\'])


@pytest.mark.parametrize("page_size", [rules.RULES_PER_PAGE, 3])
@hypothesis_settings
@given(
    pairs=st.lists(
        st.tuples(_STRING_STRATEGY, _STRING_STRATEGY), min_size=5, max_size=9
    )
)
def test_translation_matches_applying_rules_sequentially(spark, page_size, pairs):
    expected = originals = [None, "", "a", "b", "c", 'ż"\\', "other"]
    for key, new in pairs:
        expected = [new if key is not None and old == key else old for old in expected]
    postings_df = make_df(
        spark, POSITIONS, [posting(n, experience=v) for n, v in enumerate(originals)]
    )
    reversed_rules_df = make_df(
        spark, TRANSLATION_RULES, make_translation_rows(*pairs)[::-1]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rules, "RULES_PER_PAGE", page_size)
        translated_df = rules.translate_values(postings_df, reversed_rules_df)
    assert values(translated_df, "position_id", "experience") == list(
        enumerate(expected)
    )


@hypothesis_settings
@given(
    keys=st.lists(st.text("ab%_\\.🐕", max_size=4), min_size=25, max_size=25),
    texts=st.lists(st.text("ab%_\\.🐕\n", max_size=6), min_size=40, max_size=40),
)
def test_contains_pattern_follows_sql_like_semantics(spark, keys, texts):
    def matches_like(text, key):
        tokens = re.findall(r"\\.|.", f"%{key}%")
        pattern = "".join(
            {"%": ".*", "_": "."}.get(t) or re.escape(t[-1]) for t in tokens
        )
        return re.fullmatch(pattern, text, re.DOTALL) is not None

    matches_expr = array(*(rules.contains_pattern(col("x"), key) for key in keys))
    assert evaluate_expression(spark, matches_expr, texts) == [
        [matches_like(text, key) for key in keys] for text in texts
    ]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    assert evaluate_expression(
        spark, rules.contains_pattern(col("x"), "a%" * 24 + "b"), ["a" * 2000]
    ) == [False]


def test_applies_filter_rules_across_multiple_pages(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PAGE", 2)
    filters_df = make_df(
        spark,
        FILTER_RULES,
        make_exclusion_rows(*(("title", letter) for letter in "abcd")),
    )
    postings_df = make_df(
        spark, POSITIONS, [posting(1, title="ad"), posting(2, title="c"), posting(3)]
    )
    matched_df = rules.match_filters(postings_df, filters_df)
    assert values(matched_df, "position_id", "matched_rules") == [
        (1, [0, 3]),
        (2, [2]),
        (3, []),
    ]
