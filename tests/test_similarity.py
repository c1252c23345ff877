"""Test similarity search and matching against brute force. Postings built here are synthetic."""

import random
import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, struct

from jobsieve.learning import blocking, near_duplicates, recommend, sketches
from jobsieve.learning.keywords import discover_keywords
from jobsieve.learning.vacancies import match_vacancies
from jobsieve.queries import learned, statement
from jobsieve.schemas import ASSESSMENTS, COMPANIES, POSITIONS
from tests.support import (
    parametrize_queries,
    make_df,
    posting,
    read_rows,
    run_in_duckdb,
    values,
    write_tables,
)


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each exact comparison that a search runs."""
    pair_counts = []

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return blocking.with_both_sides(pairs_df, *args)

    for module in (near_duplicates, recommend):
        monkeypatch.setattr(module, "with_both_sides", record_pair_count)
    return pair_counts


def check_near_duplicates(rows, tables_dir):
    shingles = {}
    for row in read_rows(tables_dir, POSITIONS):
        words = [
            word.lower() for word in re.findall(r"[^\W_]+", row["description"] or "")
        ]
        if len(words) >= 3:
            shingles[row["position_id"]] = set(
                map(hash, zip(words, words[1:], words[2:]))
            )
    max_similarity = {
        position_id: max(
            (jaccard(shingle_set, shingles[n]) for n in shingles if n < position_id),
            default=0,
        )
        for position_id, shingle_set in shingles.items()
    }
    for position_id, match_id, similarity in rows:
        assert match_id < position_id
        assert (
            0.8
            <= similarity
            == pytest.approx(jaccard(shingles[position_id], shingles[match_id]))
        )
    duplicate_ids = {row.position_id for row in rows}
    assert (
        len(duplicate_ids)
        == len(rows)
        >= 0.95 * sum(similarity >= 0.8 for similarity in max_similarity.values())
    )
    assert duplicate_ids >= {n for n in max_similarity if max_similarity[n] == 1}
    return duplicate_ids


@parametrize_queries("near_duplicate_postings")
def test_near_duplicates(result, data_dir):
    check_near_duplicates(result.rows, data_dir)


def test_finds_near_duplicates_among_templated_postings(spark, tmp_path, compared):
    template = " ".join(f"w{n}" for n in range(60))
    texts = [
        f"{template} " + " ".join(f"own{n}x{k}" for k in range(9)) for n in range(300)
    ]
    texts += [f"{text.upper()}, edited" for text in texts[100:140]]
    tables_dir = write_tables(
        tmp_path, positions=[posting(n, description=t) for n, t in enumerate(texts)]
    )
    rows = learned.near_duplicate_postings(spark, tables_dir).collect()
    assert check_near_duplicates(rows, tables_dir) == set(range(300, 340))
    assert sum(compared) < 15 * len(texts)


def test_oversized_block_sharing_rarest_shingles_is_split_without_losing_matches(
    spark, tmp_path, compared
):
    rng = random.Random(0)
    texts = [
        " ".join(
            f"a{slot} b{slot} c{slot} v{rng.randrange(6)} d{slot} e{slot}"
            for slot in range(7)
        )
        for _ in range(900)
    ]
    tables_dir = write_tables(
        tmp_path, positions=[posting(n, description=t) for n, t in enumerate(texts)]
    )
    assert check_near_duplicates(
        learned.near_duplicate_postings(spark, tables_dir).collect(), tables_dir
    )
    assert sum(compared) < 40 * len(texts)


def test_splitting_every_block_preserves_all_matches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocking, "CROWDED", 0)
    rng = random.Random(0)
    token_lists = [[f"w{n}" for n in range(80)]]
    for revision in range(60):
        edited = list(token_lists[-1])
        for index in rng.sample(range(80), 2):
            edited[index] = f"edit{revision}"
        token_lists.append(edited)
    positions = [
        posting(n, description=" ".join(tokens)) for n, tokens in enumerate(token_lists)
    ]
    duplicates_df = learned.near_duplicate_postings(
        spark, write_tables(tmp_path, positions=positions)
    )
    assert check_near_duplicates(duplicates_df.collect(), tmp_path) == set(range(1, 61))


@pytest.mark.parametrize("sentence_words", [8, 80])
def test_texts_sharing_only_boilerplate_are_not_compared(
    spark, tmp_path, compared, sentence_words
):
    boilerplate = " ".join(f"w{n}" for n in range(5 * sentence_words))
    texts = [
        f"{boilerplate} " + " ".join(f"own{n}x{k}" for k in range(2 * sentence_words))
        for n in range(200)
    ]
    texts += [f"{text} edited" for text in texts[100:120]]
    positions = [posting(n, description=text) for n, text in enumerate(texts)]
    duplicates_df = learned.near_duplicate_postings(
        spark, write_tables(tmp_path, positions=positions)
    )
    assert check_near_duplicates(duplicates_df.collect(), tmp_path) == set(
        range(200, 220)
    )
    assert sum(compared) < 2 * 20


@pytest.mark.parametrize("fifths", [1, 4, 5])
def test_sketch_prefilter_keeps_all_pairs_exactly_at_threshold(spark, fifths):
    def build_sketches(size_expr):
        tokens_expr = (
            f"transform(sequence(1, {size_expr}), n -> xxhash64(id, n)) AS tokens"
        )
        token_sets_df = spark.range(1, 300).selectExpr(
            "id", f"{size_expr} AS size", tokens_expr
        )
        return sketches.with_sketch(token_sets_df, "tokens")

    subsets_df = build_sketches(f"{fifths} * id").select(
        "id", struct("*").alias("other")
    )
    pairs_df = build_sketches("5 * id").join(subsets_df, "id")
    assert pairs_df.where(sketches.similarity_prefilter_sql(fifths / 5)).count() == 299


def test_dense_block_needs_linear_comparisons_and_rare_match_is_found(spark):
    pair_counts = []

    def score_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.withColumn(
            "similarity", expr("double(id < 2999 OR match_id = 2500)")
        )

    matches_df = blocking.find_earlier_matches(
        spark.range(3000).withColumn("block", lit(7)), score_pairs, 1.0
    )
    assert values(matches_df, "id") == list(range(1, 3000))
    assert sum(pair_counts) < 2 * 3000


def check_recommendations(rows, tables_dir):
    skills = defaultdict(set)
    for row in run_in_duckdb(tables_dir, statement("posting_skills"))[1]:
        skills[row["position_id"]].add(row["skill"])
    score_by_id = {
        row["position_id"]: row["value"] for row in read_rows(tables_dir, ASSESSMENTS)
    }
    date_by_id = {
        row["position_id"]: row["date_registered"]
        for row in read_rows(tables_dir, POSITIONS)
    }
    latest_date = max(filter(None, date_by_id.values()), default=date.min)
    liked_ids = [n for n in skills if (score_by_id.get(n) or 0) >= 4]
    target_ids = [
        n for n in skills if date_by_id[n] == latest_date and score_by_id.get(n) is None
    ]

    assert sorted(row.position_id for row in rows) == sorted(target_ids)
    for position_id, liked_id, similarity in rows:
        max_similarity = max(
            (jaccard(skills[position_id], skills[n]) for n in liked_ids), default=0
        )
        if max_similarity < 0.5:
            assert (liked_id, similarity) == (None, None)
        else:
            assert liked_id in liked_ids
            assert (
                similarity
                == max_similarity
                == jaccard(skills[position_id], skills[liked_id])
            )


@parametrize_queries("similar_to_liked")
def test_recommendations_match_brute_force(result, data_dir):
    check_recommendations(result.rows, data_dir)


def test_recommendations_with_long_skill_lists(spark, tmp_path):
    rng = random.Random(0)
    skills = [f"s{n}" for n in range(30)]
    skill_lists = [
        "{" + ",".join(rng.sample(skills, rng.randint(1, 22))) + "}" for _ in range(400)
    ]
    positions = [
        posting(n, key_words=skill_list) for n, skill_list in enumerate(skill_lists)
    ]
    scores = [{"position_id": n, "value": 5} for n in range(120)]
    tables_dir = write_tables(tmp_path, positions=positions, assessments=scores)
    check_recommendations(
        learned.similar_to_liked(spark, tables_dir).collect(), tables_dir
    )


def test_long_skill_lists_generate_few_candidate_pairs(spark, compared):
    rng = random.Random(0)
    skills = [f"s{n}" for n in range(100)]
    skill_lists = ["{" + ",".join(rng.sample(skills, 12)) + "}" for _ in range(4000)]
    positions_df = make_df(
        spark,
        POSITIONS,
        [posting(n, key_words=skill_list) for n, skill_list in enumerate(skill_lists)],
    )
    scores_df = make_df(
        spark, ASSESSMENTS, [{"position_id": n, "value": 5} for n in range(2000)]
    )
    assert recommend.similar_to_liked(positions_df, scores_df).count() == 2000
    assert 0 < sum(compared) < 3 * len(skill_lists)


@parametrize_queries("match_vacancies_across_boards")
def test_every_posting_belongs_to_one_vacancy(result, data_dir):
    rows = result.rows
    stored_ids = [row["position_id"] for row in read_rows(data_dir, POSITIONS)]
    assert sorted(row.position_id for row in rows) == sorted(stored_ids)
    ids_by_vacancy = defaultdict(list)
    for row in rows:
        ids_by_vacancy[row.vacancy_id].append(row.position_id)
    for row in rows:
        member_ids = ids_by_vacancy[row.vacancy_id]
        assert (row.vacancy_id, row.vacancy_postings) == (
            min(member_ids),
            len(member_ids),
        )
        assert row.matched_id in (
            [None] if row.position_id == row.vacancy_id else member_ids
        )


def test_vacancies_are_matched_across_languages_and_agencies_but_not_by_boilerplate(
    spark,
):
    rng = random.Random(0)
    postings = []
    ground_truth = []

    def add_posting(vacancy, **fields):
        postings.append(posting(len(postings), **fields))
        ground_truth.append(vacancy)

    for vacancy_no in range(600):
        skills = "{" + ",".join(f"s{n}" for n in rng.sample(range(40), 4)) + "}"
        pay = rng.randrange(50, 400) * 100
        project = f"P{vacancy_no}"
        town = f"T{rng.randrange(30)}"
        original = {
            "title": f"Role {rng.randrange(12)}",
            "company_name": f"Firm{rng.randrange(80)}x Labs",
            "description": f"Join us in {town} to work on {project}.",
            "key_words": skills,
            "salary": f"{pay} - 50000",
        }
        if vacancy_no % 3 == 0:
            add_posting(
                vacancy_no,
                **original
                | {"company_name": "Agency", "description": "Work on Stock in Big."},
            )
            continue
        add_posting(vacancy_no, **original)
        if vacancy_no % 10 == 1:
            translated = f"Projekt {project} czeka w mieście {town}."
            agency_fields = {
                "title": "Inżynier",
                "company_name": "Agency",
                "description": translated,
            }
            add_posting(
                vacancy_no,
                **original | agency_fields | {"salary": f"{{{{{pay},50000}}}}"},
            )
        if vacancy_no % 10 == 2:
            sparse_fields = {
                "company_name": original["company_name"].upper() + " GmbH",
                "key_words": "",
            }
            add_posting(
                vacancy_no,
                **original
                | sparse_fields
                | {"title": original["title"] + " (m/w/d)", "salary": ""},
            )

    matched_df = match_vacancies(
        make_df(spark, POSITIONS, postings), make_df(spark, COMPANIES, [])
    )
    actual_pairs = {
        (n, first_id)
        for n, first_id in values(matched_df, "position_id", "vacancy_id")
        if n != first_id
    }
    expected_pairs = {
        (n, ground_truth.index(vacancy))
        for n, vacancy in enumerate(ground_truth)
        if ground_truth.index(vacancy) != n
    }
    assert len(actual_pairs & expected_pairs) >= 0.95 * max(
        len(actual_pairs), len(expected_pairs)
    )


def test_duplicates_form_one_vacancy_and_matches_are_transitive(spark):
    postings = [
        posting(
            n,
            title=f"Role {n}",
            company_name=f"Firm {n}",
            key_words=f"{{s{n}}}",
            salary=f"{n}000",
        )
        for n in range(1, 1601)
    ]
    postings += [
        postings[0] | {"position_id": n, "url": f"u/{n}"} for n in range(2001, 2400)
    ]
    left_fields = {"title": "Rare", "company_name": "Odd"}
    right_fields = {"key_words": "{z}", "salary": "1234"}
    postings += [
        posting(3001, **left_fields),
        posting(3002, **right_fields),
        posting(3003, **left_fields, **right_fields),
    ]
    postings += [posting(4001), posting(4002)]
    matched_df = match_vacancies(
        make_df(spark, POSITIONS, postings), make_df(spark, COMPANIES, [])
    )
    duplicate_groups_df = (
        matched_df.where("vacancy_postings > 1")
        .select("vacancy_id", "vacancy_postings")
        .distinct()
    )
    assert sorted(duplicate_groups_df.collect()) == [(1, 400), (3001, 3)]


def test_discovers_requirements_on_any_topic_and_skills_of_any_length(spark):
    requirements = {
        "a forklift permit is required, also for night shifts": "en",
        "wymagamy uprawnień na wózki, także w nocy": "pl",
        "ein staplerschein ist erforderlich, auch für die nacht": "de",
    }
    texts = [(f"{sentence}.", None) for sentence in requirements] + [
        ("• R\n- SQL", None)
    ]
    texts += [
        ("We rely on R.", "{R,SQL}"),
        ("We rely on SQL Server Integration Services.", None),
    ]
    postings = [
        posting(
            10 * n + company_no,
            description=text,
            key_words=skills,
            company_name=f"F{company_no}",
        )
        for n, (text, skills) in enumerate(texts)
        for company_no in range(3)
    ]
    rows = discover_keywords(make_df(spark, POSITIONS, postings)).collect()
    assert {
        row.phrase: row.languages for row in rows if row.kind == "requirement"
    } == requirements
    skill_counts = {row.phrase: row.postings for row in rows if row.kind == "skill"}
    assert skill_counts == {"r": 6, "sql": 3, "sql server integration services": 3}


def test_keywords_are_learned_from_listed_skills_and_grouped(spark):
    labelled_texts = [
        (
            "You are fluent in Apache Spark, SQL. We have a gym, a bar.",
            '{"Apache Spark",SQL}',
        ),
        ("Dobrze znasz SQL oraz Node.js. Wymagamy 3 lat pracy.", "{SQL}"),
        ("Du kennst SQL und Data modeling. Ein Studium hilft.", "{SQL}"),
    ]
    unlabelled_texts = [
        "You are fluent in Spark, NodeJS, Data modelling and QuuxDB. We ask for 5 years of work.",
        "Dobrze znasz Azure Data Factory, ADF.Wykształcenie to atut.",
    ]
    texts = labelled_texts + [(text, None) for text in unlabelled_texts]
    postings = [
        posting(
            10 * n + company_no,
            description=text,
            key_words=skills,
            company_name=f"F{company_no}",
            category="IT",
        )
        for n, (text, skills) in enumerate(texts)
        for company_no in range(3)
    ]
    postings.append(
        posting(99, description="You are fluent in Boilerplate.", company_name="F1")
    )
    rows = discover_keywords(make_df(spark, POSITIONS, postings)).collect()

    phrases_by_keyword = defaultdict(set)
    for row in rows:
        phrases_by_keyword[row.keyword].add(row.phrase)
    assert sorted(map(sorted, phrases_by_keyword.values())) == [
        ["adf", "azure data factory"],
        ["apache spark", "spark"],
        ["data modeling", "data modelling"],
        ["ein studium hilft", "wykształcenie to atut"],
        ["node.js", "nodejs"],
        ["quuxdb"],
        ["sql"],
        ["we ask for # years of work", "wymagamy # lat pracy"],
        ["we have a gym, a bar"],
    ]
    by_phrase = {row.phrase: row for row in rows}
    assert by_phrase["we have a gym, a bar"].kind == "other"
    assert (by_phrase["sql"].languages, by_phrase["sql"].postings) == ("de,en,pl", 9)
    assert (by_phrase["spark"].tagged_as, by_phrase["quuxdb"].tagged_as) == (
        "spark",
        None,
    )


def test_skill_discovery_precision_and_recall_with_held_out_skill_lists(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, POSITIONS)
    masked_rows = [
        row if n < 300 else row | {"key_words": None} for n, row in enumerate(rows)
    ]
    keywords_df = learned.discover_skill_keywords(
        spark, write_tables(tmp_path, positions=masked_rows)
    )
    mined_skills = set(values(keywords_df.where("kind = 'skill'"), "phrase"))
    count_sql = (
        f"SELECT skill, count(*) AS n FROM ({statement('posting_skills')}) GROUP BY ALL"
    )
    _, skill_counts = run_in_duckdb(sample_dir, count_sql)
    common_skills = {row["skill"] for row in skill_counts if row["n"] >= 25}
    assert len(mined_skills & {row["skill"] for row in skill_counts}) >= 0.9 * len(
        mined_skills
    )
    assert len(mined_skills & common_skills) >= 0.9 * len(common_skills)


@parametrize_queries("discover_skill_keywords")
def test_keywords_are_unique_by_phrase_and_kind(result):
    rows = result.rows
    assert len({(row.phrase, row.kind) for row in rows}) == len(rows)
