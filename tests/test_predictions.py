"""Evaluate model predictions on held-out postings and check the skill-based segments."""

import math
from collections import Counter
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from jobsieve.learning import predictions, segments
from jobsieve.operators.layers import build_silver
from jobsieve.queries import learned, statement
from jobsieve.schemas import ASSESSMENTS, POSITIONS, TRANSLATION_RULES
from jobsieve.session import run_concurrently
from jobsieve.sources.store import read_tables
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    make_df,
    posting,
    run_in_duckdb,
    values,
)


def split_train_test(rows):
    train_rows, test_rows = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    assert 0.15 <= len(test_rows) / (len(train_rows) + len(test_rows)) <= 0.25
    return [row.label for row in train_rows], test_rows


@pytest.mark.parametrize(
    ("name", "covered"),
    [
        ("predict_review_score", "tag_keywords"),
        ("estimate_missing_salary", "tag_keywords"),
        ("classify_seniority", "silver_rebuild"),
    ],
)
def test_every_posting_gets_a_prediction(result, data_dir, covered):
    rows = result.rows
    _, postings = run_in_duckdb(data_dir, statement(covered))
    assert sorted(row.position_id for row in rows) == sorted(
        row["position_id"] for row in postings
    )
    assert all(row.prediction is not None for row in rows)
    assert all((row.label is None) == (row.split == "unlabelled") for row in rows)


def test_score_model_beats_mean_baseline_and_ignores_test_labels_and_row_order(
    spark, sample_dir
):
    positions_df, assessments_df = read_tables(
        spark, sample_dir, POSITIONS, ASSESSMENTS
    )
    fitted = predictions.predict_scores(positions_df, assessments_df)
    rows = fitted.predictions.collect()
    train_labels, test_rows = split_train_test(rows)
    rmse = math.sqrt(fmean((row.prediction - row.label) ** 2 for row in test_rows))
    baseline_rmse = math.sqrt(
        fmean((fmean(train_labels) - row.label) ** 2 for row in test_rows)
    )
    assert rmse <= 0.9 * baseline_rmse
    assert fitted.report == pytest.approx(
        {"rmse": rmse, "rmse_of_train_mean": baseline_rmse}
    )
    assert all(min(train_labels) <= row.prediction <= max(train_labels) for row in rows)

    is_test_row = col("position_id").isin([row.position_id for row in test_rows])
    corrupted_df = assessments_df.withColumn(
        "value", when(is_test_row, 99).otherwise(col("value"))
    )
    refitted = predictions.predict_scores(positions_df.repartition(3), corrupted_df)
    assert_same_rows(
        refitted.predictions.drop("label"), fitted.predictions.drop("label")
    )


def test_salary_model_beats_median_baseline(spark, sample_dir):
    train_labels, test_rows = split_train_test(
        learned.estimate_missing_salary(spark, sample_dir).collect()
    )
    mae = fmean(abs(row.prediction - row.label) for row in test_rows)
    assert mae <= 0.75 * fmean(
        abs(median(train_labels) - row.label) for row in test_rows
    )


def test_seniority_model_beats_majority_class_and_keyword_baselines(spark, sample_dir):
    train_labels, test_rows = split_train_test(
        learned.classify_seniority(spark, sample_dir).collect()
    )
    rule_predictions = dict(learned.infer_seniority(spark, sample_dir).collect())
    majority_class = Counter(train_labels).most_common(1)[0][0]
    accuracy = fmean(row.prediction == row.label for row in test_rows)
    assert accuracy >= 0.1 + fmean(majority_class == row.label for row in test_rows)
    assert accuracy >= 0.1 + fmean(
        rule_predictions[row.position_id] == row.label for row in test_rows
    )


def test_models_beat_baselines_despite_long_boilerplate_footer(spark, sample_dir):
    tables = read_tables(spark, sample_dir, POSITIONS, ASSESSMENTS, TRANSLATION_RULES)
    footer = lit(" ".join(f"aa{n}" for n in range(1100)))
    positions_df = tables[0].withColumn(
        "description", concat_ws(" ", "description", footer)
    )
    score_metrics, pay_metrics, seniority_metrics = run_concurrently(
        spark,
        lambda: predictions.predict_scores(positions_df, tables[1]).report,
        lambda: predictions.estimate_pay(positions_df).report,
        lambda: predictions.classify_seniority(
            build_silver(positions_df, tables[2])
        ).report,
    )
    assert score_metrics["rmse"] <= 0.9 * score_metrics["rmse_of_train_mean"]
    assert pay_metrics["mae"] <= 0.75 * pay_metrics["mae_of_train_median"]
    assert (
        seniority_metrics["accuracy"]
        >= 0.1 + seniority_metrics["accuracy_of_commonest_level"]
    )


def test_postings_without_any_text_get_the_mean_score(spark):
    positions_df = make_df(spark, POSITIONS, map(posting, range(20)))
    scores_df = make_df(
        spark, ASSESSMENTS, [{"position_id": n, "value": n % 5} for n in range(15)]
    )
    predictions_df = predictions.predict_scores(positions_df, scores_df).predictions
    train_mean = fmean(values(predictions_df.where("split = 'train'"), "label"))
    assert values(predictions_df, "prediction") == pytest.approx(
        [train_mean] * 20, abs=1e-3
    )


@parametrize_queries("posting_segments")
def test_equal_skill_sets_share_a_segment(result, data_dir):
    skills = {}
    for row in run_in_duckdb(data_dir, statement("posting_skills"))[1]:
        skills[row["position_id"]] = skills.get(row["position_id"], frozenset()) | {
            row["skill"]
        }
    rows = result.rows
    assert {row.position_id: row.skill_count for row in rows} == {
        n: len(skills[n]) for n in skills
    }
    assert len({(skills[row.position_id], row.segment) for row in rows}) == len(
        set(skills.values())
    )
    assert {row.segment for row in rows} <= set(range(10))


def test_segments_reduce_inertia_and_are_independent_of_partitioning(
    spark, sample_dir, settings
):
    (positions_df,) = read_tables(spark, sample_dir, POSITIONS)
    segment_by_id = dict(
        values(segments.posting_segments(positions_df), "position_id", "segment")
    )
    _, skill_rows = run_in_duckdb(sample_dir, statement("posting_skills"))

    def compute_inertia(assignments):
        sizes = Counter(assignments.values())
        counts = Counter(
            (assignments[row["position_id"]], row["skill"]) for row in skill_rows
        )
        return sum(n - n * n / sizes[segment] for (segment, _), n in counts.items())

    assert compute_inertia(segment_by_id) <= 0.85 * compute_inertia(
        dict.fromkeys(segment_by_id, 0)
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    rerun_df = segments.posting_segments(positions_df.repartition(5))
    assert dict(values(rerun_df, "position_id", "segment")) == segment_by_id


def test_rare_skills_separate_segments_in_large_vocabulary(spark):
    common_skills = ",".join(f"a{n}" for n in range(4200))
    skill_lists = [common_skills] * 3 + ["x1,x2,x3"] * 2 + ["y1,y2,y3"] * 2
    positions = [
        posting(n, key_words=f"{{{skills}}}") for n, skills in enumerate(skill_lists)
    ]
    segments_df = segments.posting_segments(make_df(spark, POSITIONS, positions))
    assert len(set(values(segments_df, "segment"))) == 3
