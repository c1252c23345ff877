"""Train score, seniority and pay models on labelled postings and predict the missing values.

All three are ridge regressions on the hashed tokens of a posting, solved by L-BFGS. A fifth of the
labelled postings is held out as a test set. Each job reports its test metrics alongside a baseline,
both in the log and in the metadata of the ``prediction`` column.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    isnull,
    least,
    lit,
    median,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from jobsieve.functions.postings import seniority_by_words, parse_starting_pay
from jobsieve.learning.features import (
    repartition_deterministically,
    tokenize_fields,
    build_hashing_vectorizer,
)
from jobsieve.operators.skew import ensure_min_parallelism
from jobsieve.schemas import CONTENT_FIELDS
from jobsieve.session import run_concurrently
from jobsieve.sources.scratch import materialize

log = logging.getLogger(__name__)

SENIORITY_LEVELS = ("junior", "middle", "senior")
TEST_FRACTION = 0.2
# L2 strength: a token must occur in about this many postings to get half its unregularized weight.
SHRINKAGE = 20.0

# Fallback predictions when there is no training data.
DEFAULT_SCORE = 3.0
DEFAULT_PAY = 10_000.0

_SPLIT_BUCKETS = 1_024


class FitResult(NamedTuple):
    """Predictions (``position_id``, ``label``, ``split``, ``prediction``) and test metrics."""

    predictions: DataFrame
    report: dict[str, float | None]


def predict_scores(positions: DataFrame, assessments: DataFrame) -> FitResult:
    """Predict the score that each posting would be given."""
    scores = assessments.selectExpr("position_id", "value AS label")
    postings = with_split(
        ensure_min_parallelism(positions).join(scores, "position_id", "left")
    )
    fitted, train_means = _fit_and_predict(
        postings, CONTENT_FIELDS, {"score": col("label")}
    )
    prediction = coalesce("score", lit(DEFAULT_SCORE))
    metrics = {
        "rmse": _rmse(col("prediction")),
        "rmse_of_train_mean": _rmse(train_means["score"]),
    }
    return _evaluate(
        "Scores", fitted.withColumn("prediction", F.round(prediction, 4)), metrics
    )


def estimate_pay(positions: DataFrame) -> FitResult:
    """Estimate each posting's starting pay from all content fields except the salary."""
    postings = with_split(
        ensure_min_parallelism(positions).withColumn(
            "label", parse_starting_pay("salary")
        )
    )
    fields = [field for field in CONTENT_FIELDS if field != "salary"]
    fitted, _ = _fit_and_predict(postings, fields, {"log_pay": F.log("label")})
    prediction = coalesce(exp("log_pay"), lit(DEFAULT_PAY))
    (train_median,) = postings.where("split = 'train'").agg(median("label")).first()
    metrics = {
        "mae": _mae(col("prediction")),
        "mae_of_train_median": _mae(train_median),
    }
    return _evaluate(
        "Pay", fitted.withColumn("prediction", F.round(prediction)), metrics
    )


def classify_seniority(silver: DataFrame) -> FitResult:
    """Classify each posting's seniority from its title and description using one-vs-rest."""
    label = when(col("experience").isin(*SENIORITY_LEVELS), col("experience"))
    postings = with_split(ensure_min_parallelism(silver).withColumn("label", label))
    targets = {level: col("label") == level for level in SENIORITY_LEVELS}
    fitted, train_means = _fit_and_predict(postings, ["title", "description"], targets)
    level_scores = (
        struct(col(level).alias("fit"), lit(level).alias("level"))
        for level in SENIORITY_LEVELS
    )
    prediction_cols = {
        "prediction": greatest(*level_scores)["level"],
        "by_words": when(
            col("split") == "test", seniority_by_words("title", "description")
        ),
    }
    majority_class = max(SENIORITY_LEVELS, key=lambda level: train_means[level] or 0)
    metrics = {
        "accuracy": _accuracy(col("prediction")),
        "accuracy_of_commonest_level": _accuracy(majority_class),
        "accuracy_of_word_rule": _accuracy(col("by_words")),
    }
    return _evaluate(
        "Seniority", fitted.withColumns(prediction_cols), metrics, "by_words"
    )


def with_split(postings: DataFrame) -> DataFrame:
    """Add ``split``: 'unlabelled' if ``label`` is null, otherwise 'test' or 'train' by URL hash.

    URLs are hashed into buckets, and the number of test buckets is chosen to best approximate
    ``TEST_FRACTION``, so the ratio holds even with only a few hundred labels.
    """
    bucket = pmod(xxhash64("url"), lit(_SPLIT_BUCKETS))
    bucket_counts = dict(
        postings.where("label IS NOT NULL").groupBy(bucket).count().collect()
    )
    cumulative_counts = list(
        accumulate((bucket_counts.get(i, 0) for i in range(_SPLIT_BUCKETS)), initial=0)
    )
    cutoff = min(
        range(_SPLIT_BUCKETS),
        key=lambda i: abs(cumulative_counts[i] - TEST_FRACTION * cumulative_counts[-1]),
    )
    split = (
        when(isnull("label"), "unlabelled")
        .when(bucket < cutoff, "test")
        .otherwise("train")
    )
    return postings.withColumn("split", split)


def _fit_and_predict(
    postings: DataFrame, fields: Sequence[str], targets: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, float | None]]:
    """Fit each target on the training rows and add its prediction under the target's name.

    Predictions are clipped to the training range, and are null if there is no training data.
    Also returns the training mean of each target.
    """
    spark = postings.sparkSession
    tokenized = postings.withColumn("words", tokenize_fields(fields))
    labels = (target.cast("double").alias(name) for name, target in targets.items())
    train = materialize(
        tokenized.where("split = 'train'").select("position_id", "words", *labels)
    )
    stats_exprs = (
        f"""struct(count(*) AS rows, min({name}) AS low, max({name}) AS high,
            avg({name}) AS mean, stddev_pop({name}) AS deviation) AS {name}"""
        for name in targets
    )
    stats, vectorizer = run_concurrently(
        spark,
        train.selectExpr(*stats_exprs).first,
        lambda: build_hashing_vectorizer(train, "words"),
    )

    repartitioned = repartition_deterministically(train, stats[0].rows, "position_id")
    vectors = vectorizer.transform(repartitioned).drop("words").persist()
    try:
        fit_fns = [partial(_fit_ridge, vectors, name, stats[name]) for name in targets]
        models = run_concurrently(spark, *fit_fns)
    finally:
        vectors.unpersist()

    fitted = vectorizer.transform(tokenized)
    for name, model in zip(targets, models):
        low = lit(stats[name].low).cast("double")
        high = lit(stats[name].high).cast("double")
        fitted = model.transform(fitted) if model else fitted.withColumn(name, low)
        fitted = fitted.withColumn(name, least(greatest(name, low), high))
    return fitted, {name: stats[name].mean for name in targets}


def _fit_ridge(
    vectors: DataFrame, target: str, seen: Row
) -> LinearRegressionModel | None:
    """Fit a ridge model, or return None if the target's training stats (``seen``) show no variance."""
    if seen.low == seen.high:
        return None
    # Spark averages the loss and divides the penalty by the label's standard deviation.
    reg_param = SHRINKAGE * round(seen.deviation, 6) / seen.rows
    estimator = LinearRegression(
        predictionCol=target, solver="l-bfgs", standardization=False, regParam=reg_param
    )
    return estimator.fit(vectors.select("features", col(target).alias("label")))


def _evaluate(
    model_name: str, fitted: DataFrame, metrics: Mapping[str, Column], *extra_cols: str
) -> FitResult:
    predictions = materialize(
        fitted.select("position_id", "label", "split", "prediction", *extra_cols)
    )
    test_predictions = predictions.where("split = 'test'")
    report = (
        test_predictions.agg(*(metrics[name].alias(name) for name in metrics))
        .first()
        .asDict()
    )
    log.warning("%s on the held-out postings: %s", model_name, report)
    return FitResult(
        predictions.drop(*extra_cols).withMetadata("prediction", report), report
    )


def _rmse(prediction: Column | float | None) -> Column:
    return sqrt(avg((col("label") - prediction) ** 2))


def _mae(prediction: Column | float | None) -> Column:
    return avg(F.abs(col("label") - prediction))


def _accuracy(prediction: Column | str) -> Column:
    return avg((col("label") == prediction).cast("int"))
