"""Five-stage pipeline that turns raw documents into training token ids using :mod:`jobsieve.llm`.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve their input columns, regardless of name. Texts are never truncated, null ids sort
last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from jobsieve.llm import pieces
from jobsieve.llm.decontamination import drop_contaminated
from jobsieve.llm.language_id import fit_language_model, filter_by_language
from jobsieve.llm.line_dedup import rewrite_without_repeated_lines
from jobsieve.llm.queries import read_table
from jobsieve.llm.simhash import drop_near_duplicates
from jobsieve.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the corpus's ``lang`` labels and drop documents it cannot classify.

    Drops texts that are null, empty, without letters, in an unknown script or too mixed to classify.
    Unlabeled documents are classified the same way as labeled ones.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in its first document, and recompute ``n_chars``.

    No rows are dropped, even if their text ends up empty. Null text becomes an empty string.
    """
    deduplicated = rewrite_without_repeated_lines(docs, min_length=10)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    return drop_contaminated(docs, benchmark, window=10)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampled subword token ids, verified by a round-trip decode. Null text has no tokens."""
    return pieces.encode(docs, pieces.Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
