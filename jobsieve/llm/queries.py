"""Queries that run each operator on a full table, given a SparkSession and a data directory.

Long outputs are reported as digests. Queries that can be expressed in SQL are followed by a DuckDB
reference query, and the tests compare the two.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from jobsieve.llm import pieces
from jobsieve.llm.decontamination import mark_contamination
from jobsieve.llm.documents import text_or_empty
from jobsieve.llm.exact_dedup import mark_exact_duplicates, without_whitespace
from jobsieve.llm.html_extraction import extract_main_text, fit_block_weights
from jobsieve.llm.language_id import fit_language_model, identify_languages
from jobsieve.llm.line_dedup import drop_repeated_lines
from jobsieve.llm.simhash import cluster_near_duplicates
from jobsieve.llm.substring_dedup import remove_duplicate_substrings
from jobsieve.llm.toxicity import fit_toxicity, score_toxicity

_ASCII_LOWER_ARGS_SQL = f"'{ascii_uppercase}', '{ascii_lowercase}'"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(*columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    digest = sha2(without_whitespace(text_or_empty("text")), 256)
    marked_df = mark_exact_duplicates(
        _read_documents(spark, data_dir).withColumn("text_sha256", digest)
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, row_number() OVER copies = 1 AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole,
             regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
      FROM documents)
WINDOW copies AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id NULLS LAST)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark_df = read_table(spark, data_dir, "benchmark", "item_id", "text")
    return mark_contamination(
        _read_documents(spark, data_dir), benchmark_df, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"""regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS_SQL}),
                                     '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), passages AS (
    SELECT CAST(item_id AS varchar) AS item_id, words[start : start + 9] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
          FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0)
), places AS (
    SELECT row_no, place, list(word) OVER next_ten AS ahead
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW next_ten AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM passages)) AS width FROM places)
    JOIN passages ON passage = ahead[:width] AND len(passage) = width
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""


def extract_page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages_df = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages_df, fit_block_weights(pages_df)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def cluster_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their 3-word shingles, within a Hamming distance of 2."""
    clusters_df = cluster_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and summarize the result per document."""
    return drop_repeated_lines(_read_documents(spark, data_dir), min_length=10).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_number() OVER () AS row_no, doc_id,
                 string_split(coalesce(text, ''), chr(10)) AS parts
          FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        {_ASCII_LOWER_ARGS_SQL}) AS bare
    FROM lines
), judged AS (
    SELECT *, length(bare) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY bare)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    train_labels_df = read_table(spark, data_dir, "labels", "doc_id", "toxic").where(
        ~is_held_out
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, fit_toxicity(docs, train_labels_df)).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions_df = identify_languages(
        docs.drop("lang"), fit_language_model(docs.where("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def sample_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and report whether they round-trip."""
    encoded_df = pieces.encode(
        _read_documents(spark, data_dir), pieces.Vocabulary.load()
    )
    return encoded_df.select("doc_id", "n_pieces", "piece_ids", "lossless")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that appear in an earlier document and summarize the result."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), width=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text", *extra_columns)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
