"""Full-text search over current postings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    row_number,
    size,
    struct,
)

from jobsieve.functions.text import words
from jobsieve.operators.layers import filter_latest_date
from jobsieve.sources.scratch import materialize

# Standard Okapi BM25 parameters: term frequency saturation (k1) and length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def search_postings(
    positions: DataFrame, queries: Sequence[str], top_k: int = 100
) -> DataFrame:
    """Return the ``top_k`` current postings per query by BM25 score, with their rank in ``place``.

    Searches title, description and skills. All queries share one pass over the text, which keeps
    only document lengths and query term frequencies. Ties are broken by id.
    """
    queries_df = positions.sparkSession.range(1).select(
        explode(lit(list(queries))).alias("search")
    )
    query_terms = dict(
        queries_df.select("search", array_distinct(words("search"))).collect()
    )
    term_to_col = {
        term: f"f{n}"
        for n, term in enumerate(sorted(set().union(*query_terms.values())))
    }

    tokens = words(concat_ws(" ", "title", "description", "key_words"))
    term_freqs = (
        (size("words") - size(array_remove("words", term))).alias(column)
        for term, column in term_to_col.items()
    )
    doc_stats = materialize(
        filter_latest_date(positions)
        .withColumn("words", tokens)
        .select("position_id", "title", size("words").alias("length"), *term_freqs)
    )
    doc_freqs = (
        f"count_if({column} > 0) AS {column}" for column in term_to_col.values()
    )
    totals = doc_stats.selectExpr(
        "count(*) AS postings", "avg(length) AS length", *doc_freqs
    ).first()
    relative_length = col("length") / (totals["length"] or 1)
    length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)

    def score_query(query: str) -> Column:
        matched_terms, score = lit(0), lit(0.0)
        for column in sorted(map(term_to_col.get, query_terms[query])):
            idf = math.log(
                1 + (totals.postings - totals[column] + 0.5) / (totals[column] + 0.5)
            )
            matched_terms += (col(column) > 0).cast("int")
            score += idf * (SATURATION + 1) * col(column) / (col(column) + length_norm)
        return struct(
            lit(query).alias("search"),
            matched_terms.alias("matched_words"),
            score.alias("score"),
        )

    # Each task keeps only its local top-k rows per query before the shuffle.
    rank_window = Window.partitionBy("search").orderBy(
        F.round("score", 6).desc(), "position_id"
    )
    return (
        doc_stats.select(
            "position_id", "title", inline(array(*map(score_query, query_terms)))
        )
        .where("matched_words > 0")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
        .select("search", "place", "position_id", "title", "matched_words", "score")
    )
