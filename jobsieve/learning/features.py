"""Convert postings to feature vectors for Spark ML."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, explode, expr

MAX_NUM_FEATURES = 2**18
_ROWS_PER_TASK = 100_000


def tokenize_fields(fields: Sequence[str]) -> Column:
    """Return the distinct tokens of each field, prefixed with the field's index."""
    token_exprs = (rf"""transform(
            array_distinct(regexp_extract_all(lower(nvl({field}, '')), '[\\p{{L}}\\p{{N}}+#]+', 0)),
            word -> concat('{index}:', word))""" for index, field in enumerate(fields))
    return expr(f"concat({', '.join(token_exprs)})")


def build_hashing_vectorizer(df: DataFrame, tokens_col: str) -> HashingTF:
    """Build a transformer that hashes every token, however rare, into binary ``features``.

    The vector is sized, up to ``MAX_NUM_FEATURES``, so that few tokens in ``df`` collide.
    """
    vocab_size_df = df.select(explode(tokens_col).alias("token")).agg(
        approx_count_distinct("token")
    )
    num_features = min(
        2 ** (8 * vocab_size_df.first()[0]).bit_length(), MAX_NUM_FEATURES
    )
    return HashingTF(
        numFeatures=num_features, binary=True, inputCol=tokens_col, outputCol="features"
    )


def repartition_deterministically(
    df: DataFrame, num_rows: int, *columns: str
) -> DataFrame:
    """Repartition and sort so that iterative fits are reproducible for any input partitioning."""
    num_partitions = math.ceil(num_rows / _ROWS_PER_TASK) or 1
    return df.repartition(num_partitions, *columns).sortWithinPartitions(*columns)
