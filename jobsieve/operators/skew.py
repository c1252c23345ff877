"""Join and repartitioning helpers that keep tasks balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from jobsieve.sources.scratch import materialize

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 32 * 2**10


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if it is small, and otherwise splits skewed partitions of ``df``
    across tasks. It skips that skew optimization when the join shares its partitioning with an
    upstream or downstream aggregation, which is the usual case for lookups. The join keys are
    therefore wrapped, before and after the join, in a no-op expression that hides the partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: expr(f"greatest(`{key}`, `{key}`)") for key in join_keys}
    return df.join(lookup.withColumns(wrapped_keys), join_keys, how).withColumns(
        wrapped_keys
    )


def rows_for(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large ``table`` whose ``key`` occurs in ``batch``.

    Use this semi join to prefilter the table for outer and anti joins, where Spark cannot
    broadcast the batch and would otherwise shuffle the whole table.
    """
    return lookup_join(table, batch.select(key).distinct(), key, "left_semi").select(
        *table.columns
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread_by: str,
    lane_pairs: int = 1_000_000,
) -> DataFrame:
    """Run a many-to-many inner join, salting the keys that produce large output.

    Spark detects skew from input sizes and would miss output skew. Output pairs are counted first,
    and each key gets one salt bucket per ``lane_pairs`` pairs. Left rows are assigned to buckets by
    hashing ``spread_by``, and right rows are replicated to every bucket. Both sides are read twice.
    """
    keys_df = left.select(on, lit(True).alias("_left")).union(
        right.select(on, lit(False))
    )
    num_buckets = expr(
        f"int(ceil(double(count_if(_left)) * count_if(NOT _left) / {lane_pairs}))"
    )
    hot_keys_df = materialize(
        keys_df.groupBy(on).agg(num_buckets.alias("_lanes")).where("_lanes > 1")
    )
    if hot_keys_df.isEmpty():
        return lookup_join(left, right, on, "inner")

    # Combine key and salt into one string, since a cast or other rewrite would undo the partitioning.
    def add_salted_key(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = (
            lookup_join(df, hot_keys_df, on)
            .fillna(1, "_lanes")
            .withColumn("_lane", expr(salt_expr))
        )
        return salted_df.withColumn("_lane", expr(f"concat(`{on}`, '#', _lane)")).drop(
            "_lanes"
        )

    salted_left_df = add_salted_key(left, f"pmod(hash(`{spread_by}`), _lanes)")
    salted_right_df = add_salted_key(right, "explode(sequence(0, _lanes - 1))").drop(on)
    return (
        repartition_across_cores(salted_left_df, "_lane")
        .join(salted_right_df.hint("merge"), "_lane")
        .drop("_lane")
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, by ``keys`` if given, before a step that multiplies rows.

    Spark sizes tasks by their input and would otherwise coalesce to too few partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a task; return larger inputs unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(num_cores, estimated_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or estimated_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions)
