"""Generate consecutive surrogate ids that are deterministic for the same input rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, split, substring

_PREFIX_DIGITS = 3
_NUM_BUCKETS = 16**_PREFIX_DIGITS


def assign_ids(
    df: DataFrame,
    existing: DataFrame | int | None,
    id_column: str,
    key: Sequence[str],
    start: int,
) -> DataFrame:
    """Assign consecutive ids after the maximum existing id, or from ``start`` if there is none.

    ``existing`` is either the maximum id, if known, or the table to compute it from.

    Rows are ordered by the MD5 digest of their unique ``key``. The digest prefix distributes them
    evenly across 4,096 buckets that are numbered in parallel, and only the bucket sizes are
    collected to the driver. ``df`` is evaluated twice, so materialize it if it is expensive.
    """
    digest = md5(concat_ws("|", *key))
    bucket = conv(substring("_digest", 1, _PREFIX_DIGITS), 16, 10).cast("int")
    bucketed = df.withColumn("_digest", digest).withColumn("_bucket", bucket)

    if isinstance(existing, DataFrame):
        (existing,) = existing.agg(F.max(id_column)).first()
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    last_id = start - 1 if existing is None else max(existing, 0)
    offsets = accumulate(
        (bucket_sizes.get(index, 0) for index in range(_NUM_BUCKETS)), initial=last_id
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")

    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_digest", *key)
    )
    with_ids = bucketed.withColumn(id_column, row_number + offset_array[col("_bucket")])
    return with_ids.drop("_digest", "_bucket")
