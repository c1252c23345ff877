"""Skew-resistant row numbers and lag/lead values per key.

A standard window processes all rows of a key in a single task. Here rows are first
range-partitioned by key and sort order into evenly sized slices. Windows run within each slice,
and the few keys that span a slice boundary are corrected using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from jobsieve.sources.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order``. Keys must not be null."""

    rows: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> OrderedGroups:
        partitioned = df.repartitionByRange(key, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(materialize(partitioned), key, order_by)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows for another scan, preserving their slice assignments."""
        return replace(self, rows=materialize(self.rows.where(condition)))

    def scan(
        self,
        *,
        before: Mapping[str, Column] | None = None,
        after: Mapping[str, Column] | None = None,
        place: str | None = None,
        size: str | None = None,
    ) -> OrderedGroups:
        """Add the requested window columns, computed per key.

        ``before`` and ``after`` map output column names to expressions. Each column gets its
        expression's nearest non-null value from the preceding or following rows, respectively.
        ``place`` names a column for the 1-based row number, and ``size`` one for the row count.
        """
        lag_lead_specs = [(name, value, True) for name, value in (before or {}).items()]
        lag_lead_specs += [
            (name, value, False) for name, value in (after or {}).items()
        ]
        slice_window = Window.partitionBy(self.key, "_slice")
        key_window = Window.partitionBy(self.key)

        local_columns, final_columns = {}, {}
        slice_aggs = [count("*").alias("_rows")]
        cross_slice_columns = {
            "_earlier": F.sum("_rows").over(key_window.orderBy("_slice"))
            - col("_rows"),
            "_total": F.sum("_rows").over(key_window),
        }
        if place:
            local_columns[place] = row_number().over(slice_window.orderBy(*self.order))
            final_columns[place] = col(place) + zeroifnull("_earlier")
        if size:
            local_columns[size] = count("*").over(slice_window)
            final_columns[size] = coalesce("_total", size)
        for name, value, is_lag in lag_lead_specs:
            agg_func = max_by if is_lag else min_by
            sort_key = when(value.isNotNull(), struct(*self.order))
            boundary_column = f"_edge_{name}"
            local_columns[name] = _nearest_non_null(
                value, slice_window, self.order, is_lag
            )
            slice_aggs.append(agg_func(value, sort_key).alias(boundary_column))
            cross_slice_columns[boundary_column] = _nearest_non_null(
                col(boundary_column), key_window, ["_slice"], is_lag
            )
            final_columns[name] = coalesce(name, boundary_column)

        # Only a slice's first and last keys can span other slices, which bounds the broadcast size.
        boundary_summaries = (
            self.rows.groupBy(self.key, "_slice")
            .agg(*slice_aggs)
            .withColumns(cross_slice_columns)
            .where("_total > _rows")
        )
        result = (
            self.rows.withColumns(local_columns)
            .join(broadcast(boundary_summaries), [self.key, "_slice"], "left")
            .withColumns(final_columns)
            .drop("_rows", *cross_slice_columns)
        )
        return replace(self, rows=result)


def _nearest_non_null(
    value: Column, window: WindowSpec, order_by: Sequence[str], is_lag: bool
) -> Column:
    ordered_window = window.orderBy(*map(asc if is_lag else desc, order_by))
    return last(value, ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
