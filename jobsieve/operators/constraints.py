"""Checks for not-null, unique and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobsieve.functions.binding import sql_text


class Constraint(NamedTuple):
    """Constraints on a single column.

    If ``parent`` is set, the column is a foreign key to the column of the same name in that table.
    """

    table: str
    column: str
    not_null: bool = False
    unique: bool = False
    parent: str | None = None

    @property
    def kinds(self) -> list[str]:
        enabled = {
            "not_null": self.not_null,
            "unique": self.unique,
            "foreign_key": self.parent,
        }
        return [kind for kind in enabled if enabled[kind]]


CONSTRAINTS = (
    Constraint("positions", "position_id", not_null=True, unique=True),
    Constraint("positions", "url", not_null=True, unique=True),
    Constraint("positions", "company_id", parent="companies"),
    Constraint("companies", "company_id", not_null=True, unique=True),
    Constraint("companies", "company_name", not_null=True, unique=True),
    Constraint("applications", "sendout_id", not_null=True, unique=True),
    Constraint("applications", "position_id", parent="positions"),
    Constraint("assessments", "position_id", unique=True, parent="positions"),
    Constraint("candidates", "url", unique=True),
    Constraint("translation_rules", "id_", not_null=True, unique=True),
    Constraint("filter_rules", "id_", not_null=True, unique=True),
    Constraint("offers", "url", not_null=True, unique=True),
)


def require_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError`` if any key is duplicated or contains a null."""
    is_invalid = " OR ".join(["count > 1", *(f"{name} IS NULL" for name in key)])
    if example := df.groupBy(*key).count().where(is_invalid).first():
        raise ValueError(f"a key is null or repeated: {example.asDict()}")


def check_constraints(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint] = CONSTRAINTS
) -> DataFrame:
    """Count the rows that violate each constraint. Nulls pass unique and foreign key checks.

    All checks share a single aggregation by value. Parent keys are unioned into it but excluded
    from the row counts, so foreign key checks need no join.
    """

    def select_values(
        table: str, column: str, constraint_id: int, is_counted: bool
    ) -> DataFrame:
        return tables[table].selectExpr(
            f"{constraint_id} AS number",
            f"string(`{column}`) AS value",
            f"{is_counted} AS counted",
        )

    value_dfs, check_rows = [], []
    for constraint_id, constraint in enumerate(constraints):
        value_dfs.append(
            select_values(constraint.table, constraint.column, constraint_id, True)
        )
        if constraint.parent:
            value_dfs.append(
                select_values(
                    constraint.parent, constraint.column, constraint_id, False
                )
            )
        for kind in constraint.kinds:
            literals = ", ".join(
                map(sql_text, (constraint.table, constraint.column, kind))
            )
            check_rows.append(f"({constraint_id}, {literals})")

    totals = (
        reduce(DataFrame.union, value_dfs)
        .groupBy("number", "value")
        .agg(expr("count_if(counted) AS n"), expr("bool_and(counted) AS orphan"))
        .groupBy("number")
        .agg(
            expr("sum(n) AS total"),
            expr("sum(n) FILTER (WHERE value IS NULL) AS nulls"),
            expr("sum(n) FILTER (WHERE value IS NOT NULL AND n > 1) AS repeats"),
            expr("sum(n) FILTER (WHERE value IS NOT NULL AND orphan) AS orphans"),
        )
    )
    checks = totals.sparkSession.sql(
        f"VALUES {', '.join(check_rows)} AS checks(number, table_name, column_name, kind)"
    )
    violation_count = "CASE kind WHEN 'not_null' THEN nulls WHEN 'unique' THEN repeats ELSE orphans END"
    return checks.join(totals, "number", "left").selectExpr(
        "table_name",
        "column_name",
        "kind",
        "coalesce(total, 0) AS checked_rows",
        f"coalesce({violation_count}, 0) AS violations",
    )
