"""Review sheet export and score import. Each sheet is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, posexplode, struct

from jobsieve.functions import csv_text
from jobsieve.functions.binding import sql_text
from jobsieve.operators.skew import lookup_join, rows_for
from jobsieve.schemas import DECIMAL_TYPE, SHEET_RECORD_TYPES

# Sheet rejection reasons in priority order. When several apply, the first is reported.
ERROR_TYPES = (
    "field_count",
    "not_a_number",
    "value_range",
    "blank_id",
    "unknown_id",
    "repeated_id",
)

_NUMBER_PATTERN = sql_text(r"\A *[+-]?[0-9]{1,28}(?:\.[0-9]{1,10})? *\z")


def review_sheet(shortlist: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return the shortlist with any existing score in a leading ``value`` column."""
    scored_df = shortlist.join(
        assessments.select("position_id", "value"), "position_id", "left"
    )
    return scored_df.select("value", *shortlist.columns)


def parse_sheets(files: DataFrame) -> DataFrame:
    """Parse returned CSV files into one typed row per record, setting ``fault`` on parse errors.

    Fields are mapped by position. The header is skipped unless it has an unclosed quote that
    consumes the following records, in which case it is reported as record 0.
    """
    typed_exprs, non_numeric_checks = [], []
    for index, (name, sql_type) in enumerate(SHEET_RECORD_TYPES.items()):
        field = f"get(fields, {index})"
        if sql_type == DECIMAL_TYPE:
            non_numeric_checks.append(f"{field} NOT RLIKE {_NUMBER_PATTERN}")
            field = f"CAST(if({field} RLIKE {_NUMBER_PATTERN}, {field}, NULL) AS {DECIMAL_TYPE})"
        typed_exprs.append(f"{field} AS {name}")
    error_expr = f"""CASE
        WHEN fields IS NULL OR size(fields) <> {len(SHEET_RECORD_TYPES)} THEN 'field_count'
        WHEN {" OR ".join(non_numeric_checks)} THEN 'not_a_number' END AS fault"""

    numbered_records = posexplode(csv_text.records("csv_text")).alias(
        "record_no", "record"
    )
    return (
        files.select("file_name", "returned_at", numbered_records)
        .withColumn("fields", csv_text.fields("record"))
        .where("record_no > 0 OR fields IS NULL")
        .selectExpr(
            "file_name AS sheet_name",
            "returned_at",
            "record_no",
            error_expr,
            *typed_exprs,
        )
    )


def extract_scores(records: DataFrame) -> DataFrame:
    """Extract integer ids and scores from parsed or staged records, rounding half away from zero.

    Record-level validation errors are added to ``fault``.
    """
    if "fault" not in records.columns:
        records = records.selectExpr(
            "*", "int(NULL) AS record_no", "string(NULL) AS fault"
        )
    rounded_value = "try_cast(round(value) AS int)"
    return records.selectExpr(
        "sheet_name",
        "returned_at",
        "record_no",
        "try_cast(round(position_id) AS bigint) AS position_id",
        f"{rounded_value} AS value",
        f"""CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN value IS NOT NULL AND {rounded_value} IS NULL THEN 'value_range'
            WHEN position_id IS NULL THEN 'blank_id' END AS fault""",
    )


def find_sheet_errors(records: DataFrame) -> DataFrame:
    """Return each invalid sheet's highest-priority ``fault`` and the first record that has it."""
    error_order = lit(list(ERROR_TYPES))
    top_error = F.min(
        struct(array_position(error_order, col("fault")), "record_no", "fault")
    )
    return (
        records.where("fault IS NOT NULL")
        .groupBy("sheet_name")
        .agg(
            top_error["fault"].alias("verdict"),
            top_error["record_no"].alias("first_bad_record"),
        )
    )


def refused_sheets(scores: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the sheets that fail validation, with ``verdict`` and ``first_bad_record``."""
    record_key = ("sheet_name", "record_no")
    valid_df = scores.where("fault IS NULL")
    known_ids_df = rows_for(valid_df, positions.select("position_id"), "position_id")
    unmatched_df = lookup_join(valid_df, known_ids_df, "position_id", "left_anti")
    # Spark keeps only two rows per group before the shuffle, however many duplicates an id has.
    row_number = F.row_number().over(
        Window.partitionBy("sheet_name", "position_id").orderBy("record_no")
    )
    duplicates_df = valid_df.withColumn("mention", row_number).where("mention = 2")
    return find_sheet_errors(
        scores.select(*record_key, "fault")
        .union(unmatched_df.select(*record_key, lit("unknown_id")))
        .union(duplicates_df.select(*record_key, lit("repeated_id")))
    )


def drop_rejected_sheets(records: DataFrame, rejected_sheets: DataFrame) -> DataFrame:
    """Drop all records that belong to a rejected sheet."""
    return lookup_join(records, rejected_sheets, "sheet_name", "left_anti")


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return each posting's score from the most recently returned sheet, even if it is null."""
    latest = F.max(struct("returned_at", "sheet_name", "value")).alias("last")
    return scores.groupBy("position_id").agg(latest).select("position_id", "last.*")


def drop_superseded_scores(
    latest_scores: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Drop incoming scores that come from an older sheet than the stored score."""
    stored_df = assessments.where("returned_at IS NOT NULL").select(
        "position_id", struct("returned_at", "sheet_name").alias("stored")
    )
    joined_df = latest_scores.join(stored_df, "position_id", "left")
    current_df = joined_df.where(
        "stored IS NULL OR struct(returned_at, sheet_name) >= stored"
    )
    return current_df.drop("stored")


def upsert_assessments(assessments: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Upsert the latest scores and return all assessments with the ``action`` taken on each."""
    stored_df = assessments.where("position_id IS NOT NULL").selectExpr(
        "position_id", "value AS old_value", "true AS was_stored"
    )
    return stored_df.join(latest_scores, "position_id", "full").selectExpr(
        "position_id",
        "if(sheet_name IS NULL, old_value, value) AS value",
        """CASE
            WHEN was_stored IS NULL THEN 'inserted'
            WHEN sheet_name IS NULL OR value <=> old_value THEN 'unchanged'
            ELSE 'updated' END AS action""",
        "sheet_name",
    )
