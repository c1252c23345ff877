"""Read and write landing folders, where crawlers deliver pages or other records as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, when

from jobsieve.functions.binding import evaluate_once
from jobsieve.functions.json_text import is_json_object
from jobsieve.schemas import Table

# Preserve microsecond precision, since the timestamp identifies a capture.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_lines(df: DataFrame, folder: str) -> None:
    """Append rows to a landing folder as JSON Lines."""
    df.write.mode("append").options(**JSON_OPTIONS).json(folder)


def read_lines(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Parse a landing folder into one row per line, with its ``file`` and validation ``outcome``.

    The outcome is 'malformed' unless the line is exactly one JSON object, 'bad_field' if a field
    has the wrong type or a required field is missing, and 'accepted' otherwise. Accepted lines are
    parsed into ``record``; rejected lines keep their raw text in ``line``. Each line is parsed
    independently. If ``files_per_batch`` is set, the folder is read as a stream.
    """
    if files_per_batch is None:
        reader = spark.read
    else:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)

    parsed = from_json(
        "value", f"{table.ddl}, _bad string", {"columnNameOfCorruptRecord": "_bad"}
    )
    error_conditions = [
        "parsed._bad IS NOT NULL",
        *(f"parsed.{name} IS NULL" for name in table.required),
    ]
    outcome = (
        when(~is_json_object("value"), "malformed")
        .when(expr(" OR ".join(error_conditions)), "bad_field")
        .otherwise("accepted")
    )
    is_accepted = col("outcome") == "accepted"
    return (
        lines_df.selectExpr("_metadata.file_path AS file", "value")
        .withColumn("parsed", evaluate_once(parsed))
        .withColumn("outcome", outcome)
        .select(
            "file",
            "outcome",
            when(is_accepted, col("parsed").dropFields("_bad")).alias("record"),
            when(~is_accepted, col("value")).alias("line"),
        )
    )
