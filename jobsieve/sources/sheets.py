"""Export review sheets as CSV files for scoring, and read them back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobsieve.schemas import REVIEW_SHEET

# Spreadsheet-compatible CSV dialect: embedded quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Hadoop writes a checksum next to each local file, and would reject a sheet edited in place.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def sheet_name(run_date: date) -> str:
    """Return the sheet name for a run date, such as ``data24_07_21``."""
    return f"data{run_date:%y_%m_%d}"


def write_sheet(sheet_df: DataFrame, folder: str) -> None:
    """Write a sheet to a new folder. Each file has a header and can be scored independently."""
    rebalanced_df = sheet_df.select(*REVIEW_SHEET.columns).hint(
        "rebalance", "position_id"
    )
    rebalanced_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(folder)


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read a sheet written by ``write_sheet``. Empty fields are read as null."""
    reader = spark.read.schema(REVIEW_SHEET.ddl)
    return reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(folder)


def read_returned_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read each CSV file at or under ``path`` as a ``review_files`` row with its modification time.

    If ``files_per_batch`` is set, the files are read as a stream.
    """
    if files_per_batch is None:
        reader = spark.read
    else:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    reader = reader.options(
        **_NO_LOCAL_CHECKSUMS, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    files_df = reader.text(path, wholetext=True)
    return files_df.selectExpr(
        "_metadata.file_path AS file_name",
        "convert_timezone('UTC', _metadata.file_modification_time) AS returned_at",
        "value AS csv_text",
    )
