"""Ingest lines from a landing folder, routing unparseable ones to a dead-letter table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobsieve.operators.skew import lookup_join
from jobsieve.schemas import LANDED_PAGES, REFUSED_LINES, Table
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import Transaction


def route_landed_lines(transaction: Transaction, lines: DataFrame) -> DataFrame:
    """Append rejected lines to ``refused_lines``; return accepted records with their ``file``."""
    lines = materialize(lines)
    _append_new_files(transaction, REFUSED_LINES, lines.where("outcome <> 'accepted'"))
    return lines.where("outcome = 'accepted'").select("record.*", "file")


def archive_pages(transaction: Transaction, pages: DataFrame) -> None:
    """Archive accepted pages in ``landed_pages`` so they can be reprocessed after a layout fix."""
    _append_new_files(transaction, LANDED_PAGES, pages)


def _append_new_files(transaction: Transaction, table: Table, df: DataFrame) -> None:
    """Append rows from new files. Files are read in full, so deduplicating by name is enough."""
    loaded_files_df = transaction.read(table, near=df).select("file").distinct()
    transaction.append(table, lookup_join(df, loaded_files_df, "file", "left_anti"))
