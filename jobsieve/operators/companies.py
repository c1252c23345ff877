"""Match postings to assessed companies by name, ignoring case and surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, min_by, struct, when

from jobsieve.functions.text import name_key
from jobsieve.operators.ids import assign_ids
from jobsieve.operators.skew import lookup_join
from jobsieve.schemas import FIRST_COMPANY_ID
from jobsieve.sources.scratch import materialize

_MAX_NAMES_IN_MESSAGE = 20


class AmbiguousCompanyError(ValueError):
    """Raised when a posting matches multiple companies. ``names`` holds all ambiguous names."""

    def __init__(self, names: DataFrame):
        examples = [
            row.name_key
            for row in names.orderBy("name_key").take(_MAX_NAMES_IN_MESSAGE)
        ]
        super().__init__(
            f"{names.count()} names match several companies, for example {examples}"
        )
        self.names = names


def with_name_key(df: DataFrame) -> DataFrame:
    """Add ``name_key``, the normalized ``company_name`` used as the join key."""
    return df.withColumn("name_key", name_key("company_name"))


def count_postings_by_employer(postings: DataFrame) -> DataFrame:
    """Count postings per non-empty ``name_key``."""
    counts = (
        with_name_key(postings).groupBy("name_key").agg(count("*").alias("postings"))
    )
    return counts.where("name_key <> ''")


def find_ambiguous_names(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each ``name_key`` in ``postings`` that matches multiple companies."""
    duplicate_keys = (
        with_name_key(companies).groupBy("name_key").count().where("count > 1")
    )
    posting_keys = with_name_key(postings).select("name_key").distinct()
    return lookup_join(posting_keys, duplicate_keys, "name_key", "left_semi")


def require_unambiguous_companies(postings: DataFrame, companies: DataFrame) -> None:
    """Raise ``AmbiguousCompanyError`` if a posting matches multiple companies.

    Duplicate company names are allowed as long as no posting references them.
    """
    ambiguous_names = find_ambiguous_names(postings, companies)
    if not ambiguous_names.isEmpty():
        raise AmbiguousCompanyError(ambiguous_names)


def link_companies(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Look up ``company_id`` by name and add a ``linked`` flag. Unmatched postings keep their id.

    Ambiguous names are treated as unmatched; call ``require_unambiguous_companies`` first to
    raise an error instead.
    """
    unambiguous_id = when(count("*") == 1, F.min("company_id")).alias("_matched_id")
    id_lookup = with_name_key(companies).groupBy("name_key").agg(unambiguous_id)
    return (
        lookup_join(with_name_key(postings), id_lookup, "name_key")
        .withColumn("company_id", coalesce("_matched_id", "company_id"))
        .select(*postings.columns, isnotnull("_matched_id").alias("linked"))
    )


def find_unregistered_companies(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return employers missing from ``companies``, with their most common spelling and new ids."""
    name_counts = with_name_key(postings.groupBy("company_name").count()).where(
        "name_key <> ''"
    )
    most_common_name = min_by("company_name", struct(-col("count"), "company_name"))
    employers = name_counts.groupBy("name_key").agg(
        most_common_name.alias("company_name"), F.sum("count").alias("postings")
    )
    existing_keys = with_name_key(companies).select("name_key").distinct()
    unregistered = materialize(employers.join(existing_keys, "name_key", "left_anti"))
    with_ids = assign_ids(
        unregistered, companies, "company_id", ["name_key"], FIRST_COMPANY_ID
    )
    return with_ids.select("company_id", "name_key", "company_name", "postings")
