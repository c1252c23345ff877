"""Build the bronze, silver and gold medallion layers.

Bronze holds every ingested posting. Silver is bronze, deduplicated and with normalized attributes.
Gold, the shortlist, holds the silver postings from the latest date that no filter rule excludes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from jobsieve.functions.binding import evaluate_once
from jobsieve.functions.postings import TAG_RULES, TagRules, extract_keyword_tags
from jobsieve.operators.companies import link_companies, require_unambiguous_companies
from jobsieve.operators.dedupe import (
    ORDER_BY_URL,
    deduplicate_postings,
    select_survivors,
)
from jobsieve.operators.rules import flag_excluded, translate_values, trim_attributes
from jobsieve.schemas import ATTRIBUTE_COLUMNS


class Layers(NamedTuple):
    bronze: DataFrame
    silver: DataFrame
    excluded: DataFrame
    gold: DataFrame


def build_layers(
    positions: DataFrame,
    translations: DataFrame,
    companies: DataFrame,
    filters: DataFrame,
) -> Layers:
    """Build all layers as lazy plans over bronze.

    Raises ``AmbiguousCompanyError`` if a posting matches multiple companies. Gold is joined to
    companies after filtering, so reading it never scans the text columns of older postings.
    """
    require_unambiguous_companies(positions, companies)
    bronze = tag_keywords(positions)
    current = flag_excluded(
        filter_latest_date(build_silver(bronze, translations)), filters
    )
    excluded_ids = current.where("excluded").select("position_id")
    shortlist = link_companies(current.where("NOT excluded"), companies).drop(
        "excluded", "linked"
    )
    silver = build_linked_silver(
        bronze, translations, select_silver_members(bronze, companies)
    )
    return Layers(bronze, silver, excluded_ids, shortlist)


def pending_tags(positions: DataFrame) -> DataFrame:
    """Return the postings that have not been tagged yet."""
    return positions.where("k_words_desc IS NULL")


def tag_keywords(positions: DataFrame, rules: TagRules = TAG_RULES) -> DataFrame:
    """Fill null ``k_words_desc`` values with keyword tags. Existing tags are never recomputed."""
    tags = coalesce("k_words_desc", extract_keyword_tags("description", rules))
    return positions.withColumn("k_words_desc", tags)


def find_outdated_tags(positions: DataFrame, rules: TagRules = TAG_RULES) -> DataFrame:
    """Return tagged postings whose stored tags differ from the recomputed ``new_tags``."""
    tagged = positions.where("k_words_desc IS NOT NULL")
    retagged = tagged.withColumn(
        "new_tags", evaluate_once(extract_keyword_tags("description", rules))
    )
    return retagged.where("k_words_desc <> new_tags")


def normalize_attributes(
    postings: DataFrame,
    translations: DataFrame,
    columns: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Trim the attribute columns, then apply the translation rules."""
    return translate_values(trim_attributes(postings, columns), translations, columns)


def build_silver(
    positions: DataFrame,
    translations: DataFrame,
    order_by: Sequence[str] = ORDER_BY_URL,
) -> DataFrame:
    """Deduplicate bronze across all dates and normalize its attributes.

    By default the posting with the minimum URL is kept, so a current repost can be dropped in
    favour of an old posting. Pass ``dedupe.ORDER_BY_NEWEST`` to avoid that.
    """
    return normalize_attributes(deduplicate_postings(positions, order_by), translations)


def select_silver_members(
    positions: DataFrame, companies: DataFrame, order_by: Sequence[str] = ORDER_BY_URL
) -> DataFrame:
    """Return the id, company name and linked company id of each surviving posting.

    Every employer is represented in the result.
    """
    columns = ["position_id", "company_name", "company_id"]
    return link_companies(
        select_survivors(positions, columns, order_by), companies
    ).select(*columns)


def build_linked_silver(
    positions: DataFrame, translations: DataFrame, members: DataFrame
) -> DataFrame:
    """Build silver with company ids from the output of ``select_silver_members``.

    One join both deduplicates and sets the company id, so the text columns are shuffled only once.
    """
    company_ids = members.select("position_id", "company_id")
    linked = (
        positions.drop("company_id")
        .join(company_ids, "position_id")
        .select(*positions.columns)
    )
    return normalize_attributes(linked, translations)


def apply_filter_rules(
    postings: DataFrame, translations: DataFrame, filters: DataFrame
) -> DataFrame:
    """Add ``excluded`` to pre-silver rows, normalizing ``experience`` before applying the rules."""
    return flag_excluded(
        normalize_attributes(postings, translations, ["experience"]), filters
    )


def latest_date(postings: DataFrame) -> Column:
    """Return the maximum ``date_registered`` across all boards as a scalar subquery."""
    return postings.agg(F.max("date_registered")).scalar()


def filter_latest_date(postings: DataFrame) -> DataFrame:
    """Return the postings registered on the latest date."""
    return postings.where(col("date_registered") == latest_date(postings))


def flag_current(postings: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for postings registered on the latest date."""
    is_current = coalesce(col("date_registered") == latest_date(postings), lit(False))
    return postings.withColumn("is_current", is_current)


def find_excluded_ids(silver: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the ids of current postings that match a filter rule, one row per posting."""
    return (
        flag_excluded(filter_latest_date(silver), filters)
        .where("excluded")
        .select("position_id")
    )


def drop_excluded(postings: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop the postings whose id is in ``excluded_ids``."""
    return postings.join(excluded_ids, "position_id", "left_anti")


def gold(silver: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Build the gold shortlist of current postings that are not excluded.

    The latest date is computed before exclusions, so the result never falls back to an older date.
    """
    return drop_excluded(filter_latest_date(silver), excluded_ids)


def with_outcome(silver: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Add ``outcome``: 'stale', 'excluded' or 'gold'."""
    exclusion_flags = excluded_ids.withColumn("listed", lit(True))
    outcome = "CASE WHEN NOT is_current THEN 'stale' WHEN listed THEN 'excluded' ELSE 'gold' END"
    joined = flag_current(silver).join(exclusion_flags, "position_id", "left")
    return joined.selectExpr(*silver.columns, f"{outcome} AS outcome")
