"""Refresh silver and gold, and maintain bronze's tags and the company table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobsieve.operators import companies, layers
from jobsieve.operators.dedupe import ORDER_BY_URL, select_survivors
from jobsieve.schemas import (
    COMPANIES,
    EXCLUDED,
    FILTER_RULES,
    POSITIONS,
    SILVER,
    TRANSLATION_RULES,
)
from jobsieve.session import run_concurrently
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)


def refresh(store: Store, prefer: Sequence[str] = ORDER_BY_URL) -> None:
    """Tag bronze, rebuild silver with its company links and rebuild the excluded ids.

    The three tables are published in one commit. If a posting matches two companies,
    ``AmbiguousCompanyError`` is raised before any write. ``prefer`` decides which duplicate to keep.
    """
    with store.transaction() as transaction:
        silver_df = compute_linked_silver(transaction, prefer)

        def rebuild_layers() -> None:
            transaction.replace(SILVER, layers.tag_keywords(silver_df))
            rebuild_excluded(transaction)

        run_concurrently(
            store.spark, rebuild_layers, lambda: tag_untagged_postings(transaction)
        )


def try_refresh(store: Store, prefer: Sequence[str] = ORDER_BY_URL) -> bool:
    """Refresh the layers. On an ambiguous company, log it, leave them unchanged and return False."""
    try:
        refresh(store, prefer)
    except companies.AmbiguousCompanyError as exc:
        log.error("The refresh is refused: %s", exc)
        return False
    return True


def compute_linked_silver(
    snapshot: Snapshot, prefer: Sequence[str] = ORDER_BY_URL
) -> DataFrame:
    """Compute silver from stored bronze, raising ``AmbiguousCompanyError`` on an ambiguous link.

    Deduplication and the ambiguity check share one column-pruned scan of bronze. The surviving
    postings are fetched afterwards, which avoids shuffling their text to join on id.
    """
    bronze_df = snapshot.read(POSITIONS)
    companies_df = snapshot.read(COMPANIES)
    deduped_df = materialize(
        select_survivors(bronze_df, ["position_id", "company_name"], prefer).drop(
            "copies"
        )
    )

    def build_silver() -> DataFrame:
        postings_df = snapshot.fetch(
            POSITIONS, lambda df: df.join(deduped_df, "position_id", "semi")
        )
        linked_df = companies.link_companies(postings_df, companies_df).drop("linked")
        return layers.normalize_attributes(linked_df, snapshot.read(TRANSLATION_RULES))

    _, silver_df = run_concurrently(
        snapshot.spark,
        lambda: companies.require_unambiguous_companies(deduped_df, companies_df),
        build_silver,
    )
    return silver_df


def read_published_gold(snapshot: Snapshot) -> DataFrame:
    """Return the shortlist from the stored layers, reading only the latest month of silver."""
    return layers.gold(snapshot.read(SILVER, latest=True), snapshot.read(EXCLUDED))


def tag_untagged_postings(transaction: Transaction) -> None:
    """Add keyword tags to untagged bronze rows.

    If most rows are untagged, bronze is rewritten in full to avoid merging two copies on read.
    """
    bronze_df = transaction.read(POSITIONS, bookkeeping=True)
    (mostly_untagged,) = bronze_df.selectExpr(
        "2 * count(k_words_desc) < count(*)"
    ).first()
    if mostly_untagged:
        postings_df = transaction.fetch(POSITIONS, bookkeeping=True)
        transaction.replace(POSITIONS, layers.tag_keywords(postings_df))
    else:
        untagged_df = transaction.fetch(
            POSITIONS, layers.pending_tags, bookkeeping=True
        )
        transaction.upsert(POSITIONS, layers.tag_keywords(untagged_df))


def rebuild_excluded(transaction: Transaction) -> None:
    """Rebuild the excluded ids from stored silver using the current filter rules."""
    silver_df = transaction.read(SILVER, latest=True)
    rules_df = transaction.read(FILTER_RULES)
    transaction.replace(EXCLUDED, layers.find_excluded_ids(silver_df, rules_df))


def retag_postings(store: Store) -> DataFrame:
    """Update stored tags to match the current keyword rules and return the changes."""
    with store.transaction() as transaction:
        outdated_df = materialize(
            layers.find_outdated_tags(transaction.read(POSITIONS, bookkeeping=True))
        )
        transaction.upsert(
            POSITIONS, outdated_df.withColumn("k_words_desc", col("new_tags"))
        )
    return outdated_df.selectExpr("position_id", "k_words_desc AS old_tags", "new_tags")


def register_companies(store: Store) -> DataFrame:
    """Append unregistered employers found in postings to the company table and return them."""
    with store.transaction() as transaction:
        companies_df = transaction.read(COMPANIES)
        new_df = companies.find_unregistered_companies(
            transaction.read(POSITIONS), companies_df
        )
        transaction.append(
            COMPANIES,
            companies_df.limit(0).unionByName(new_df, allowMissingColumns=True),
        )
    return new_df
