"""Ingestion: extract offers from pages, quarantine invalid ones and upsert the rest into bronze."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from jobsieve.operators import extraction
from jobsieve.operators.boards import ACTIVE_BOARDS, Board
from jobsieve.operators.skew import ensure_min_parallelism, lookup_join, rows_for
from jobsieve.operators.upsert import compute_posting_changes, summarize_sightings
from jobsieve.operators.validation import split_invalid
from jobsieve.plans.landing import route_landed_lines
from jobsieve.schemas import BOARD_PAGES, POSITIONS, QUARANTINE, SIGHTING_KEY
from jobsieve.session import run_concurrently
from jobsieve.sources.dump import read_dump
from jobsieve.sources.landing import read_lines
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import Store, Transaction

log = logging.getLogger(__name__)


def ingest_pages(
    store: Store, pages: DataFrame, boards: Sequence[Board] = ACTIVE_BOARDS
) -> None:
    """Extract the boards' offers from captured pages and load them."""
    load_offers(store, materialize(extract_offers_with_warnings(pages, boards)))


def ingest_landing(
    store: Store, folder: str, boards: Sequence[Board] = ACTIVE_BOARDS
) -> None:
    """Ingest captured pages from a landing folder. Unparseable lines go to ``refused_lines``."""
    with store.transaction() as transaction:
        pages_df = route_landed_lines(
            transaction, read_lines(store.spark, folder, BOARD_PAGES)
        )
        merge_offers(
            transaction, materialize(extract_offers_with_warnings(pages_df, boards))
        )


def import_dump(store: Store, path: str) -> None:
    """Atomically replace the tables contained in a database dump, preserving all ids."""
    with store.transaction() as transaction:
        tables = read_dump(store.spark, path)
        if not tables:
            raise ValueError(f"{path} holds none of the known tables.")
        run_concurrently(
            store.spark,
            *(partial(transaction.replace, *item) for item in tables.items()),
        )


def extract_offers_with_warnings(
    pages: DataFrame, boards: Sequence[Board]
) -> DataFrame:
    """Extract offers, logging a warning for listings that have no cards."""
    pages = ensure_min_parallelism(pages)
    details_df = extraction.get_latest_per_url(extraction.parse_details(pages, boards))
    return extraction.attach_details(
        extract_cards_with_warnings(pages, boards), details_df, boards
    )


def extract_cards_with_warnings(pages: DataFrame, boards: Sequence[Board]) -> DataFrame:
    """Extract the boards' cards and log empty listings, which suggest a page layout change."""
    listings_df = materialize(extraction.parse_listings(pages, boards))
    empty_by_board = listings_df.where("size(cards) = 0").groupBy("source_name")
    for board, count, example_url in empty_by_board.agg(
        F.count("*"), F.min("listing_url")
    ).collect():
        log.warning(
            "%s: %d listings have no cards, for example %s", board, count, example_url
        )
    return extraction.explode_cards(listings_df)


def load_offers(store: Store, offers: DataFrame) -> None:
    """Upsert offers into bronze by URL. The load is idempotent."""
    with store.transaction() as transaction:
        merge_offers(transaction, offers)


def merge_offers(
    transaction: Transaction, offers: DataFrame, *, revise: bool = False
) -> DataFrame:
    """Write quarantine and bronze within a transaction, and return the inserted and updated rows.

    Only those rows are written. See ``compute_posting_changes`` for ``revise``.
    """
    valid_df, invalid_df = split_invalid(offers)

    def upsert_bronze() -> DataFrame:
        sightings_df, highest_id = run_concurrently(
            offers.sparkSession,
            lambda: materialize(summarize_sightings(valid_df)),
            lambda: transaction.highest_id(POSITIONS),
        )

        def fetch_postings(ids: DataFrame) -> DataFrame:
            filter_by_ids = partial(rows_for, ids, key="position_id")
            return transaction.fetch(
                POSITIONS, filter_by_ids, bookkeeping=True, near=sightings_df
            )

        bronze_df = transaction.read(POSITIONS, bookkeeping=True, near=sightings_df)
        changes_df = compute_posting_changes(
            bronze_df, sightings_df, highest_id, revise=revise, fetch=fetch_postings
        )
        return transaction.upsert(POSITIONS, changes_df)

    return run_concurrently(
        offers.sparkSession, upsert_bronze, lambda: quarantine(transaction, invalid_df)
    )[0]


def quarantine(transaction: Transaction, invalid_offers: DataFrame) -> None:
    """Append invalid offers, partitioned by board, skipping sightings already in quarantine."""
    if transaction.holds(QUARANTINE):
        existing_df = transaction.read(
            QUARANTINE, bookkeeping=True, near=invalid_offers
        )
        invalid_offers = lookup_join(
            invalid_offers,
            existing_df.select(*SIGHTING_KEY).distinct(),
            SIGHTING_KEY,
            "left_anti",
        )
    transaction.append(QUARANTINE, invalid_offers, board=_board_folder_name())


def update_quarantine(transaction: Transaction, offers: DataFrame) -> None:
    """Revalidate distinct sightings: upsert invalid ones into quarantine and release valid ones."""
    valid_df, invalid_df = split_invalid(offers)
    existing_df = rows_for(
        offers, transaction.read(QUARANTINE, near=offers), "fetched_at"
    )
    changed_df = invalid_df.select(*existing_df.columns).subtract(existing_df)
    released_df = valid_df.select("source_name", *SIGHTING_KEY).join(
        existing_df, list(SIGHTING_KEY), "left_semi"
    )
    updates_df = changed_df.unionByName(released_df, allowMissingColumns=True)
    transaction.upsert(QUARANTINE, updates_df, board=_board_folder_name())


def _board_folder_name() -> Column:
    # The board name may itself be the oversized field, or otherwise unsafe to use in a path.
    return expr(r"if(source_name RLIKE '\\A[\\w.-]{1,64}\\z', source_name, 'unknown')")
