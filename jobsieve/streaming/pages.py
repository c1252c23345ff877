"""Streaming jobs for captured pages. A card and its detail page may arrive in different batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    inline,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from jobsieve.operators import extraction
from jobsieve.operators.boards import ACTIVE_BOARDS, ALL_BOARDS, Board
from jobsieve.operators.ordered import OrderedGroups
from jobsieve.operators.skew import ensure_min_parallelism, lookup_join, rows_for
from jobsieve.operators.upsert import (
    stored_postings,
    summarize_sightings,
    assign_position_ids,
)
from jobsieve.operators.validation import split_invalid
from jobsieve.plans.ingest import extract_cards_with_warnings, update_quarantine
from jobsieve.plans.landing import archive_pages
from jobsieve.schemas import (
    CARD_DETAILS,
    CARD_ENDS,
    CONTENT_FIELDS,
    DETAIL_CAPTURES,
    DETAIL_FIELDS,
    LISTED_CARDS,
    POSITIONS,
    QUARANTINE,
    SIGHTING_KEY,
    Table,
)
from jobsieve.session import run_concurrently
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import Snapshot, Store, Transaction
from jobsieve.streaming import runner

_EPOCH_HOUR_SQL = "(24 * unix_date(date(fetched_at)) + hour(fetched_at))"


def ingest_continuously(
    store: Store,
    pages: DataFrame,
    every: str | None = None,
    boards: Sequence[Board] = ACTIVE_BOARDS,
) -> StreamingQuery:
    """Stream pages into bronze, keeping it equal to a batch load of all pages received so far."""
    return runner.start(
        store, "pages", pages, partial(merge_pages, boards=boards), every
    )


def watch_detail_fetches(
    store: Store,
    pages: DataFrame,
    every: str | None = None,
    boards: Sequence[Board] = ALL_BOARDS,
) -> StreamingQuery:
    """Record each card's detail fetch time in ``card_details`` if it follows within one hour."""
    return runner.start(
        store, "fetches", pages, partial(merge_fetch_times, boards=boards), every
    )


def archive_continuously(
    store: Store, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Route each landed line to ``landed_pages`` or ``refused_lines`` exactly once."""
    return runner.start(store, "archive", lines, archive_pages, every)


def merge_pages(
    transaction: Transaction, pages: DataFrame, boards: Sequence[Board] = ACTIVE_BOARDS
) -> None:
    """Append a batch's parsed cards and details, and rebuild the affected postings.

    Each page is parsed once, and only the URLs in the batch are joined and rewritten. For each
    past batch, ``card_ends`` holds only the first and last card per URL, however often it was
    listed. The full card history is reread only when cards may enter or leave the quarantine.
    """
    spark = pages.sparkSession
    cards, details = run_concurrently(
        spark,
        lambda: _append_new_cards(transaction, pages, boards),
        lambda: _append_new_details(transaction, pages, boards),
    )
    affected_urls = cards.select("url").union(details.select("url"))
    card_ends, all_details = (
        transaction.read(table, near=affected_urls)
        for table in (CARD_ENDS, DETAIL_FIELDS)
    )

    def enrich_cards(selected_cards: DataFrame, urls: DataFrame) -> DataFrame:
        latest_details = extraction.get_latest_per_url(
            rows_for(urls, all_details, "url")
        )
        return extraction.attach_details(selected_cards, latest_details, boards)

    offers = materialize(
        enrich_cards(
            _select_first_and_last_cards(rows_for(affected_urls, card_ends, "url")),
            affected_urls,
        )
    )
    valid, invalid = split_invalid(offers)

    def refresh_quarantine() -> None:
        quarantined = rows_for(
            details,
            transaction.read(QUARANTINE, near=_explode_sighting_days(offers)),
            "url",
        )
        recheck_keys = materialize(
            _explode_sighting_days(invalid.unionByName(quarantined))
        )
        recheck_cards = rows_for(
            recheck_keys, transaction.read(LISTED_CARDS, near=recheck_keys), "url"
        )
        enriched = enrich_cards(
            recheck_cards.unionByName(cards.where("url IS NULL")), recheck_keys
        )
        update_quarantine(transaction, materialize(enriched))

    run_concurrently(
        spark, lambda: _rebuild_postings(transaction, offers, valid), refresh_quarantine
    )


def merge_fetch_times(
    transaction: Transaction, pages: DataFrame, boards: Sequence[Board] = ALL_BOARDS
) -> None:
    """Upsert the next detail fetch time for new cards and stored cards affected by new captures."""
    fetched = extraction.filter_fetched_details(pages).select(*DETAIL_CAPTURES.columns)
    existing = rows_for(
        pages, transaction.read(DETAIL_CAPTURES, near=pages), "fetched_at"
    )
    new_captures = fetched.distinct().join(
        existing, DETAIL_CAPTURES.columns, "left_anti"
    )
    captures = transaction.append(DETAIL_CAPTURES, new_captures)

    affected_cards = _read_adjacent_hours(transaction, CARD_DETAILS, captures, -1)
    batch_cards = extraction.listing_cards(ensure_min_parallelism(pages), boards)
    card_key = ["url", *SIGHTING_KEY]
    cards = materialize(
        batch_cards.where("url IS NOT NULL")
        .select(*card_key)
        .union(affected_cards.select(*card_key))
        .distinct()
    )

    candidate_captures = _read_adjacent_hours(transaction, DETAIL_CAPTURES, cards, +1)
    # On timestamp ties, a card (null `captured_at`) sorts before its matching capture.
    timeline = OrderedGroups.of(
        cards.unionByName(
            candidate_captures.withColumn("captured_at", col("fetched_at")),
            allowMissingColumns=True,
        ),
        "url",
        ["fetched_at", "captured_at", "listing_url", "card_pos"],
    )
    with_next_capture = timeline.scan(after={"next_at": col("captured_at")})
    card_rows = with_next_capture.rows.where("captured_at IS NULL")
    detail_fetched_at = expr(
        "if(next_at <= fetched_at + INTERVAL 1 HOUR, next_at, NULL)"
    )
    transaction.upsert(
        CARD_DETAILS, card_rows.withColumn("detail_fetched_at", detail_fetched_at)
    )


def _read_adjacent_hours(
    snapshot: Snapshot, table: Table, df: DataFrame, offset: int
) -> DataFrame:
    """Read rows matching ``df`` by URL, in the same clock hour or ``offset`` hours from it."""
    times_sql = f"explode(array(fetched_at, timestampadd(HOUR, {offset}, fetched_at))) AS fetched_at"
    url_times = df.selectExpr("url", times_sql)
    stored = snapshot.read(table, near=url_times).withColumn(
        "hour", expr(_EPOCH_HOUR_SQL)
    )
    join_keys = url_times.selectExpr("url", f"{_EPOCH_HOUR_SQL} AS hour").distinct()
    return lookup_join(stored, join_keys, ["url", "hour"], "left_semi").drop("hour")


def _explode_sighting_days(sightings: DataFrame) -> DataFrame:
    """Return one row per ``url`` and day (``fetched_at``) from its first sighting to its last."""
    days = sequence(to_date(F.min("fetched_at")), to_date(F.max("fetched_at")))
    return sightings.groupBy("url").agg(explode(days).alias("fetched_at"))


def _append_new_cards(
    transaction: Transaction, pages: DataFrame, boards: Sequence[Board]
) -> DataFrame:
    cards = extract_cards_with_warnings(ensure_min_parallelism(pages), boards)
    existing = rows_for(pages, transaction.read(LISTED_CARDS, near=pages), "fetched_at")
    new_cards = transaction.append(
        LISTED_CARDS, cards.join(existing, list(SIGHTING_KEY), "left_anti")
    )
    transaction.append(
        CARD_ENDS, _select_first_and_last_cards(new_cards.where("url IS NOT NULL"))
    )
    return new_cards


def _append_new_details(
    transaction: Transaction, pages: DataFrame, boards: Sequence[Board]
) -> DataFrame:
    details = extraction.get_latest_per_url(
        extraction.parse_details(ensure_min_parallelism(pages), boards)
    )
    existing = rows_for(pages, transaction.read(DETAIL_FIELDS, near=pages), "url")
    new_details = details.join(existing, ["url", "captured_at"], "left_anti")
    return transaction.append(DETAIL_FIELDS, new_details)


def _select_first_and_last_cards(cards: DataFrame) -> DataFrame:
    """Keep the first and last sighting of identical cards, as only those can affect bronze."""
    content_columns = [name for name in cards.columns if name not in SIGHTING_KEY]
    sighting = struct(*SIGHTING_KEY)
    first_and_last = array_distinct(array(F.min(sighting), F.max(sighting)))
    return (
        cards.groupBy(*content_columns)
        .agg(first_and_last.alias("ends"))
        .select(*content_columns, inline("ends"))
    )


def _rebuild_postings(
    transaction: Transaction, offers: DataFrame, valid: DataFrame
) -> None:
    """Upsert bronze rows for the URLs in ``offers``, which represents their full sighting history.

    A later detail page changes the offers derived from earlier cards and can even invalidate them.
    Each row is therefore rebuilt from ``before_listing``, which records whether it existed, and
    with which date, before this stream first listed it. A row with no remaining valid source is
    soft-deleted: a null date hides it from readers and preserves its id in case it reappears.
    """
    last_listed = offers.groupBy("url").agg(
        F.max("fetched_at").cast("date").alias("last_listed")
    )
    summary = materialize(last_listed.join(summarize_sightings(valid), "url", "left"))
    bronze = transaction.read(POSITIONS, bookkeeping=True, near=summary)
    existing, highest_id = run_concurrently(
        offers.sparkSession,
        lambda: stored_postings(bronze, summary),
        lambda: transaction.highest_id(POSITIONS),
    )
    loadable = summary.where("date_registered IS NOT NULL").drop(
        "first_sighting", "last_listed"
    )
    inserts = assign_position_ids(
        loadable.join(existing, "url", "left_anti"), highest_id
    )
    inserts = inserts.withColumn(
        "before_listing", expr("struct(false AS stored, date(NULL) AS day)")
    )
    updates = _rebuild_existing_postings(existing, summary)
    transaction.upsert(
        POSITIONS, updates.unionByName(inserts, allowMissingColumns=True)
    )


def _rebuild_existing_postings(bronze: DataFrame, summary: DataFrame) -> DataFrame:
    """Recompute existing bronze rows from their current sighting summary."""
    # A date later than the last listing was set by another job and must be preserved.
    before_listing_sql = """named_struct(
        'stored', coalesce(before_listing.stored, true),
        'day', if(before_listing IS NULL OR date_registered > last_listed,
                  date_registered, before_listing.day))"""
    seen = struct("date_registered", *CONTENT_FIELDS).alias("seen")
    matched = bronze.join(summary.select("url", "last_listed", seen), "url")
    matched = matched.withColumn("before_listing", expr(before_listing_sql))

    new_date_sql = "greatest(before_listing.day, seen.date_registered)"
    keep_content_sql = "before_listing.stored OR seen.date_registered IS NULL"
    keep_tags_sql = f"{keep_content_sql} OR description = seen.description"
    updates = {
        **{
            name: f"if({keep_content_sql}, {name}, seen.{name})"
            for name in CONTENT_FIELDS
        },
        "k_words_desc": f"if({keep_tags_sql}, k_words_desc, NULL)",
        "date_registered": new_date_sql,
    }
    return matched.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in bronze.columns)
    )
