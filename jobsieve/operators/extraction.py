"""Extract offers from captured pages by joining listing cards to their detail pages on URL.

Pages are parsed in the scan stage, so only the extracted fields are shuffled, never the HTML.
All boards share the same two scans and one join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from jobsieve.functions.binding import bind
from jobsieve.operators.boards import Board, Fields
from jobsieve.operators.skew import lookup_join
from jobsieve.schemas import CONTENT_FIELDS

_PAGE_FIELDS = [name for name in CONTENT_FIELDS if name != "source_name"]


def extract_offers(pages: DataFrame, boards: Sequence[Board]) -> DataFrame:
    """Extract one offer per card from each distinct listing capture of the given boards."""
    cards = explode_cards(parse_listings(pages, boards))
    return attach_details(
        cards, get_latest_per_url(parse_details(pages, boards)), boards
    )


def parse_listings(
    pages: DataFrame, boards: Sequence[Board], *, links_only: bool = False
) -> DataFrame:
    """Parse each distinct listing capture into a ``cards`` array, empty if it cannot be parsed."""

    def parse_card(board: Board, card: Column) -> Column:
        fields = [concat(lit(board.base_url), board.link(card)).alias("url")]
        if not links_only:
            fields.append(board.wants_details(card).alias("wants_details"))
            fields.append(
                _as_map(board.card_fields(card, col("url"))).alias("card_fields")
            )
        return struct(*fields)

    def parse_cards(board: Board) -> Column:
        return transform(board.cards(col("html")), lambda card: parse_card(board, card))

    board_names = [board.name for board in boards]
    return (
        pages.where((col("kind") == "listing") & col("source_name").isin(board_names))
        .select(
            "source_name",
            col("url").alias("listing_url"),
            "fetched_at",
            isnotnull("html").alias("has_html"),
            coalesce(by_board(boards, parse_cards), array()).alias("cards"),
        )
        .dropDuplicates(["listing_url", "fetched_at"])
    )


def explode_cards(listings: DataFrame) -> DataFrame:
    """Explode listings into one row per card, with its zero-based position in ``card_pos``."""
    capture_columns = ["source_name", "listing_url", "fetched_at"]
    exploded = listings.select(
        *capture_columns, posexplode("cards").alias("card_pos", "card")
    )
    return exploded.select(*capture_columns, "card_pos", "card.*")


def listing_cards(pages: DataFrame, boards: Sequence[Board]) -> DataFrame:
    """Return the cards of each distinct listing capture, extracting only their URLs."""
    return explode_cards(parse_listings(pages, boards, links_only=True))


def filter_fetched_details(pages: DataFrame) -> DataFrame:
    """Return the detail captures with non-null HTML."""
    return pages.where("kind = 'detail' AND html IS NOT NULL")


def parse_details(pages: DataFrame, boards: Sequence[Board]) -> DataFrame:
    """Parse each detail capture into a map from board name to the fields that board extracts.

    The linking card determines which board's fields are used, regardless of the capture's own
    ``source_name``.
    """

    def extract_fields(board: Board, payload: Column) -> Column:
        return _as_map(board.detail_fields(payload))

    url, html = col("url"), col("html")
    fields_by_board = {
        board.name: when(
            board.may_read(url, html),
            bind(board.payload(html), partial(extract_fields, board)),
        )
        for board in boards
    }
    matches_base_url = lit(False)
    for board in boards:
        matches_base_url |= url.startswith(board.base_url)
    return (
        filter_fetched_details(pages)
        .where(matches_base_url)
        .select(
            "url",
            col("fetched_at").alias("captured_at"),
            _as_map(fields_by_board).alias("by_board"),
        )
    )


def get_latest_per_url(captures: DataFrame) -> DataFrame:
    """Return the latest row for each ``url``, by ``captured_at``."""
    value_columns = [name for name in captures.columns if name != "url"]
    latest = max_by(struct(*value_columns), "captured_at").alias("latest")
    return captures.groupBy("url").agg(latest).select("url", "latest.*")


def attach_details(
    cards: DataFrame, details: DataFrame, boards: Sequence[Board]
) -> DataFrame:
    """Join cards to their details to build offers. Unmatched cards keep their own fields."""
    offers = (
        lookup_join(cards, details, "url")
        .withColumn(
            "detail_fields", expr("if(wants_details, by_board[source_name], NULL)")
        )
        .selectExpr(
            "*",
            *(
                f"coalesce(card_fields.{f}, detail_fields.{f}) AS {f}"
                for f in _PAGE_FIELDS
            ),
        )
    )
    for board in boards:
        for name, value in board.derived_fields().items():
            matches_board = col("source_name") == board.name
            offers = offers.withColumn(
                name, when(matches_board, value).otherwise(col(name))
            )
    return conform_offers(offers)


def conform_offers(offers: DataFrame, default: str | None = "") -> DataFrame:
    """Conform rows to the offer schema, filling missing or null fields with ``default``.

    A null ``url`` is not filled, so that validation catches it.
    """
    missing_fields = set(CONTENT_FIELDS) - set(offers.columns)
    field_exprs = [
        f"CAST(NULL AS string) AS {f}" if f in missing_fields else f
        for f in CONTENT_FIELDS
    ]
    conformed = offers.selectExpr(
        "listing_url", "fetched_at", "card_pos", "url", *field_exprs
    )
    return conformed if default is None else conformed.fillna(default, CONTENT_FIELDS)


def union_sources(*offers: DataFrame) -> DataFrame:
    """Conform each DataFrame to the offer schema and union the results."""
    return reduce(DataFrame.union, map(conform_offers, offers))


def by_board(boards: Sequence[Board], build_expr: Callable[[Board], Column]) -> Column:
    """Select ``build_expr(board)`` by the row's ``source_name``, or null if no board matches."""
    source = col("source_name")
    return coalesce(
        *(when(source == board.name, build_expr(board)) for board in boards)
    )


def _as_map(fields: Fields) -> Column:
    if not fields:
        return create_map().cast("map<string,string>")
    return create_map(*(part for name in fields for part in (lit(name), fields[name])))
