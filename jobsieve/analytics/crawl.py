"""Crawl health reports: ingestion volume, missing pages and parse failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    size,
    split,
    struct,
    to_date,
    unix_date,
    when,
)

from jobsieve.functions.binding import bind
from jobsieve.functions.json_text import extract_embedded_json
from jobsieve.functions.markup import Selector, has_script
from jobsieve.functions.text import or_blank
from jobsieve.operators import extraction
from jobsieve.operators.boards import ALL_BOARDS, Board, CedarBoard
from jobsieve.operators.ordered import OrderedGroups
from jobsieve.operators.validation import split_invalid
from jobsieve.schemas import OFFER_FIELDS, SIGHTING_KEY

_BASELINE_DAYS = 7


def summarize_captures(pages: DataFrame) -> DataFrame:
    """Summarize delivered rows and distinct captures per board, page kind and day."""
    captures = pages.groupBy("source_name", "kind", "url", "fetched_at").agg(
        count("*").alias("copies"), F.max(length("html")).alias("chars")
    )
    return captures.groupBy(
        "source_name", "kind", to_date("fetched_at").alias("day")
    ).agg(
        F.sum("copies").alias("delivered"),
        count("*").alias("captures"),
        count_distinct("url").alias("urls"),
        expr("count_if(chars IS NULL) AS failed"),
        expr("coalesce(sum(chars), 0) AS html_chars"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def missing_detail_pages(
    pages: DataFrame, boards: Sequence[Board] = ALL_BOARDS
) -> DataFrame:
    """Return URLs linked from listings whose detail page has not been fetched successfully."""
    listed_urls = (
        extraction.listing_cards(pages, boards)
        .where("url IS NOT NULL")
        .groupBy("url")
        .agg(
            count("*").alias("cards"),
            F.min("fetched_at").alias("first_listed_at"),
            F.max("fetched_at").alias("last_listed_at"),
        )
    )
    fetch_counts = (
        pages.where("kind = 'detail'")
        .groupBy("url")
        .agg(
            count_distinct("fetched_at").alias("fetches"), count("html").alias("pages")
        )
    )
    missing = listed_urls.join(fetch_counts, "url", "left").where(
        "coalesce(pages, 0) = 0"
    )
    return missing.selectExpr(
        *listed_urls.columns, "coalesce(fetches, 0) AS failed_fetches"
    )


def find_empty_listings(
    pages: DataFrame, boards: Sequence[Board] = ALL_BOARDS
) -> DataFrame:
    """Return listing captures without cards, with the time of the board's last non-empty one."""
    listings = extraction.parse_listings(pages, boards, links_only=True)
    card_counts = listings.withColumn("cards", size("cards"))
    # Empty listings sort first on timestamp ties, so only strictly earlier non-empty ones count.
    timeline = OrderedGroups.of(
        card_counts, "source_name", ["fetched_at", "cards", "listing_url"]
    )
    with_last_good = timeline.scan(
        before={"last_good_at": expr("if(cards > 0, fetched_at, NULL)")}
    )
    return with_last_good.rows.where("cards = 0").selectExpr(
        "source_name",
        "listing_url",
        "fetched_at",
        "if(has_html, 'no_cards', 'no_html') AS reason",
        "last_good_at",
    )


def embedded_json_status(
    pages: DataFrame, boards: Sequence[Board] = ALL_BOARDS
) -> DataFrame:
    """Report the parse status and any dynamic payload key of each capture expected to embed JSON."""

    def check_embedded_json(board: Board, script: Selector) -> Column:
        def build_status(document: Column) -> Column:
            status = (
                when(isnull("html"), "no_html")
                .when(document.isNotNull(), "ok")
                .when(has_script("html", script), "malformed")
                .otherwise("no_script")
            )
            has_dynamic_key = isinstance(board, CedarBoard)
            key = (
                board.offer_member(document)["key"]
                if has_dynamic_key
                else lit(None).cast("string")
            )
            return struct(status.alias("status"), key.alias("payload_key"))

        return bind(extract_embedded_json("html", script), build_status)

    expects_json, checks = lit(False), []
    for board in boards:
        for kind, script in board.scripts.items():
            condition = (col("source_name") == board.name) & (col("kind") == kind)
            expects_json |= condition
            checks.append(when(condition, check_embedded_json(board, script)))
    capture_cols = ["url", "fetched_at", "source_name", "kind"]
    statuses = pages.where(expects_json).select(
        *capture_cols, coalesce(*checks).alias("finding")
    )
    return statuses.distinct().select(*capture_cols, "finding.*")


def compute_fill_rates(offers: DataFrame) -> DataFrame:
    """Compute each field's fill rate per board and day, with the prior seven days as a baseline."""
    fields = [name for name in OFFER_FIELDS if name != "source_name"]
    sightings = offers.select(
        or_blank("source_name").alias("source_name"),
        *SIGHTING_KEY,
        *(expr(f"{name} <> '' AS {name}") for name in fields),
    ).distinct()
    daily = sightings.groupBy("source_name", to_date("fetched_at").alias("day")).agg(
        count("*").alias("sightings"), *(count_if(name).alias(name) for name in fields)
    )
    baseline_window = (
        Window.partitionBy("source_name", "field")
        .orderBy(unix_date("day"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    per_field = daily.unpivot(
        ["source_name", "day", "sightings"], fields, "field", "filled"
    )
    return per_field.select(
        "source_name",
        "day",
        "field",
        "sightings",
        "filled",
        expr("filled / sightings AS fill_rate"),
        (
            F.sum("filled").over(baseline_window)
            / F.sum("sightings").over(baseline_window)
        ).alias("prior_rate"),
    )


def quarantine_losses(offers: DataFrame, positions: DataFrame) -> DataFrame:
    """Count quarantined sightings and the postings lost as a result, per board and reason.

    A URL counts as lost if it is not in bronze and has no valid offer.
    """
    valid, invalid = split_invalid(offers)
    quarantined = (
        invalid.select(
            or_blank("source_name").alias("source_name"),
            "url",
            "reasons",
            *SIGHTING_KEY,
        )
        .distinct()
        .withColumn("reason", explode(split("reasons", ",")))
        .groupBy("source_name", "reason", "url")
        .count()
    )
    retained_urls = valid.select("url").union(positions.select("url")).distinct()
    return (
        quarantined.join(retained_urls.withColumn("saved", lit(True)), "url", "left")
        .groupBy("source_name", "reason")
        .agg(
            F.sum("count").alias("sightings"),
            count("url").alias("urls"),
            expr("count(url) - count(saved) AS lost_urls"),
        )
    )
