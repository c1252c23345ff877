"""Queries on captured pages: per-board offer extraction and crawl monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsieve.analytics import crawl, pay
from jobsieve.operators import boards, extraction
from jobsieve.operators.skew import ensure_min_parallelism
from jobsieve.plans.ingest import extract_offers_with_warnings
from jobsieve.plans.landing import route_landed_lines
from jobsieve.schemas import BOARD_PAGES, OFFERS
from jobsieve.sources.landing import read_lines, write_lines
from jobsieve.sources.scratch import new_scratch_path
from jobsieve.sources.store import Store, read_tables


def extract_alder_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from Alder, which has HTML cards and JSON detail pages."""
    return extract_offers_with_warnings(_read_pages(spark, data_dir), [boards.ALDER])


def extract_birch_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from Birch's HTML, using detail pages only for work-from-home cards."""
    return extract_offers_with_warnings(_read_pages(spark, data_dir), [boards.BIRCH])


def extract_cedar_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from Cedar, which stores them in JSON under dynamic keys."""
    return extract_offers_with_warnings(_read_pages(spark, data_dir), [boards.CEDAR])


def extract_dogwood_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from Dogwood's JSON listings."""
    return extract_offers_with_warnings(_read_pages(spark, data_dir), [boards.DOGWOOD])


def extract_elm_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from Elm's plain HTML and infer their seniority."""
    return extract_offers_with_warnings(_read_pages(spark, data_dir), [boards.ELM])


def read_page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a landing directory as JSON Lines, read them back and summarize them."""
    landing_dir = new_scratch_path(spark, "landing")
    write_lines(_read_pages(spark, data_dir), landing_dir)
    with Store.scratch(spark).transaction() as transaction:
        captures = route_landed_lines(
            transaction, read_lines(spark, landing_dir, BOARD_PAGES)
        )
    return crawl.summarize_captures(captures.drop("file"))


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's link from the listing pages of all boards."""
    return extraction.listing_cards(
        ensure_min_parallelism(_read_pages(spark, data_dir)), boards.ALL_BOARDS
    )


def missing_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked postings whose detail page has not been fetched yet."""
    return crawl.missing_detail_pages(
        ensure_min_parallelism(_read_pages(spark, data_dir))
    )


def empty_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing pages with no cards, which indicate that a board changed its layout."""
    return crawl.find_empty_listings(
        ensure_min_parallelism(_read_pages(spark, data_dir))
    )


def embedded_json_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the JSON embedded in each captured page can be parsed."""
    return crawl.embedded_json_status(
        ensure_min_parallelism(_read_pages(spark, data_dir))
    )


def contract_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric salary ranges per contract type; the stored salary string concatenates them."""
    return pay.contract_salaries(ensure_min_parallelism(_read_pages(spark, data_dir)))


def extraction_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate per board and day, compared with the previous week."""
    return crawl.compute_fill_rates(*read_tables(spark, data_dir, OFFERS))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tables(spark, data_dir, BOARD_PAGES)[0]
