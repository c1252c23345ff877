"""Upsert offers into bronze: one row per URL, with its first-seen content and last-seen date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct

from jobsieve.operators.ids import assign_ids
from jobsieve.operators.validation import filter_valid_offers
from jobsieve.schemas import CONTENT_FIELDS, FIRST_POSITION_ID, SIGHTING_KEY
from jobsieve.sources.scratch import materialize


def upsert_positions(
    positions: DataFrame, offers: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Upsert the valid offers and return the full bronze table.

    An offer's seen date is ``run_date`` if given, and otherwise its fetch date.
    """
    sightings_df = materialize(
        summarize_sightings(filter_valid_offers(offers)).drop("first_sighting")
    )
    if run_date is not None:
        sightings_df = sightings_df.withColumn("date_registered", lit(run_date))
    new_df = assign_position_ids(
        sightings_df.join(positions, "url", "left_anti"), positions
    )
    return update_last_seen_dates(positions, sightings_df).unionByName(
        new_df, allowMissingColumns=True
    )


def summarize_sightings(
    offers: DataFrame, fields: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Return each URL's ``first_sighting``, that offer's fields and the last-seen date.

    Offers are partially aggregated map-side, so a posting that appears on every listing shuffles
    only one row per task.
    """
    first_offer = F.min(struct(struct(*SIGHTING_KEY).alias("first_sighting"), *fields))
    last_seen = F.max("fetched_at").cast("date")
    summary_df = offers.groupBy("url").agg(
        first_offer.alias("first"), last_seen.alias("date_registered")
    )
    return summary_df.select("url", "first.*", "date_registered")


def update_last_seen_dates(positions: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return all stored postings, advancing ``date_registered`` where a later sighting exists."""
    joined_df = positions.join(
        sightings.selectExpr("url", "date_registered AS _seen_on"), "url", "left"
    )
    updated_df = joined_df.withColumn(
        "date_registered", greatest("date_registered", "_seen_on")
    )
    return updated_df.select(*positions.columns)


def assign_position_ids(
    new_postings: DataFrame, existing: DataFrame | int | None
) -> DataFrame:
    """Assign each new URL a ``position_id`` greater than all existing ids."""
    return assign_ids(new_postings, existing, "position_id", ["url"], FIRST_POSITION_ID)


def stored_postings(positions: DataFrame, sightings: DataFrame) -> DataFrame:
    """Materialize the bronze rows for the seen URLs in one scan, so later steps read only those."""
    # Rebalance, since every scan task would otherwise write its own small file.
    return materialize(
        positions.join(sightings, "url", "left_semi").hint("rebalance", "url")
    )


def compute_posting_changes(
    positions: DataFrame,
    sightings: DataFrame,
    highest_id: int | None,
    *,
    revise: bool = False,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return only the bronze rows inserted or updated by the summarized sightings.

    ``positions`` may be any subset of bronze that covers the seen URLs. Changes are detected on a
    few narrow columns, and text is fetched only for changed rows. ``fetch`` takes their
    ``position_id`` values and returns the full rows; without it, all of ``positions`` is joined.

    With ``revise``, rows track their ``first_sighting``. If an earlier offer arrives late, it
    replaces the row's content and clears its tags, which makes the result independent of arrival
    order. Rows with no ``first_sighting`` keep their content.
    """
    narrow_columns = [
        "url",
        "position_id",
        "date_registered",
        *(["first_sighting"] if revise else []),
    ]
    existing_df = stored_postings(positions.select(*narrow_columns), sightings)
    new_df = assign_position_ids(
        sightings.join(existing_df, "url", "left_anti"), highest_id
    )

    revised_columns = ["first_sighting", *CONTENT_FIELDS] if revise else []
    is_earlier = "seen.first_sighting < first_sighting" if revise else "false"
    update_exprs = {
        "date_registered": "greatest(date_registered, seen.date_registered)",
        "k_words_desc": f"if({is_earlier}, NULL, k_words_desc)",
        **{name: f"if({is_earlier}, seen.{name}, {name})" for name in revised_columns},
    }
    is_outdated = expr(
        f"date_registered IS NULL OR date_registered < seen.date_registered OR {is_earlier}"
    )
    update_condition = (col("url") == col("seen.url")) & is_outdated
    source_df = sightings.select(
        struct("url", "date_registered", *revised_columns).alias("seen")
    )
    # Use semi joins: Spark would estimate an inner join's result as larger than bronze and
    # broadcast bronze's text columns.
    changes_df = source_df.join(existing_df, update_condition, "left_semi")
    changed_ids_df = existing_df.join(source_df, update_condition, "left_semi").select(
        "position_id"
    )
    target_df = positions if fetch is None else fetch(changed_ids_df)
    updates_df = target_df.join(changes_df, update_condition).selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in positions.columns)
    )
    inserts_df = new_df if revise else new_df.drop("first_sighting")
    return updates_df.unionByName(inserts_df, allowMissingColumns=True)
