"""Posting lifecycle reports: active periods, content changes and reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    min_by,
    product,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
)

from jobsieve.functions.text import name_key, or_blank, null_if_empty
from jobsieve.operators.graph import connected_components, with_component
from jobsieve.operators.ordered import OrderedGroups
from jobsieve.operators.skew import lookup_join
from jobsieve.operators.validation import filter_valid_offers
from jobsieve.schemas import CONTENT_FIELDS, SIGHTING_KEY
from jobsieve.sources.scratch import materialize

VERSIONED_FIELDS = ("title", "company_name", "salary", "description")


def compute_active_periods(offers: DataFrame) -> DataFrame:
    """Compute the periods of consecutive days on which each URL was seen, and the gaps between them.

    Sightings are deduplicated first, so each window partition has at most one row per day.
    """
    url_days = offers.where("url <> ''").select(
        "url", to_date("fetched_at").alias("day")
    )
    url_window = Window.partitionBy("url").orderBy("day")
    gap_days = datediff("day", lag("day").over(url_window)) - 1
    return (
        url_days.distinct()
        .withColumn("days_away", gap_days)
        .withColumn("spell_no", count_if(expr("NOT days_away <=> 0")).over(url_window))
        .groupBy("url", col("spell_no").cast("int").alias("spell_no"))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            min_by("days_away", "day").alias("days_away"),
        )
        .withColumn("ongoing", col("last_day") == url_days.agg(F.max("day")).scalar())
    )


def compute_survival_curves(offers: DataFrame) -> DataFrame:
    """Estimate each board's survival curve: the share of postings still online after N days.

    Postings seen on their board's last crawl day have not been withdrawn yet and are right-censored
    (Kaplan and Meier, 1958). Window partition sizes are bounded by the date range.
    """
    duration_counts = (
        offers.where("url <> ''")
        .groupBy(or_blank("source_name").alias("source_name"), "url")
        .agg(
            expr("date(min(fetched_at)) AS first_day"),
            expr("date(max(fetched_at)) AS day"),
        )
        .groupBy(
            "source_name", "day", expr("datediff(day, first_day) + 1 AS days_online")
        )
        .count()
    )
    board_window = Window.partitionBy("source_name")
    at_risk = F.sum("ending").over(board_window.orderBy(desc("days_online")))
    survival = product(expr("1 - withdrawn / at_risk")).over(
        board_window.orderBy("days_online")
    )
    return (
        duration_counts.withColumn(
            "is_gone", col("day") < F.max("day").over(board_window)
        )
        .groupBy("source_name", "days_online")
        .agg(
            expr("sum(count) AS ending"),
            expr("sum(if(is_gone, count, 0)) AS withdrawn"),
        )
        .select("source_name", "days_online", at_risk.alias("at_risk"), "withdrawn")
        .withColumn("still_online", survival)
    )


def build_version_history(offers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of same-content sightings of a URL.

    Changes are detected on SHA-256 digests; the text is joined back once, from each version's
    first sighting.
    """
    sightings = offers.where("url <> ''")
    digest = unhex(sha2(to_json(struct(*VERSIONED_FIELDS)), 256)).alias("digest")
    versions = (
        OrderedGroups.of(
            sightings.select("url", *SIGHTING_KEY, digest).distinct(),
            "url",
            SIGHTING_KEY,
        )
        .scan(
            before={"previous": col("digest")},
            place="sighting_no",
            size="all_sightings",
        )
        .where("NOT digest <=> previous")
        .scan(after={"next": struct("fetched_at", "sighting_no")}, place="version_no")
    )
    content = sightings.select(*SIGHTING_KEY, *VERSIONED_FIELDS).distinct()
    return versions.rows.join(content, list(SIGHTING_KEY)).selectExpr(
        "url",
        "int(version_no) AS version_no",
        *VERSIONED_FIELDS,
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        "coalesce(next.sighting_no, all_sightings + 1) - sighting_no AS sightings",
    )


def detect_content_drift(positions: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the stored fields that differ from the posting's latest valid offer."""
    latest_offer = F.max(struct(*SIGHTING_KEY, *CONTENT_FIELDS)).alias("seen")
    stack_args = ", ".join(f"'{name}', {name}, seen.{name}" for name in CONTENT_FIELDS)
    # Force a sort-merge join: descriptions compress well, so Spark underestimates the broadcast size.
    return (
        positions.join(
            filter_valid_offers(offers).groupBy("url").agg(latest_offer).hint("merge"),
            "url",
        )
        .selectExpr(
            "position_id",
            f"stack({len(CONTENT_FIELDS)}, {stack_args}) AS (field, stored_value, seen_value)",
            "seen.fetched_at AS seen_at",
        )
        .where("NOT stored_value <=> seen_value")
    )


def cluster_reposts(positions: DataFrame) -> DataFrame:
    """Cluster postings from the same employer that share a title or a description.

    Each posting is linked only to the smallest id with its title and the smallest id with its
    description, so the edge count stays linear rather than quadratic for heavily reused text.
    """
    employer = null_if_empty(name_key("company_name"))
    match_fields = {
        "title": null_if_empty(name_key("title")),
        "description": null_if_empty("description"),
    }
    digests = [
        unhex(sha2(concat(lit(field), sha2(employer, 256), text), 256))
        for field, text in match_fields.items()
    ]
    match_keys = materialize(
        positions.select(
            col("position_id").alias("a"), explode(array(*digests)).alias("trait")
        ).where("trait IS NOT NULL")
    )
    min_ids = match_keys.groupBy("trait").agg(
        F.min("a").alias("b"), count("*").alias("postings")
    )
    edges = lookup_join(match_keys, min_ids.where("postings > 1"), "trait", "inner")

    labeled = with_component(
        positions.select("position_id"), "position_id", connected_components(edges)
    )
    clusters = labeled.groupBy("component").agg(
        F.min("position_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(labeled, clusters, "component", "inner").drop("component")
