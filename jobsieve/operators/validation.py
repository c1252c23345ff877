"""Validate offers against bronze's constraints and report rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from jobsieve.schemas import MAX_FIELD_LENGTHS

# Check byte length first: it is cheap and avoids counting code points for most values.
_VALIDATION_CHECKS = {
    "url_null": "url IS NULL",
    **{
        f"{field}_too_long": f"(octet_length({field}) > {limit} AND length({field}) > {limit})"
        for field, limit in MAX_FIELD_LENGTHS.items()
    },
}


def is_invalid() -> Column:
    """Return whether an offer has a null URL or a field that exceeds its maximum length."""
    return expr(f"coalesce({' OR '.join(_VALIDATION_CHECKS.values())}, false)")


def filter_valid_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that pass validation, unchanged."""
    return offers.where(~is_invalid())


def split_invalid(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split offers into valid and invalid; invalid rows list their ``reasons`` alphabetically."""
    reasons = ", ".join(
        f"if({_VALIDATION_CHECKS[check]}, '{check}', NULL)"
        for check in sorted(_VALIDATION_CHECKS)
    )
    invalid_df = offers.where(is_invalid()).withColumn(
        "reasons", expr(f"concat_ws(',', {reasons})")
    )
    return filter_valid_offers(offers), invalid_df
