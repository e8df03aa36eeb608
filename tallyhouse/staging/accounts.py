"""Staging transformations for accounts from the nightly full CRM extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.increments import Increment
from tallyhouse.operators.latest import get_latest_records
from tallyhouse.operators.skew import KeySet

# Account attributes. `last_seen_at` is excluded because it changes even when the account does not.
ATTRIBUTES = ("account_name", "email", "city", "segment", "score", "tags")
SEGMENTS = ("Enterprise", "Midmarket", "Small Business", "Startup", "Public")


def deliveries(
    extracts: DataFrame, columns: Sequence[str] = ATTRIBUTES, key: str = "account_id"
) -> DataFrame:
    """Drop null keys and deduplicate by key and `extracted_at`, keeping the last row read."""
    valid_df = extracts.where(F.isnotnull(key)).select(
        key, "extracted_at", "row_id", *columns
    )
    return get_latest_records(valid_df, [key, "extracted_at"], ["row_id"]).drop(
        "row_id"
    )


def get_latest_accounts(
    extracts: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the latest record for each account across all extracts, including its `extracted_at`."""
    valid_df = extracts.where(F.isnotnull("account_id")).select(
        "account_id", "extracted_at", "row_id", *columns
    )
    return get_latest_records(
        valid_df, ["account_id"], ["extracted_at", "row_id"]
    ).drop("row_id")


def get_latest_accounts_in_increment(
    increment: Increment, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the latest record for each account in the increment. Late rows never override a newer extract."""
    extracts = increment.rows
    if increment.is_late:
        extracts = KeySet.of(extracts, ["account_id"]).select(increment.onward)
    return get_latest_accounts(extracts, columns)
