"""Staging transformations for invoice lines from the billing change feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import totals
from tallyhouse.operators.latest import get_latest_records

LINE_KEY = ("invoice_id", "line_no")
STATUSES = ("open", "paid", "refunded", "void")


def filter_received_before(changes: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the changes received before `cutoff_date`."""
    return changes.where(
        F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    )


def filter_received_since(changes: DataFrame, start_date: date) -> DataFrame:
    """Return the changes received on or after `start_date`."""
    return changes.where(
        F.col("received_at") >= F.lit(start_date).cast("timestamp_ntz")
    )


def get_changes_for_bookings_since(
    changes: DataFrame, booked_since: date | None
) -> DataFrame:
    """Return the changes needed to identify lines booked on or after `booked_since`, or no rows if it is None.

    A change can only be superseded by one with a higher ID, so IDs below the minimum in that date range can be
    filtered out. This lets the scan skip the feed's older files.
    """
    min_change_id = (
        changes.where(F.col("booked_on") >= booked_since)
        .agg(F.min("change_id"))
        .first()[0]
    )
    return changes.where(F.col("change_id") >= min_change_id)


def live_lines(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each invoice line, excluding lines whose latest change is a delete."""
    latest_df = get_latest_records(
        changes.select(*LINE_KEY, "change_id", "is_deleted", *columns),
        LINE_KEY,
        ["change_id"],
    )
    return latest_df.where(~F.col("is_deleted")).select(*LINE_KEY, *columns)


def aggregate_line_totals(changes: DataFrame, *group_columns: str) -> DataFrame:
    """Return the active line count (`lines`) and total `amount_cents` per group."""
    lines = live_lines(
        changes,
        "amount_cents",
        *[name for name in group_columns if name not in LINE_KEY]
    )
    return lines.groupBy(*group_columns).agg(
        F.count("*").alias("lines"), *totals("amount_cents")
    )
