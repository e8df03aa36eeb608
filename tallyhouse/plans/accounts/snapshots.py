"""Account history (SCD Type 2) and point-in-time snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators.calendar import RunCalendar
from tallyhouse.operators.history import as_of, history_from_extracts, update_snapshot
from tallyhouse.operators.increments import Increment
from tallyhouse.plans.accounts.loading import load_new_extracts
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.staging.accounts import ATTRIBUTES, deliveries

REPORTING_TIMESTAMPS = (
    datetime(2025, 3, 10),
    datetime(2025, 3, 20, 12),
    datetime(2025, 3, 30, 2),
)


def account_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Maintain SCD Type 2 account history. A version closes when a value changes or an extract omits the account."""
    table = Dataset(spark, warehouse).table(
        "account_history", full_refresh=full_refresh
    )

    def apply_extracts(increment: Increment) -> None:
        update_snapshot(
            table,
            deliveries(increment.onward),
            ["account_id"],
            "extracted_at",
            runs=increment.onward,
        )

    history = load_new_extracts(
        table, read_input(spark, data_dir, "crm_accounts"), "account_id", apply_extracts
    )
    return history.select(
        "account_id", "valid_from", "valid_to", "is_current", *ATTRIBUTES
    )


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = REPORTING_TIMESTAMPS,
) -> DataFrame:
    """Return each account's city and segment as of the given timestamps, and when those values took effect."""
    extracts = read_input(spark, data_dir, "crm_accounts").where(
        F.col("extracted_at") <= timestamp_ntz_literal(max(timestamps))
    )
    history = history_from_extracts(
        deliveries(extracts, ["city", "segment"]),
        ["account_id"],
        RunCalendar.of(extracts, "extracted_at"),
    )
    return as_of(history, timestamps).select(
        "as_of", "account_id", "city", "segment", "valid_from"
    )
