"""Streaming jobs that maintain the billing fact table and account history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.change_feed import apply_change_feed
from tallyhouse.operators.history import history_from_changes
from tallyhouse.operators.latest import get_latest_records
from tallyhouse.operators.lookup import read_candidate_rows
from tallyhouse.operators.merge import MergeSpec
from tallyhouse.operators.reconcile import replace_groups
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import stream_input
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.accounts import deliveries
from tallyhouse.staging.billing import LINE_KEY
from tallyhouse.streaming.runner import process_available_batches, insert_new_records

LINE_MERGE = MergeSpec(LINE_KEY, skip_unchanged=True, delete_column="is_deleted")
LINE_COLUMNS = ("account_id", "product", "status", "amount_cents", "booked_on")


def stream_billing_merge(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the billing feed into a table of active lines. Late changes never override newer ones, including deletes."""
    changes = stream_input(spark, data_dir, "billing_changes").select(
        *LINE_KEY, *LINE_COLUMNS, "change_id", "is_deleted"
    )
    return process_available_batches(
        Dataset(spark, warehouse), "live_lines", changes, update_live_lines
    )


def update_live_lines(dataset: Dataset, changes: DataFrame) -> None:
    """Apply a micro-batch of billing changes to `live_lines`."""
    apply_change_feed(
        dataset.table("live_lines", Layout.by_week("booked_on")),
        changes,
        LINE_MERGE,
        "change_id",
    )


def stream_account_snapshot(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 history of each account's segment. Late extract rows correct the adjacent versions."""
    extracts = stream_input(spark, data_dir, "crm_accounts").where(
        F.isnotnull("account_id")
    )
    segments = extracts.select("account_id", "extracted_at", "row_id", "segment")
    return process_available_batches(
        Dataset(spark, warehouse), "segment_history", segments, update_segment_history
    )


def update_segment_history(dataset: Dataset, segments: DataFrame) -> None:
    """Store a micro-batch of extract rows, then rebuild its accounts' history from its earliest extract date onward.

    A late row can split a version at any extract, so all extracts are retained. Extracts dated before the batch
    are not read, because the stored versions already cover that period.
    """
    state_table = dataset.table(
        "segment_deliveries", Layout("night", "to_date(extracted_at)", ["extracted_at"])
    )
    batch_df, affected_dates = insert_new_records(
        state_table,
        get_latest_records(segments, ["account_id", "extracted_at"], ["row_id"]),
        ["row_id"],
    )
    history = dataset.table("segment_history")
    history.layout = history.layout or Layout.by_key(batch_df, ["account_id"])

    start_date = min(affected_dates, default=str(date.max))
    timeline = deliveries(
        state_table.read(
            [
                partition
                for partition in state_table.partitions()
                if partition >= start_date
            ]
        ),
        ["segment"],
    )
    if history.exists:
        prior_versions = read_candidate_rows(history, batch_df, ["account_id"]).where(
            F.col("valid_from") < start_date
        )
        timeline = timeline.union(
            prior_versions.select("account_id", "valid_from", "segment")
        )
    affected_accounts = batch_df.select("account_id").distinct()
    timeline = checkpoint_to_disk(
        timeline.join(affected_accounts, "account_id", "left_semi")
    )
    versions = history_from_changes(
        timeline, ["account_id"], "extracted_at", "extracted_at", ["segment"]
    )
    columns = ["account_id", "valid_from", "valid_to", "is_current", "segment"]
    replace_groups(
        history,
        versions.select(*columns),
        ["account_id", "valid_from"],
        affected_accounts,
    )
