"""Invoice lines: current state, history and point-in-time account attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import RunCalendar, with_effective_run
from tallyhouse.operators.change_feed import apply_change_feed
from tallyhouse.operators.history import history_from_changes
from tallyhouse.operators.increments import plan_daily_loads
from tallyhouse.operators.merge import MergeSpec
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.accounts import deliveries
from tallyhouse.staging.billing import LINE_KEY, live_lines

DAILY_MERGE = MergeSpec(
    LINE_KEY,
    skip_unchanged=True,
    run_column="received_on",
    delete_column="is_deleted",
    updated_column="updated_on",
)


def billing_merge_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge the change feed into the line fact table by arrival date. `updated_on` is when a line last changed."""
    fact_table = Dataset(spark, warehouse).table(
        "invoice_lines", Layout.by_week("booked_on"), full_refresh
    )
    feed = read_input(spark, data_dir, "billing_changes").withColumn(
        "received_on", F.to_date("received_at")
    )
    columns = [
        *LINE_KEY,
        "account_id",
        "status",
        "amount_cents",
        "booked_on",
        "change_id",
        "is_deleted",
        "received_on",
    ]
    for increment in plan_daily_loads(fact_table, feed, "received_at"):
        apply_change_feed(
            fact_table, increment.rows.select(*columns), DAILY_MERGE, "change_id"
        )
        fact_table.set_marks(increment.marks)
    return fact_table.read()


def history_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full history of each line's status and amount from the change feed in a single batch."""
    tracked_cols = ["status", "amount_cents"]
    feed = read_input(spark, data_dir, "billing_changes")
    changes = feed.select(
        *LINE_KEY, "change_id", *tracked_cols, "changed_at", "is_deleted"
    )
    history = history_from_changes(
        changes, LINE_KEY, "change_id", "changed_at", tracked_cols, F.col("is_deleted")
    )
    return history.drop("changed_at", "is_deleted")


def billing_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each active line to its account's segment as of the line's last change."""
    extracts = read_input(spark, data_dir, "crm_accounts")
    lines = live_lines(
        read_input(spark, data_dir, "billing_changes"),
        "account_id",
        "amount_cents",
        "changed_at",
    )
    lines_with_run = checkpoint_to_disk(
        with_effective_run(
            lines, "changed_at", RunCalendar.of(extracts, "extracted_at")
        )
    )
    accounts = deliveries(extracts, ["segment"]).withColumn("held", F.lit(True))
    return skew_join(
        lines_with_run, accounts, ["account_id", "extracted_at"], "left"
    ).select(
        *LINE_KEY,
        "account_id",
        "amount_cents",
        F.isnotnull("held").alias("found"),
        F.col("segment").alias("segment_then"),
    )
