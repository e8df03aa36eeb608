"""A daily fact table that reprocesses a lookback window, and reports for sizing that window."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build.model import Model, materialize
from tallyhouse.build.strategies import LookbackRefresh
from tallyhouse.functions.measures import safe_divide, total
from tallyhouse.operators.changes import DELETE, INSERT, UPDATE, compute_change_set
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.billing import (
    LINE_KEY,
    get_changes_for_bookings_since,
    aggregate_line_totals,
    filter_received_before,
    filter_received_since,
)

FACT_KEY = ("booked_on", "account_id")
LAST_BUILT_ON = date(2025, 3, 27)
LOOKBACK_DAYS = 7


def fact_self_repair(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    last_built_on: date = LAST_BUILT_ON,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Recompute the daily fact table from `lookback_days` before its last build and correct any differences.

    Earlier dates are not reprocessed, so their errors remain until a `full_refresh`. A new table is first built
    as of `last_built_on`; after that, the last build date is the table's high-water mark in the change feed.
    `repaired` flags the rows that this run inserted or corrected.
    """
    changes = read_input(spark, data_dir, "billing_changes")
    dataset = Dataset(spark, warehouse)
    table_name = "daily_billing"
    built_on = date.fromisoformat(
        dataset.table(table_name).marks.get("built_on", str(last_built_on))
    )
    window_start = built_on - timedelta(lookback_days)
    model = Model(
        table_name,
        LookbackRefresh(FACT_KEY, "booked_on", window_start),
        Layout.by_date("booked_on"),
    )
    last_received_on = (
        filter_received_since(changes, built_on)
        .agg(F.max(F.to_date("received_at")))
        .first()[0]
        or built_on
    )

    def build_table(source: DataFrame, as_of: date) -> None:
        materialize(
            dataset,
            model,
            aggregate_line_totals(source, *FACT_KEY),
            full_refresh,
            {"built_on": str(as_of)},
        )

    if full_refresh:
        build_table(changes, last_received_on)
        return dataset.read(table_name).withColumn("repaired", F.lit(False))
    if not dataset.table(table_name).exists:
        build_table(filter_received_before(changes, built_on), built_on)
    in_window = F.col("booked_on") >= window_start
    row_struct = F.struct(*FACT_KEY, "lines", "amount_cents")
    previous_rows = checkpoint_to_disk(
        dataset.read(table_name).where(in_window).select(row_struct.alias("before"))
    )
    build_table(get_changes_for_bookings_since(changes, window_start), last_received_on)
    joined = dataset.read(table_name).join(
        previous_rows, row_struct == F.col("before"), "left"
    )
    return joined.withColumn("repaired", in_window & F.isnull("before")).drop("before")


def fact_drift_report(
    spark: SparkSession,
    data_dir: str,
    last_built_on: date = LAST_BUILT_ON,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compare the daily fact table as of its last build with a full recompute, flagging rows in the lookback window."""
    changes = read_input(spark, data_dir, "billing_changes")
    stored_totals = aggregate_line_totals(
        filter_received_before(changes, last_built_on), *FACT_KEY
    )
    action = F.col("action")
    state = (
        F.when(action == INSERT, "missing")
        .when(action == DELETE, "extra")
        .when(action == UPDATE, "stale")
    )
    return (
        compute_change_set(
            stored_totals, aggregate_line_totals(changes, *FACT_KEY), FACT_KEY
        )
        .select(
            *[F.coalesce(f"new.{key}", f"old.{key}").alias(key) for key in FACT_KEY],
            F.col("old.lines").alias("stored_lines"),
            F.col("old.amount_cents").alias("stored_cents"),
            F.col("new.lines").alias("true_lines"),
            F.col("new.amount_cents").alias("true_cents"),
            state.otherwise("ok").alias("state"),
        )
        .withColumn(
            "in_window", F.col("booked_on") >= last_built_on - timedelta(lookback_days)
        )
    )


def repair_lookback_coverage(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = (0, 1, 3, 7, 14, 28)
) -> DataFrame:
    """Count the changes that arrive too late for each lookback window, and the lines they affect."""
    arrival_lag = F.datediff(F.to_date("received_at"), "booked_on").alias("lag")
    missed_cols = {days: f"missed_{index}" for index, days in enumerate(lookbacks)}
    counts_by_line = (
        read_input(spark, data_dir, "billing_changes")
        .select("change_id", *LINE_KEY, arrival_lag)
        .distinct()
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("changes"),
            *[F.count_if(F.col("lag") > n).alias(missed_cols[n]) for n in missed_cols],
        )
    )
    lookback_metrics = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            total("changes").alias("changes"),
            total(column).alias("missed_changes"),
            F.count_if(F.col(column) > 0).alias("missed_lines"),
        )
        for days, column in missed_cols.items()
    ]
    return (
        counts_by_line.agg(F.array(*lookback_metrics).alias("lookbacks"))
        .select(F.inline("lookbacks"))
        .withColumn("missed_share", safe_divide("missed_changes", "changes"))
    )
