"""Billing tables with configurable materialization strategies."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build.model import Model, materialize
from tallyhouse.build.strategies import Incremental, Rebuild, ReplacePartitions, View
from tallyhouse.operators.merge import MergeSpec
from tallyhouse.session import run_concurrently, union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.scratch import checkpoint_with_metrics
from tallyhouse.staging.billing import (
    LINE_KEY,
    get_changes_for_bookings_since,
    aggregate_line_totals,
    live_lines,
    filter_received_before,
    filter_received_since,
)

INVOICE_STRATEGIES = {
    "table": Rebuild(),
    "view": View(),
    "incremental": Incremental(MergeSpec(["invoice_id"])),
    "full_refresh": Incremental(MergeSpec(["invoice_id"])),
}


def replace_partitions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_from: date = date(2025, 3, 30),
) -> DataFrame:
    """Overwrite only the booking-date partitions affected by changes received since `batch_from`.

    A change affects its own partition and the one currently holding its line, so a moved line is not duplicated.
    A new table is first built from the changes before the batch. `replaced` flags lines in affected partitions.
    """
    changes = read_input(spark, data_dir, "billing_changes")
    dataset = Dataset(spark, warehouse)
    table_name = "lines_by_day"

    def build_table(
        source: DataFrame, partitions: DataFrame | None, batch_date: date | None
    ) -> None:
        lines = live_lines(source, "booked_on", "account_id", "amount_cents")
        model = Model(
            table_name, ReplacePartitions(partitions), Layout.by_date("booked_on")
        )
        materialize(
            dataset,
            model,
            lines.withColumn("batch_from", F.lit(batch_date).cast("date")),
        )

    if not dataset.table(table_name).exists:
        build_table(filter_received_before(changes, batch_from), None, None)
    batch = filter_received_since(changes, batch_from)
    existing_lines = dataset.read(table_name).join(
        batch.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_semi"
    )
    affected_dates = (
        batch.select("booked_on").union(existing_lines.select("booked_on")).distinct()
    )
    affected_dates, metrics = checkpoint_with_metrics(
        affected_dates, earliest=F.min("booked_on")
    )
    build_table(
        get_changes_for_bookings_since(changes, metrics["earliest"]),
        affected_dates,
        batch_from,
    )
    return (
        dataset.read(table_name)
        .withColumn("replaced", F.col("batch_from").eqNullSafe(batch_from))
        .drop("batch_from")
    )


def materialize_strategies(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_built_on: date = date(2025, 3, 27),
) -> DataFrame:
    """Compare strategies by building invoice totals with each, first as of `first_built_on` and then from all changes.

    Only the incremental merge gives a different result: it retains invoices whose lines have all been deleted.
    """
    changes = read_input(spark, data_dir, "billing_changes")
    dataset = Dataset(spark, warehouse)
    initial_totals = aggregate_line_totals(
        filter_received_before(changes, first_built_on), "invoice_id"
    )
    current_totals = aggregate_line_totals(changes, "invoice_id")

    def build_twice(strategy: str) -> DataFrame:
        model = Model(f"invoices_{strategy}", INVOICE_STRATEGIES[strategy])
        materialize(dataset, model, initial_totals)
        materialize(
            dataset, model, current_totals, full_refresh=strategy == "full_refresh"
        )
        return dataset.read(model.name).select(F.lit(strategy).alias("strategy"), "*")

    return union_all(
        run_concurrently(
            spark, *[partial(build_twice, strategy) for strategy in INVOICE_STRATEGIES]
        )
    )
