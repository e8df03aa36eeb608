"""Shared logic for incrementally loading the nightly extracts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.increments import (
    Increment,
    append_missing,
    plan_daily_loads,
    get_unread_increment,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.table import Table


def load_new_extracts(
    table: Table, extracts: DataFrame, key: str, load_fn: Callable[[Increment], object]
) -> DataFrame:
    """Call `load_fn` on each increment the table has not processed, and return the table's contents.

    Rows with a null key are deduplicated and written to the `<name>_quarantine` table.
    """
    quarantine = table.companion("quarantine")

    def load_new_rows() -> None:
        for increment in plan_daily_loads(table, extracts, "extracted_at"):
            load_fn(increment)
            table.set_marks(increment.marks)

    def quarantine_null_key_rows() -> None:
        increment = get_unread_increment(quarantine, extracts, "extracted_at")
        append_missing(
            quarantine,
            increment.rows.where(F.isnull(key)).dropDuplicates(["row_id"]),
            ["row_id"],
        )
        quarantine.set_marks(increment.marks)

    run_concurrently(table.spark, load_new_rows, quarantine_null_key_rows)
    return table.read()
