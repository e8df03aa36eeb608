"""Reusable model post-hooks."""

from pyspark.sql import functions as F

from tallyhouse.build.model import Model
from tallyhouse.build.run import BuildRun
from tallyhouse.operators.increments import append_missing


def audit_row_count(run: BuildRun, model: Model) -> None:
    """Record the model's row count in `<model>_audit`, once per table version."""
    table = run.dataset.table(model.name)
    audit_df = table.read().agg(
        F.lit(table.version).alias("table_version"), F.count("*").alias("row_count")
    )
    append_missing(
        run.dataset.table(f"{model.name}_audit"), audit_df, ["table_version"]
    )
