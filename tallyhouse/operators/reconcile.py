"""Reconcile a subset of a table with its expected contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import (
    DELETE,
    UNCHANGED,
    WriteReport,
    apply_changes,
    compute_change_set,
)
from tallyhouse.operators.lookup import read_candidate_rows
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources import scratch
from tallyhouse.sources.layout import collect_partition_names
from tallyhouse.sources.table import Table


def reconcile_table(
    table: Table, recomputed: DataFrame, keys: Sequence[str], scope: Column
) -> WriteReport:
    """Insert missing rows, update stale rows and delete extra rows within `scope`, a predicate on the keys.

    Rows outside the scope are left unchanged.
    """
    expected_df = table.conform(recomputed).where(scope)
    return apply_changes(
        table,
        compute_change_set(_stored(table, expected_df).where(scope), expected_df, keys),
        keys,
    )


def replace_groups(
    table: Table, recomputed: DataFrame, keys: Sequence[str], groups: DataFrame
) -> WriteReport:
    """Replace the rows of the given groups with `recomputed`, writing only the differences."""
    target_df = _stored(table, recomputed)
    if table.exists:
        target_df = skew_join(
            read_candidate_rows(table, groups, groups.columns),
            groups,
            groups.columns,
            "left_semi",
        )
    return apply_changes(table, compute_change_set(target_df, recomputed, keys), keys)


def replace_partitions(
    table: Table, df: DataFrame, touched: DataFrame | None = None
) -> WriteReport:
    """Overwrite the affected partitions with their rows from `df`, without rewriting other partitions.

    The affected partitions are derived from `touched`, which defaults to `df`. Partitions that end up empty
    are dropped. If the table does not exist, it is created from all of `df`.
    """
    if not table.exists:
        count = table.overwrite(df)
        return WriteReport(inserted=count, rows_written=count).logged(table)
    partitions_agg = collect_partition_names(table.layout.partition())
    with scratch.temporary():
        if touched is None:
            df, metrics = scratch.checkpoint_with_metrics(df, partitions=partitions_agg)
            partition_names = sorted(metrics["partitions"])
        else:
            partition_names = sorted(touched.agg(partitions_agg).first()[0])
            df = df.where(table.layout.holds_row(partition_names))
        count = table.replace(df, partition_names)
    return WriteReport(
        inserted=count, rows_written=count, partitions_replaced=tuple(partition_names)
    ).logged(table)


def plan_removal(
    target: DataFrame, expected: DataFrame, keys: Sequence[str], scope: Column
) -> DataFrame:
    """Add an `action` to each target row: keep if its key is expected, else delete if in `scope`, else protected."""
    expected_keys_df = (
        expected.select(*keys).distinct().withColumn("_expected", F.lit(True))
    )
    action = (
        F.when(F.col("_expected"), "keep").when(scope, DELETE).otherwise("protected")
    )
    return target.join(expected_keys_df, list(keys), "left").select(
        *target.columns, action.alias("action")
    )


def delete_unmatched_rows(
    table: Table, expected: DataFrame, keys: Sequence[str], scope: Column
) -> WriteReport:
    """Delete the target rows in `scope` whose key is not in `expected`."""
    should_delete = F.col("action") == DELETE
    row = F.struct(*table.schema.names)
    changes_df = plan_removal(
        table.read(), table.conform(expected), keys, scope
    ).select(
        F.when(should_delete, DELETE).otherwise(UNCHANGED).alias("action"),
        row.alias("old"),
        F.when(~should_delete, row).alias("new"),
    )
    return apply_changes(table, changes_df, keys)


def _stored(table: Table, template: DataFrame) -> DataFrame:
    if not table.exists:
        return template.limit(0)
    table.require_columns(template.schema)
    return table.read()
