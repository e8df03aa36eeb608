"""Compute change sets and apply them to stored tables with minimal rewriting.

A change set has one row per key: `action`, the before image as the struct `old` (null for an insert) and
the after image as the struct `new` (null for a delete). Merges, snapshots, repairs and deletions all
compute a change set and delegate the write to `apply_changes`.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.compare import to_comparable_struct
from tallyhouse.sources import scratch
from tallyhouse.sources.layout import Layout, collect_partition_names
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class WriteReport:
    """Metrics for a write. `rows_written` includes unchanged rows in rewritten partitions."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    unchanged: int = 0
    rows_written: int = 0
    partitions_replaced: tuple[str, ...] = ()
    awaiting_full_refresh: tuple[str, ...] = ()

    def logged(self, table: Table) -> "WriteReport":
        """Log the report under the table's name, and return it."""
        log.info("%s: %s", table.name, self)
        return self


def classify_change(old: Column, new: Column, is_changed: Column) -> Column:
    """Return the action that turns `old` into `new`. At least one of them must be non-null."""
    return (
        F.when(old.isNull(), INSERT)
        .when(new.isNull(), DELETE)
        .when(is_changed, UPDATE)
        .otherwise(UNCHANGED)
    )


def compute_change_set(
    existing: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change set that turns `existing` into `desired`. Keys must be unique on each side and may be null."""
    old, new = F.col("old"), F.col("new")
    joined = existing.select(F.struct(*existing.columns).alias("old")).join(
        desired.select(F.struct(*existing.columns).alias("new")),
        [old[key].eqNullSafe(new[key]) for key in keys],
        "full",
    )
    is_changed = ~to_comparable_struct(old, existing.schema).eqNullSafe(
        to_comparable_struct(new, existing.schema)
    )
    return joined.select(
        classify_change(old, new, is_changed).alias("action"), "old", "new"
    )


def apply_changes(table: Table, changes: DataFrame, keys: Sequence[str]) -> WriteReport:
    """Apply a change set to a table. Nothing is written if no rows changed.

    Partitions affected by updates or deletes are rewritten in one job, so a row that changes partition is removed and
    added in the same write. Insert-only partitions get an appended file. A new table is partitioned by key by default.
    """
    if not table.exists:
        return create_table(
            table,
            changes.where(F.isnotnull("new")).select("new.*"),
            partial(Layout.by_key, keys=keys),
        )

    with scratch.temporary():
        staged, metrics = _stage_changes(table, changes, keys)
        rewrite_partitions, rows_written = tuple(sorted(metrics["rewritten"])), 0
        upserts = staged.where(F.isnotnull("_arriving")).select("_arriving.*")
        with table.admitted(upserts):
            is_rewritten = table.layout.holds_row(rewrite_partitions)
            if rewrite_partitions:
                join_condition = [
                    F.col(key).eqNullSafe(F.col("_leaving")[key]) for key in keys
                ]
                removed_keys = staged.select("_leaving").where(F.isnotnull("_leaving"))
                retained = table.read(rewrite_partitions).join(
                    removed_keys, join_condition, "left_anti"
                )
                rows_written += table.replace(
                    retained.unionByName(upserts.where(is_rewritten)),
                    rewrite_partitions,
                )
            if not set(metrics["gaining"]) <= set(rewrite_partitions):
                rows_written += table.append(upserts.where(~is_rewritten))
    counts = [metrics[action] for action in (INSERT, UPDATE, DELETE, UNCHANGED)]
    return WriteReport(
        *counts, rows_written=rows_written, partitions_replaced=rewrite_partitions
    ).logged(table)


def create_table(
    table: Table, df: DataFrame, infer_layout: Callable[[DataFrame], Layout]
) -> WriteReport:
    """Write a table's initial load. If it has no layout, checkpoint the rows first and infer one from them."""
    if table.layout:
        row_count = table.overwrite(df)
    else:
        with scratch.temporary(), table.admitted(
            scratch.checkpoint_to_disk(df)
        ) as staged:
            row_count = table.overwrite(staged, infer_layout(staged))
    return WriteReport(inserted=row_count, rows_written=row_count).logged(table)


def _stage_changes(
    table: Table, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Checkpoint keys to remove (`_leaving`) and rows to write (`_arriving`); collect action counts and partitions."""
    action = F.col("_action")
    is_old = F.col("_leaves")
    row_images = (
        changes.select(
            "action", F.posexplode(F.array("old", "new")).alias("side", "row")
        )
        .where(F.col("row").isNotNull())
        .select(
            F.col("action").alias("_action"),
            (F.col("side") == 0).alias("_leaves"),
            "row.*",
        )
    )
    observation = Observation()
    observed = row_images.observe(
        observation,
        F.count_if(action == INSERT).alias(INSERT),
        *[
            F.count_if(is_old & (action == name)).alias(name)
            for name in (UPDATE, DELETE, UNCHANGED)
        ],
        collect_partition_names(
            table.layout.partition(), action.isin(UPDATE, DELETE)
        ).alias("rewritten"),
        collect_partition_names(table.layout.partition(), action == INSERT).alias(
            "gaining"
        ),
    )
    changed = observed.where(action != UNCHANGED).select(
        F.when(is_old, F.struct(*keys)).alias("_leaving"),
        F.when(~is_old, F.struct(*changes.schema["new"].dataType.names)).alias(
            "_arriving"
        ),
    )
    return scratch.checkpoint_to_disk(changed), observation.get
