"""Merge a change data capture (CDC) feed with late, duplicate and out-of-order row versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.changes import WriteReport, apply_changes, compute_change_set
from tallyhouse.operators.latest import get_latest_records
from tallyhouse.operators.lookup import read_candidate_rows
from tallyhouse.operators.merge import (
    MergeSpec,
    merge_changes,
    merge_into,
    compute_merged_rows,
)
from tallyhouse.sources import scratch
from tallyhouse.sources.layout import Layout, collect_partition_names
from tallyhouse.sources.table import Table


def apply_change_feed(
    table: Table, feed: DataFrame, spec: MergeSpec, sequence_column: str
) -> WriteReport:
    """Merge a change feed in which each key's versions are ordered by ascending `sequence_column`.

    Stale and duplicate versions never take effect, even after a delete. To detect them, versions that were the latest
    on arrival are kept in an append-only ledger next to the target, partitioned by key. The ledger also identifies the
    partitions that may hold a key's row, so a batch reads only the relevant part of both tables.

    With a run column, each row is derived from the ledger alone, including audit columns, so runs may arrive in any
    order and across batches. The target is written first, so retrying a batch that failed between the two writes
    produces the same rows.
    """
    ledger = table.companion("sequences")
    keys = list(spec.keys)
    feed = table.conform(feed)
    versions = feed.withColumn("_logged", F.lit(False))
    with scratch.temporary():
        if ledger.exists:
            ledger.require_columns(feed.schema)
            logged_versions = read_candidate_rows(ledger, feed, keys).withColumn(
                "_logged", F.lit(True)
            )
            versions = versions.unionByName(logged_versions)
        can_prune = table.exists and table.layout.follows(feed.columns)
        partitions = collect_partition_names(
            table.layout.partition() if can_prune else F.lit(0)
        )
        versions, metrics = scratch.checkpoint_with_metrics(
            _resolve_versions(versions, spec, sequence_column), partitions=partitions
        )
        accepted = versions.where("_wins").select(*feed.columns)
        new_versions = versions.where("_wins AND NOT _logged").select(*feed.columns)

        if not table.exists:
            report = merge_into(table, accepted.drop(sequence_column), spec)
        else:
            existing = read_candidate_rows(
                table, versions, keys, metrics["partitions"] if can_prune else None
            )
            if spec.run_column:
                existing = existing.join(accepted, keys, "left_semi").select(
                    *table.schema.names
                )
                changes = compute_change_set(
                    existing,
                    compute_merged_rows(accepted.drop(sequence_column), spec),
                    keys,
                )
            else:
                changes = merge_changes(
                    existing, new_versions.drop(sequence_column), spec
                )
            report = apply_changes(table, changes, keys)
        ledger.layout = ledger.layout or Layout.by_key(new_versions, keys)
        ledger.append(new_versions)
    return report


def _resolve_versions(
    versions: DataFrame, spec: MergeSpec, sequence_column: str
) -> DataFrame:
    """Return the latest logged and unlogged versions per run for each key in the batch, with a `_wins` flag.

    `_wins` is true if the version is the latest in its run and newer than every version from earlier runs.
    """
    keys = list(spec.keys)
    run_columns = [spec.run_column] if spec.run_column else []
    key_window = Window.partitionBy(*keys).orderBy(
        *run_columns, F.desc(sequence_column), F.desc("_logged")
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_newer = F.coalesce(
        F.col(sequence_column) > F.max(sequence_column).over(preceding_window),
        F.lit(True),
    )
    return (
        get_latest_records(
            versions, [*keys, *run_columns, "_logged"], [sequence_column]
        )
        .withColumns(
            {"_wins": is_newer, "_untouched": F.min("_logged").over(full_window)}
        )
        .where("NOT _untouched")
        .drop("_untouched")
    )
