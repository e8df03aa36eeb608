"""Merge partial or out-of-order runs with the same result as processing them in order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import WriteReport, apply_changes, compute_change_set
from tallyhouse.operators.increments import Increment
from tallyhouse.operators.latest import get_latest_records
from tallyhouse.operators.lookup import read_candidate_rows
from tallyhouse.operators.merge import (
    MergeSpec,
    merge_changes,
    merge_into,
    compute_merged_rows,
)
from tallyhouse.operators.skew import KeySet
from tallyhouse.sources import scratch
from tallyhouse.sources.table import Table

Prepare = Callable[[DataFrame], DataFrame]


def merge_increment(
    table: Table, increment: Increment, prepare: Prepare, spec: MergeSpec
) -> WriteReport:
    """Merge an increment whose arrival column identifies the run. `prepare` must return one row per key and run.

    Late-arriving rows only affect their own keys. Target rows last written before the earliest late run are merged
    incrementally from that run. Earlier runs are read only to recompute rows written in or after it.
    """
    if not increment.is_late:
        return merge_into(table, prepare(increment.rows), spec)
    keys = list(spec.keys)
    needs_replay = (
        F.col(spec.updated_column) >= increment.first
        if spec.updated_column
        else F.lit(True)
    )
    with scratch.temporary():
        affected_keys = KeySet.of(increment.rows, keys)
        target_df = affected_keys.select(
            read_candidate_rows(table, affected_keys.rows, keys)
        )
        replay_keys = KeySet.of(target_df.where(needs_replay), keys)

        def prepare_replay_rows(df: DataFrame) -> DataFrame:
            return table.conform(prepare(replay_keys.select(df)))

        table.require_columns(
            compute_merged_rows(prepare_replay_rows(increment.rows), spec).schema
        )
        incremental_df = table.conform(
            prepare(affected_keys.select(increment.onward))
        ).join(replay_keys.rows, keys, "left_anti")
        changes_df = merge_changes(target_df, incremental_df, spec)
        if replay_keys.size:
            recomputed_df = _recompute_merged_rows(
                target_df.where(needs_replay), increment, prepare_replay_rows, spec
            )
            changes_df = changes_df.unionByName(
                compute_change_set(target_df.where(needs_replay), recomputed_df, keys)
            )
        return apply_changes(table, changes_df, keys)


def _recompute_merged_rows(
    target: DataFrame, increment: Increment, prepare: Prepare, spec: MergeSpec
) -> DataFrame:
    """Recompute the target rows by replaying their runs.

    If the early runs have expired or cannot affect the result, each target row serves as a baseline in their place
    and is treated as input from the run that last wrote it. Its creation time is carried forward, and its rewrite
    count is adjusted for the rewrites that the new rows add or remove.
    """
    needs_history = spec.skip_unchanged or spec.rewrites_column
    if needs_history and not increment.has_expired:
        return compute_merged_rows(prepare(increment.source), spec)
    source_df = increment.source if needs_history else increment.onward
    keys = list(spec.keys)
    run_column = spec.run_column
    current_replay = F.col("_now")
    previous_replay = F.col("_was")
    old = F.col("_old")

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*target.columns).alias(name))

    def replay_runs(df: DataFrame) -> DataFrame:
        if spec.updated_column:
            baseline_df = target.withColumns(
                {run_column: F.col(spec.updated_column), "_delivered": F.lit(False)}
            )
            combined_df = df.withColumn("_delivered", F.lit(True)).unionByName(
                baseline_df, allowMissingColumns=True
            )
            df = get_latest_records(
                combined_df.select(*df.columns, "_delivered"),
                [*keys, run_column],
                ["_delivered"],
            )
        return compute_merged_rows(df.drop("_delivered"), spec)

    joined_df = pack_as_struct(replay_runs(prepare(source_df)), "_now").join(
        pack_as_struct(target, "_old"), keys
    )
    row = current_replay
    if created_column := spec.created_column:
        row = row.withField(
            created_column, F.least(old[created_column], current_replay[created_column])
        )
    if rewrites_column := spec.rewrites_column:
        joined_df = joined_df.join(
            pack_as_struct(
                replay_runs(prepare(source_df.where(~increment.is_new))), "_was"
            ),
            keys,
            "left",
        )
        row = row.withField(
            rewrites_column,
            current_replay[rewrites_column]
            + F.coalesce(
                old[rewrites_column] - previous_replay[rewrites_column], F.lit(0)
            ),
        )
    return joined_df.select(row.alias("row")).select("row.*")
