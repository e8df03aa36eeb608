"""SCD Type 2 history: row versions valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tallyhouse.functions.compare import to_comparable_struct
from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators.calendar import RunCalendar
from tallyhouse.operators.changes import (
    WriteReport,
    classify_change,
    apply_changes,
    compute_change_set,
    create_table,
)
from tallyhouse.operators.ordered import OrderedGroups, next_row, previous_row
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources import scratch
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.table import Table

VERSION_GROUP = "version_group"


def update_snapshot(
    table: Table,
    extracts: DataFrame,
    keys: Sequence[str],
    run_column: str,
    runs: DataFrame | None = None,
) -> WriteReport:
    """Apply full extracts, with one row per key and run, to an SCD Type 2 table.

    The extracts must contain every run in full, from their earliest run onward. If they overlap runs already applied,
    history is recomputed from that point and only changed versions are written, so reruns are idempotent. A replay is
    rejected if any of those runs has fewer rows than before, e.g. because old input has expired. Pass `runs` when
    that is cheaper than deriving the runs from `extracts`, or when a run may be empty.

    Closed versions are partitioned by end date, and later runs neither read nor write those partitions.
    """
    with scratch.temporary():
        calendar = RunCalendar.of(extracts if runs is None else runs, run_column)
        row_counts = dict(
            calendar.sizes.select(F.col(run_column).cast("string"), "_size").collect()
        )
        applied_counts = table.marks.get("runs", {})
        intervals = _extracts_to_intervals(table.conform(extracts), calendar)
        if not table.exists:
            table.marks = {"runs": row_counts}
            versions = _merge_adjacent_intervals(intervals, keys).select("new.*")
            return create_table(table, versions, partial(_history_layout, keys=keys))

        validity_fields = [
            table.schema[name] for name in ("valid_from", "valid_to", "is_current")
        ]
        table.require_columns(
            StructType([*intervals.schema["row"].dataType, *validity_fields])
        )
        if not row_counts:
            return WriteReport().logged(table)
        sort_key = (
            float if isinstance(validity_fields[0].dataType, NumericType) else str
        )
        replayed_runs = [
            run for run in applied_counts if sort_key(run) >= sort_key(calendar.first)
        ]
        if incomplete_runs := [
            run for run in replayed_runs if row_counts.get(run, 0) < applied_counts[run]
        ]:
            raise ValueError(
                f"{table.name} cannot go back to {calendar.first}, as rows of {min(incomplete_runs)} are gone"
            )
        # Record the runs before writing, so that a retry after a failure knows they may be partially applied.
        table.set_marks({"runs": applied_counts | row_counts})
        changes = (
            _compute_replay_changes if replayed_runs else _compute_incremental_changes
        )(table, intervals, keys, calendar.first)
        return apply_changes(table, changes, [*keys, "valid_from"])


def history_from_extracts(
    extracts: DataFrame, keys: Sequence[str], calendar: RunCalendar
) -> DataFrame:
    """Compute from scratch the history that `update_snapshot` would store.

    A version is closed by the first run in which its key has different values or is missing.
    """
    return _merge_adjacent_intervals(
        _extracts_to_intervals(extracts, calendar), keys
    ).select("new.*")


def history_from_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_column: str,
    time_column: str,
    tracked_columns: Sequence[str],
    is_deleted: Column | None = None,
) -> DataFrame:
    """Build history from a change log, keeping the first of consecutive changes with equal `tracked_columns`.

    A change matching `is_deleted` closes a version without opening a new one. Exact duplicates are dropped, and a key
    may have any number of changes.
    """
    state = to_comparable_struct(
        F.struct(*tracked_columns), [changes.schema[name] for name in tracked_columns]
    )
    if is_deleted is not None:
        state = F.when(~is_deleted, state)
    transitions = (
        OrderedGroups.of(
            changes.distinct().withColumn("_state", state),
            keys,
            [sequence_column],
            like=changes,
        )
        .with_columns(_previous=previous_row("_state"))
        .where(~F.col("_state").eqNullSafe(F.col("_previous._state")))
        .with_columns(_next=next_row(time_column))
    )
    return transitions.rows.where(F.col("_state").isNotNull()).select(
        *changes.columns,
        F.col(time_column).alias("valid_from"),
        F.col("_next")[time_column].alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each timestamp, with that timestamp in an `as_of` column."""
    as_of_time = F.col("as_of")
    return history.withColumn(
        "as_of", F.explode(F.array(*[timestamp_ntz_literal(ts) for ts in timestamps]))
    ).where(
        (F.col("valid_from") <= as_of_time)
        & (F.col("valid_to").isNull() | (as_of_time < F.col("valid_to")))
    )


def _history_layout(versions: DataFrame, keys: Sequence[str]) -> Layout:
    """Partition open versions by key. Closed versions get negative partition IDs, by end date if runs are temporal."""
    open_expr = Layout.by_key(versions, keys).expression
    is_temporal = (
        versions.schema["valid_to"]
        .dataType.typeName()
        .startswith(("date", "timestamp"))
    )
    closed_expr = "-1 - abs(unix_date(date(valid_to)))" if is_temporal else "-1"
    return Layout(
        VERSION_GROUP, f"CASE WHEN is_current THEN {open_expr} ELSE {closed_expr} END"
    )


def _compute_incremental_changes(
    table: Table, deliveries: DataFrame, keys: Sequence[str], first_run: str
) -> DataFrame:
    """Compute the change set for runs that are newer than every applied run."""
    can_prune = table.layout.column == VERSION_GROUP
    existing = table.read(
        [
            name
            for name in table.partitions()
            if not (can_prune and name.startswith("-"))
        ]
    )
    carried_forward = _carry_forward_open_versions(
        existing.where("is_current"), deliveries, first_run
    )
    return _merge_adjacent_intervals(deliveries.unionByName(carried_forward), keys)


def _compute_replay_changes(
    table: Table, deliveries: DataFrame, keys: Sequence[str], first_run: str
) -> DataFrame:
    """Compute the change set for a replay, rebuilding history from the versions open just before `first_run`."""
    replay_start = F.lit(first_run).cast(deliveries.schema["since"].dataType)
    affected = table.read().where(
        F.col("is_current") | (F.col("valid_to") >= replay_start)
    )
    open_at_start = affected.where(F.col("valid_from") < replay_start).dropDuplicates(
        list(keys)
    )
    carried_forward = _carry_forward_open_versions(open_at_start, deliveries, first_run)
    desired = _merge_adjacent_intervals(
        deliveries.unionByName(carried_forward), keys
    ).select("new.*")
    return compute_change_set(affected, desired, [*keys, "valid_from"])


def _extracts_to_intervals(extracts: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return each extracted `row` with its validity interval, from its run (`since`) to the next run (`until`)."""
    run_column = calendar.column
    return skew_join(extracts, calendar.runs, [run_column]).select(
        F.struct(*[name for name in extracts.columns if name != run_column]).alias(
            "row"
        ),
        F.col(run_column).alias("since"),
        F.col("next_run").alias("until"),
        F.lit(False).alias("stored"),
    )


def _carry_forward_open_versions(
    versions: DataFrame, deliveries: DataFrame, first_run: str | None
) -> DataFrame:
    """Convert open versions to intervals that end at the first new run, matching the schema of `deliveries`."""
    return versions.select(
        F.struct(*deliveries.schema["row"].dataType.names).alias("row"),
        F.col("valid_from").alias("since"),
        F.lit(first_run).cast(deliveries.schema["until"].dataType).alias("until"),
        F.lit(True).alias("stored"),
    )


def _merge_adjacent_intervals(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's adjacent intervals with equal values into versions. Keys must be unique within a run."""
    state = to_comparable_struct(F.col("row"), deliveries.schema["row"].dataType)
    key_columns = {f"_{key}": F.col("row")[key] for key in keys}
    key_window = Window.partitionBy(*key_columns).orderBy("since")
    prev_until = F.lag("until").over(key_window)
    is_continuation = prev_until.eqNullSafe(F.col("since")) & F.lag(state).over(
        key_window
    ).eqNullSafe(state)
    is_duplicate = F.lag("since").over(key_window) == F.col("since")
    starts_version = F.when(
        is_duplicate, F.raise_error("an extract holds a key twice")
    ).otherwise(~is_continuation)
    flagged = deliveries.withColumns(key_columns).withColumns(
        {
            "starts": starts_version,
            "until_before": prev_until,
            "is_last": F.lead("since").over(key_window).isNull(),
        }
    )
    # A version ends with the interval just before the next version, or with the key's last interval if none follows.
    prev_version_end = F.when(F.col("starts"), F.col("until_before")).otherwise(
        F.col("until")
    )
    version_end = F.when(F.col("is_last"), F.col("until")).otherwise(
        F.lead(prev_version_end).over(key_window)
    )
    versions = (
        flagged.where(F.col("starts") | F.col("is_last"))
        .withColumn("until", version_end)
        .where("starts")
    )

    def build_version(valid_to: Column) -> Column:
        valid_from = F.col("since").alias("valid_from")
        return F.struct(
            "row.*",
            valid_from,
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )

    null_valid_to = F.lit(None).cast(deliveries.schema["until"].dataType)
    row_images = versions.select(
        build_version(null_valid_to).alias("opened"),
        build_version(F.col("until")).alias("new"),
        "stored",
    ).withColumn("old", F.when(F.col("stored"), F.col("opened")))
    action = classify_change(F.col("old"), F.col("new"), ~F.col("new.is_current"))
    return row_images.select(action.alias("action"), "old", "new")
