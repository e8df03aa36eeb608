"""Incremental merge (upsert) with optional change detection. Overwrites in place and keeps no history (SCD Type 1)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.collation import case_insensitive_columns
from tallyhouse.functions.compare import differing_fields, to_comparable_struct
from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators.changes import (
    DELETE,
    UPDATE,
    WriteReport,
    classify_change,
    apply_changes,
    compute_change_set,
)
from tallyhouse.operators.lookup import read_candidate_rows
from tallyhouse.session import create_empty_df
from tallyhouse.sources import scratch
from tallyhouse.sources.table import Table


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for merging source rows into a table.

    keys: the columns that identify a row. A null key, or a duplicate key within a run, fails the merge.
    skip_unchanged: update a matched row only if its values changed. Disabled by default.
    compare: the columns used for change detection; all by default. A change in any of them rewrites the whole row.
    run_column: the source column that identifies each row's run. When set, any number of runs is merged
        in one pass, with the same result as merging them sequentially. It is not stored. Runs must
        arrive in order; use `late_rows.merge_increment` for out-of-order runs.
    delete_column: a boolean source column that marks the row for deletion. It is not stored.
    created_column, updated_column: audit columns for the run that inserted the row and the last run
        that wrote it; with `skip_unchanged`, that is the last run that changed it.
    rewrites_column: an audit column that counts how many times the row was rewritten since it was inserted.
    """

    keys: Sequence[str]
    skip_unchanged: bool = False
    compare: Sequence[str] | None = None
    run_column: str | None = None
    delete_column: str | None = None
    created_column: str | None = None
    updated_column: str | None = None
    rewrites_column: str | None = None

    def __post_init__(self):
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("keys must be a non-empty list of columns")
        if self.compare is not None and not self.skip_unchanged:
            raise ValueError("compare has no effect without skip_unchanged")


def merge_into(
    table: Table, source: DataFrame, spec: MergeSpec, run_at: datetime | None = None
) -> WriteReport:
    """Merge `source` into the table, creating it if needed. Target rows not matched by the source are retained."""
    source = table.conform(source)
    with scratch.temporary():
        target_df = None
        if table.exists:
            table.require_columns(
                _build_insert_rows(source, spec, run_at).schema["_row"].dataType
            )
            target_df = read_candidate_rows(table, source, spec.keys)
        return apply_changes(
            table, merge_changes(target_df, source, spec, run_at), spec.keys
        )


def compute_merged_rows(source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return the rows that result from merging `source` into an empty table."""
    return merge_changes(None, source, spec).where(F.isnotnull("new")).select("new.*")


def merge_changes(
    target: DataFrame | None,
    source: DataFrame,
    spec: MergeSpec,
    run_at: datetime | None = None,
) -> DataFrame:
    """Compute the merge change set for the keys in `source`.

    Without a run column, audit columns use `run_at`, which defaults to the current time. The join, window
    and aggregate share one shuffle by key, and each key has at most one row per run.
    """
    incoming_df = _build_insert_rows(source, spec, run_at)
    row_type = incoming_df.schema["_row"].dataType
    joined_df = _join_target_and_previous_run(
        incoming_df,
        create_empty_df(source.sparkSession, row_type) if target is None else target,
        spec.keys,
    )
    run = F.col("_run")
    row = F.col("_row")
    old = F.col("_old")
    prev_row = (
        F.when(F.isnull("_earlier_run"), old).otherwise(F.col("_earlier_row"))
        if spec.run_column
        else old
    )
    if spec.skip_unchanged:
        compared_fields = _get_compared_fields(row_type, source, spec)
        should_write = ~to_comparable_struct(row, compared_fields).eqNullSafe(
            to_comparable_struct(prev_row, compared_fields)
        )
    else:
        should_write = prev_row.isNotNull() | row.isNotNull()
    is_insert = prev_row.isNull() & row.isNotNull()
    result_df = joined_df.withColumns(
        {
            "_written": should_write,
            "_inserted_in": F.when(is_insert, run),
            "_rewrites": (should_write & ~is_insert).cast("bigint"),
        }
    )
    if spec.run_column:
        result_df = _aggregate_runs(result_df, spec.keys)
    is_written, new = F.col("_written"), F.col("_new")
    return (
        result_df.withColumn(
            "_new",
            F.when(is_written, _carry_forward_audit_columns(row, spec)).otherwise(old),
        )
        .where(old.isNotNull() | row.isNotNull())
        .select(
            classify_change(old, new, is_written).alias("action"),
            old.alias("old"),
            new.alias("new"),
        )
    )


def plan_merge(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dry-run a merge, returning each key's `action` (insert, update, unchanged or retain) and `changed_columns`."""
    action = F.col("action")
    old = F.col("old")
    new = F.col("new")
    return compute_change_set(target, source, keys).select(
        *[F.coalesce(new[key], old[key]).alias(key) for key in keys],
        F.when(action == DELETE, "retain").otherwise(action).alias("action"),
        F.when(action == UPDATE, differing_fields(old, new, target.schema))
        .otherwise(F.array())
        .alias("changed_columns"),
    )


def _build_insert_rows(
    source: DataFrame, spec: MergeSpec, run_at: datetime | None
) -> DataFrame:
    """Return the keys, `_run` and a `_row` struct of the values to insert. `_row` is null for deletes."""
    if spec.run_column:
        run = F.col(spec.run_column)
    else:
        run = timestamp_ntz_literal(run_at) if run_at else F.localtimestamp()
    data_columns = [
        name
        for name in source.columns
        if name not in (spec.run_column, spec.delete_column)
    ]
    audit_columns = {
        spec.created_column: run,
        spec.updated_column: run,
        spec.rewrites_column: F.lit(0).cast("bigint"),
    }
    row = F.struct(
        *data_columns,
        *[value.alias(name) for name, value in audit_columns.items() if name],
    )
    if spec.delete_column:
        row = F.when(F.col(spec.delete_column), None).otherwise(row)
    return source.select(*spec.keys, run.alias("_run"), row.alias("_row"))


def _join_target_and_previous_run(
    incoming: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the matching target row as `_old`, and the key's previous run and row as `_earlier_run` and `_earlier_row`."""
    existing_df = target.select(
        *keys, F.struct(*incoming.schema["_row"].dataType.names).alias("_old")
    )
    window = Window.partitionBy(*keys).orderBy("_run")
    # Validate in a filter because the optimiser would prune a check in an unused column.
    is_valid_key = (
        F.when(
            _any_null(*keys, "_run"), _raise_source_error("has a null key or run", keys)
        )
        .when(
            F.col("_earlier_run") == F.col("_run"),
            _raise_source_error("has a key twice in one run", keys),
        )
        .otherwise(True)
    )
    return (
        incoming.withColumns(
            {
                "_earlier_run": F.lag("_run").over(window),
                "_earlier_row": F.lag("_row").over(window),
            }
        )
        .where(is_valid_key)
        .join(existing_df, list(keys), "left")
    )


def _aggregate_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's last written row, the last run that inserted it, and its rewrite count since that run."""
    run = F.col("_run")
    last_insert_run = F.max("_inserted_in")
    is_superseded = run < last_insert_run.over(Window.partitionBy(*keys))
    return (
        df.where(F.col("_written") | F.isnull("_earlier_run"))
        .withColumn("_rewrites", F.when(is_superseded, 0).otherwise(F.col("_rewrites")))
        .groupBy(*keys)
        .agg(
            F.first("_old").alias("_old"),
            F.max("_written").alias("_written"),
            F.max_by("_row", F.when(F.col("_written"), run)).alias("_row"),
            last_insert_run.alias("_inserted_in"),
            F.sum("_rewrites").alias("_rewrites"),
        )
    )


def _carry_forward_audit_columns(row: Column, spec: MergeSpec) -> Column:
    """Carry forward the target row's creation run and rewrite count, unless this merge inserted or reinserted it."""
    old = F.col("_old")
    insert_run = F.col("_inserted_in")
    if spec.created_column:
        row = row.withField(
            spec.created_column, F.coalesce(insert_run, old[spec.created_column])
        )
    if spec.rewrites_column:
        prev_rewrites = F.when(
            insert_run.isNull(), old[spec.rewrites_column]
        ).otherwise(0)
        row = row.withField(spec.rewrites_column, prev_rewrites + F.col("_rewrites"))
    return row


def _get_compared_fields(
    row_type: StructType, source: DataFrame, spec: MergeSpec
) -> list[StructField]:
    source_columns = [name for name in row_type.names if name in source.columns]
    compared_columns = (
        set(source_columns) - set(spec.keys)
        if spec.compare is None
        else set(spec.compare)
    )
    if missing_columns := compared_columns.difference(source_columns):
        raise ValueError(
            f"cannot compare columns that the source lacks: {', '.join(sorted(missing_columns))}"
        )
    # Case-insensitive keys match regardless of casing, but different casing still counts as a change.
    compared_columns |= case_insensitive_columns(row_type).intersection(spec.keys)
    return [field for field in row_type if field.name in compared_columns]


def _any_null(*columns: str) -> Column:
    return F.greatest(*[F.isnull(name) for name in columns])


def _raise_source_error(reason: str, keys: Sequence[str]) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"the merge source {reason}: "), F.struct(*keys).cast("string"))
    )
