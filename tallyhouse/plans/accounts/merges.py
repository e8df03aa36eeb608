"""Current-state account tables, maintained by merging the nightly extracts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.collation import (
    collate_binary,
    collate_columns,
    collate_case_insensitive,
)
from tallyhouse.operators.increments import last_run, get_unread_increment
from tallyhouse.operators.late_rows import merge_increment
from tallyhouse.operators.merge import MergeSpec, merge_into
from tallyhouse.operators.reconcile import plan_removal, delete_unmatched_rows
from tallyhouse.operators.rejects import find_rejected_rows
from tallyhouse.plans.accounts.loading import load_new_extracts
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.sources.table import Table
from tallyhouse.staging.accounts import (
    ATTRIBUTES,
    get_latest_accounts_in_increment,
    deliveries,
)


def merge_when_changed(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert accounts, skipping unchanged rows, so `updated_at` records when a row last changed."""
    table = Dataset(spark, warehouse).table("accounts", full_refresh=full_refresh)
    spec = _build_nightly_merge_spec(
        "account_id", skip_unchanged=True, created_column="created_at"
    )
    return merge_extracts(
        table, read_input(spark, data_dir, "crm_accounts"), ATTRIBUTES, spec
    )


def merge_always(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert accounts, updating every matched row (the default), so `updated_at` records its latest extract."""
    table = Dataset(spark, warehouse).table(
        "accounts_as_delivered", full_refresh=full_refresh
    )
    spec = _build_nightly_merge_spec("account_id", created_column="created_at")
    return merge_extracts(
        table, read_input(spark, data_dir, "crm_accounts"), ATTRIBUTES, spec
    )


def merge_compare_subset(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    compare: Sequence[str] = ("city", "segment"),
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert accounts, detecting changes only in the `compare` columns so a volatile column cannot force a rewrite.

    The other columns keep their existing values until a compared column changes. `rewrites` counts those changes.
    """
    table = Dataset(spark, warehouse).table(
        "account_placements", full_refresh=full_refresh
    )
    spec = _build_nightly_merge_spec(
        "account_id", skip_unchanged=True, compare=compare, rewrites_column="rewrites"
    )
    columns = ("city", "segment", "score", "last_seen_at")
    return merge_extracts(
        table, read_input(spark, data_dir, "crm_accounts"), columns, spec
    )


def merge_collated_key(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert on a case-insensitive email key. Case variants match one row, and a change of case updates it."""
    table = Dataset(spark, warehouse).table("contacts", full_refresh=full_refresh)
    extracts = collate_columns(read_input(spark, data_dir, "crm_accounts"), ["email"])
    contacts = merge_extracts(
        table,
        extracts,
        ("account_id", "segment"),
        _build_nightly_merge_spec("email", skip_unchanged=True),
    )
    return contacts.withColumn("email", collate_binary(F.col("email")))


def merge_source_rejects(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine rows whose key is null or duplicated within the same extract."""
    extracts = read_input(spark, data_dir, "crm_accounts")
    rejects = find_rejected_rows(
        extracts, ["extracted_at", "account_id"], "row_id", ATTRIBUTES
    )
    return Dataset(spark, warehouse).save("extract_rejects", rejects)


def sync_delete(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    protected_segment: str = "enterprise",
) -> DataFrame:
    """Delete stored accounts that are missing from the latest extract, except those in `protected_segment`.

    Returns the decision for each account that was in the table before the delete.
    """
    extracts = read_input(spark, data_dir, "crm_accounts")
    table = Dataset(spark, warehouse).table("active_accounts")
    increment = get_unread_increment(table, extracts, "extracted_at")
    accounts = get_latest_accounts_in_increment(increment, ["segment"]).select(
        "account_id", "segment", F.col("extracted_at").alias("last_extracted_at")
    )
    merge_into(table, accounts, MergeSpec(["account_id"]))
    table.set_marks(increment.marks)

    extracted_at = F.col("extracted_at")
    latest_extract = extracts.where(extracted_at == last_run(extracts, extracted_at))
    is_deletable = ~collate_case_insensitive(F.col("segment")).eqNullSafe(
        protected_segment
    )
    decisions = checkpoint_to_disk(
        plan_removal(table.read(), latest_extract, ["account_id"], is_deletable)
    )
    delete_unmatched_rows(table, latest_extract, ["account_id"], is_deletable)
    return decisions


def merge_extracts(
    table: Table, extracts: DataFrame, columns: Sequence[str], spec: MergeSpec
) -> DataFrame:
    """Merge unprocessed rows, including late arrivals for extracts already loaded, and return the table's contents."""
    [key] = spec.keys
    prepare = partial(deliveries, columns=columns, key=key)
    return load_new_extracts(
        table,
        extracts,
        key,
        lambda increment: merge_increment(table, increment, prepare, spec),
    )


def _build_nightly_merge_spec(key: str, **options) -> MergeSpec:
    return MergeSpec(
        [key], run_column="extracted_at", updated_column="updated_at", **options
    )
