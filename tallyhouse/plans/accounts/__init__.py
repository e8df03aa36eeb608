"""Jobs that update account tables from nightly extracts and measure how much of the data changes."""

from tallyhouse.plans.accounts.merge_analysis import (
    merge_changed_columns,
    merge_plan,
    merge_savings_by_run,
)
from tallyhouse.plans.accounts.merges import (
    merge_always,
    merge_collated_key,
    merge_compare_subset,
    merge_source_rejects,
    merge_when_changed,
    sync_delete,
)
from tallyhouse.plans.accounts.snapshots import account_snapshot, snapshot_as_of

__all__ = [
    "account_snapshot",
    "merge_always",
    "merge_changed_columns",
    "merge_collated_key",
    "merge_compare_subset",
    "merge_plan",
    "merge_savings_by_run",
    "merge_source_rejects",
    "merge_when_changed",
    "snapshot_as_of",
    "sync_delete",
]
