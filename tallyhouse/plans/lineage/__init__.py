"""Lineage analysis over transitive node dependencies, across projects."""

from tallyhouse.plans.lineage.dependencies import (
    failure_impact,
    full_refresh_impact,
    lineage_upstream_cost,
    run_critical_path,
)
from tallyhouse.plans.lineage.reads import dependency_drift, failing_table_reads

__all__ = [
    "dependency_drift",
    "failing_table_reads",
    "failure_impact",
    "full_refresh_impact",
    "lineage_upstream_cost",
    "run_critical_path",
]
