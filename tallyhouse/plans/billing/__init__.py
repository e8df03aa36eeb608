"""Fact tables built from the billing change feed, which contains late, duplicate and out-of-order records."""

from tallyhouse.plans.billing.lines import (
    billing_merge_changes,
    billing_point_in_time,
    history_from_log,
)
from tallyhouse.plans.billing.materializations import (
    materialize_strategies,
    replace_partitions,
)
from tallyhouse.plans.billing.repair import (
    fact_drift_report,
    fact_self_repair,
    repair_lookback_coverage,
)

__all__ = [
    "billing_merge_changes",
    "billing_point_in_time",
    "fact_drift_report",
    "fact_self_repair",
    "history_from_log",
    "materialize_strategies",
    "repair_lookback_coverage",
    "replace_partitions",
]
