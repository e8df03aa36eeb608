"""Cost reporting for tables, tests and hooks, based on the warehouse job export and Spark event logs."""

from tallyhouse.plans.cost.attribution import (
    cost_per_run,
    hook_run_attribution,
    job_attribution,
    label_inheritance,
    unreported_job_cost,
)
from tallyhouse.plans.cost.loads import event_log_cost, feed_cost, job_log_load
from tallyhouse.plans.cost.reads import (
    repeated_query_cost,
    table_chargeback,
    unread_tables,
)
from tallyhouse.plans.cost.savings import (
    full_refresh_cost,
    merge_opt_in_candidates,
    merge_opt_in_effect,
    needless_reruns,
)
from tallyhouse.plans.cost.spend import (
    cost_per_test,
    cost_rollup,
    costliest_models_weekly,
    label_coverage,
    model_total_cost,
    slot_usage_hourly,
    weekly_cost_change,
)
from tallyhouse.plans.cost.waste import cost_anomalies, wasted_cost

__all__ = [
    "cost_anomalies",
    "cost_per_run",
    "cost_per_test",
    "cost_rollup",
    "costliest_models_weekly",
    "event_log_cost",
    "feed_cost",
    "full_refresh_cost",
    "hook_run_attribution",
    "job_attribution",
    "job_log_load",
    "label_coverage",
    "label_inheritance",
    "merge_opt_in_candidates",
    "merge_opt_in_effect",
    "model_total_cost",
    "needless_reruns",
    "repeated_query_cost",
    "slot_usage_hourly",
    "table_chargeback",
    "unread_tables",
    "unreported_job_cost",
    "wasted_cost",
    "weekly_cost_change",
]
