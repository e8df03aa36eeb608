"""Streaming jobs that incrementally update tables as input files arrive.

Each job processes all files added since its checkpoint in `warehouse` in micro-batches and returns the output
table. Jobs tolerate duplicate, late and out-of-order rows, and can be stopped at any point.
"""

from tallyhouse.streaming.cost import (
    stream_budget_alerts,
    stream_job_attribution,
    stream_job_cost_hourly,
)
from tallyhouse.streaming.warehouse import stream_account_snapshot, stream_billing_merge

__all__ = [
    "stream_account_snapshot",
    "stream_billing_merge",
    "stream_budget_alerts",
    "stream_job_attribution",
    "stream_job_cost_hourly",
]
