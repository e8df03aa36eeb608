"""Run metadata capture, report feeds, and health metrics for nodes and tests."""

from tallyhouse.plans.runs.capture import (
    manifest_capture,
    metadata_bootstrap,
    run_artifact_capture,
)
from tallyhouse.plans.runs.feeds import feed_checks, feed_runs
from tallyhouse.plans.runs.health import failure_streaks, node_current_state
from tallyhouse.plans.runs.report import report_refresh

__all__ = [
    "failure_streaks",
    "feed_checks",
    "feed_runs",
    "manifest_capture",
    "metadata_bootstrap",
    "node_current_state",
    "report_refresh",
    "run_artifact_capture",
]
