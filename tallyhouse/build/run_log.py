"""Log tables for build runs and their results."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.increments import append_missing
from tallyhouse.operators.merge import MergeSpec, merge_into
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.table import Table
from tallyhouse.staging.runs import duration_ms, join_run_results, run_date

_RUN_CONTEXT_COLUMNS = ("run_date", "project", "env")
_RESULT_COLUMNS = """
    run_id string, node_id string, run_date date, project string, env string, resource_type string,
    model_name string, strategy string, status string, rows_inserted bigint, rows_updated bigint,
    failures bigint, duration_ms bigint, started_at timestamp_ntz, job_id bigint, message string"""

LOG_TABLES = {
    "meta_invocations": """
        run_id string, run_date date, project string, env string, command string,
        started_at timestamp_ntz, ended_at timestamp_ntz, full_refresh boolean""",
    "meta_node_results": _RESULT_COLUMNS,
    "meta_test_results": _RESULT_COLUMNS,
}


def create_log_tables(dataset: Dataset) -> list[Table]:
    """Return the log tables, creating any that are missing."""
    tables = [dataset.table(name, Layout.by_date("run_date")) for name in LOG_TABLES]
    for table in tables:
        table.create_if_missing(LOG_TABLES[table.name])
    return tables


def capture_runs(
    dataset: Dataset,
    build_runs: DataFrame,
    run_results: DataFrame,
    retried: bool = False,
) -> None:
    """Append the runs whose `capture` flag is true and their results, skipping records already logged.

    If `retried` is true, upsert instead so that new records replace those from earlier attempts.
    """
    invocations, node_results, test_results = create_log_tables(dataset)
    runs = (
        build_runs.where("capture")
        .withColumn("run_date", run_date())
        .select(*invocations.schema.names)
        .distinct()
    )
    timed_results = run_results.withColumn("duration_ms", duration_ms())
    columns = [
        name
        for name in node_results.schema.names
        if name not in ("run_id", "node_id", *_RUN_CONTEXT_COLUMNS)
    ]
    results = join_run_results(
        runs.select("run_id", *_RUN_CONTEXT_COLUMNS), timed_results, *columns
    )
    is_test = F.col("resource_type") == "test"

    def write_log(table: Table, df: DataFrame, *keys: str) -> None:
        df = df.select(*table.schema.names)
        keys = [*keys, "run_date"]
        if retried:
            merge_into(table, df, MergeSpec(keys))
        else:
            append_missing(table, df, keys)

    run_concurrently(
        dataset.spark,
        partial(write_log, invocations, runs, "run_id"),
        partial(write_log, node_results, results.where(~is_test), "run_id", "node_id"),
        partial(write_log, test_results, results.where(is_test), "run_id", "node_id"),
    )


def get_run_start_time(dataset: Dataset, run_id: str) -> datetime | None:
    """Return the run's start time, or None if the run is not logged."""
    return (
        dataset.read("meta_invocations")
        .where(F.col("run_id") == run_id)
        .agg(F.min("started_at"))
        .first()[0]
    )


def read_logged_results(dataset: Dataset) -> DataFrame:
    """Return the logged results of all nodes, including tests."""
    return (
        dataset.table("meta_node_results")
        .read()
        .unionByName(dataset.table("meta_test_results").read())
    )
