"""Staging transformations for project runs and their per-node results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import millis_between
from tallyhouse.operators.skew import skew_join

FAILED_STATUSES = ("error", "fail")
SUCCESS_STATUSES = ("success", "pass", "warn")


def deduplicate_runs(build_runs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per run with `run_id` and the given columns."""
    return build_runs.select("run_id", *columns).distinct()


def deduplicate_results(run_results: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per result with `run_id`, `node_id` and the given columns."""
    return run_results.select("run_id", "node_id", *columns).distinct()


def join_run_results(
    runs: DataFrame, run_results: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate results and join them to `runs` on `run_id`. `runs` must already be deduplicated."""
    return skew_join(
        deduplicate_results(run_results, *columns), runs, ["run_id"], like=run_results
    )


def get_main_job_ids(run_results: DataFrame) -> DataFrame:
    """Return the distinct `job_id` values that results reference as their main job."""
    return run_results.where(F.isnotnull("job_id")).select("job_id").distinct()


def is_noop_build() -> Column:
    """Return whether a build succeeded without inserting or updating rows. Null counts are not treated as 0."""
    return (
        (F.col("status") == "success")
        & (F.col("rows_inserted") == 0)
        & (F.col("rows_updated") == 0)
    )


def duration_ms() -> Column:
    """Return the duration of a run or result in milliseconds, or null if either timestamp is missing."""
    return millis_between(F.col("started_at"), F.col("ended_at")).alias("duration_ms")


def run_date() -> Column:
    """Return the run's start date, to which all of its results are attributed."""
    return F.to_date("started_at").alias("run_date")
