"""Report feeds for runs and data tests. The cost feed is defined in `cost.loads`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide, total, totals
from tallyhouse.operators.skew import repartition_by_key
from tallyhouse.session import union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.runs import (
    FAILED_STATUSES,
    duration_ms,
    deduplicate_results,
    deduplicate_runs,
    join_run_results,
    run_date,
)

# Maps each test status to its count column in the feed.
TEST_OUTCOMES = {
    "pass": "passed",
    "warn": "warned",
    "fail": "failed",
    "error": "errored",
    "skipped": "skipped",
}


def feed_runs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write one summary per run: duration, node counts, rows written and outcome (stopped, failed or ok)."""
    runs = read_input(spark, data_dir, "build_runs")
    results = read_input(spark, data_dir, "run_results")
    return Dataset(spark, warehouse).save("feed_runs", runs_feed(runs, results))


def aggregate_run_metrics(run_results: DataFrame) -> DataFrame:
    """Aggregate node counts and rows written per `run_id`.

    The result is checkpointed so Spark can choose a join strategy from its actual size.
    """
    status = F.col("status")
    result_columns = ["status", "rows_inserted", "rows_updated"]
    aggregations = [
        F.count("*").alias("nodes"),
        F.count_if(status.isin(*FAILED_STATUSES)).alias("failed_nodes"),
        F.count_if(status == "skipped").alias("skipped_nodes"),
        (total("rows_inserted") + total("rows_updated")).alias("rows_written"),
    ]
    partitioned_dfs = repartition_by_key(
        run_results.select("run_id", "node_id", *result_columns), ["run_id"]
    )
    return checkpoint_to_disk(
        union_all(
            deduplicate_results(df, *result_columns)
            .groupBy("run_id")
            .agg(*aggregations)
            for df in partitioned_dfs
        )
    )


def runs_feed(
    build_runs: DataFrame, run_results: DataFrame, work: DataFrame | None = None
) -> DataFrame:
    """Build the `feed_runs` DataFrame. `work` is an optional precomputed `aggregate_run_metrics(run_results)`."""
    work = aggregate_run_metrics(run_results) if work is None else work
    runs = deduplicate_runs(
        build_runs, "project", "env", "command", "started_at", duration_ms()
    )
    outcome = (
        F.when(F.isnull("duration_ms"), "stopped")
        .when(F.col("failed_nodes") > 0, "failed")
        .otherwise("ok")
    )
    return (
        runs.join(work, "run_id", "left")
        .fillna(0, work.columns)
        .withColumn("outcome", outcome)
    )


def feed_checks(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write each test's outcome counts per day and env. `pass_rate` only considers pass, warn and fail results."""
    runs = read_input(spark, data_dir, "build_runs")
    results = read_input(spark, data_dir, "run_results")
    return Dataset(spark, warehouse).save("feed_checks", checks_feed(runs, results))


def checks_feed(build_runs: DataFrame, run_results: DataFrame) -> DataFrame:
    """Build the `feed_checks` DataFrame."""
    test_results = run_results.where(F.col("resource_type") == "test")
    return (
        join_run_results(
            deduplicate_runs(build_runs, run_date(), "env"),
            test_results,
            "status",
            "failures",
        )
        .groupBy("run_date", "env", "node_id")
        .agg(
            F.count("*").alias("results"),
            *[
                F.count_if(F.col("status") == status).alias(column)
                for status, column in TEST_OUTCOMES.items()
            ],
            *totals("failures"),
        )
        .withColumn(
            "pass_rate",
            safe_divide("passed", F.col("passed") + F.col("warned") + F.col("failed")),
        )
    )
