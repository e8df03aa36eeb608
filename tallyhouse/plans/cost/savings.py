"""Potential and actual savings from skipping unchanged rows, full refreshes and entire nodes.

Unless stated otherwise, a run result's cost includes the job it references and all nested statements.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide, total, totals
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk, checkpoint_with_metrics
from tallyhouse.staging.jobs import deduplicate_jobs
from tallyhouse.staging.nodes import requires_full_refresh, get_dependency_edges
from tallyhouse.staging.runs import (
    is_noop_build,
    deduplicate_results,
    deduplicate_runs,
    join_run_results,
)
from tallyhouse.staging.scripts import ScriptCosts

MERGE_STRATEGIES = {"plain": "merge", "aware": "merge_when_changed"}
INCREMENTAL_STRATEGIES = (*MERGE_STRATEGIES.values(), "replace_partitions")


def merge_opt_in_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average rows updated and slot time for tables that ran with both merge strategies in production.

    Slot time covers only the merge itself: the referenced job and its direct child statements.
    """
    costs = _sum_direct_costs(read_input(spark, data_dir, "job_log"), "slot_ms")
    return _average_merge_metrics(spark, data_dir, costs).where(
        (F.col("plain_runs") > 0) & (F.col("aware_runs") > 0)
    )


def merge_opt_in_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total slot time that `merge_when_changed` would have saved for tables still using plain merge.

    The savings ratio comes from tables that have already switched. If there are none, the estimate is null.
    """
    has_switched = F.isnotnull("plain_slot_ms") & F.isnotnull("aware_slot_ms")
    savings_ratio = 1 - safe_divide(
        total("aware_slot_ms", has_switched), total("plain_slot_ms", has_switched)
    )
    costs = _sum_recursive_costs(spark, data_dir, "slot_ms")
    averages, metrics = checkpoint_with_metrics(
        _average_merge_metrics(spark, data_dir, costs), saved_share=savings_ratio
    )
    plain_merge_nodes = read_input(spark, data_dir, "project_nodes").where(
        F.col("strategy") == MERGE_STRATEGIES["plain"]
    )
    expected_saving = (
        F.col("plain_runs") * F.col("plain_slot_ms") * metrics["saved_share"]
    )
    return (
        averages.where(F.col("plain_runs") > 0)
        .join(plain_merge_nodes, "node_id", "left_semi")
        .select(
            "node_id",
            "plain_runs",
            "plain_rows",
            "plain_slot_ms",
            expected_saving.alias("expected_saving_ms"),
        )
    )


def full_refresh_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average production cost of full refreshes and incremental runs for each incremental table.

    `awaits_refresh` flags tables that will incur the full refresh cost because their collation has changed.
    """
    costs = _sum_recursive_costs(spark, data_dir, "bytes_billed")
    results = _get_production_builds(
        spark, data_dir, F.col("strategy").isin(*INCREMENTAL_STRATEGIES), costs
    )
    is_full_refresh = F.col("full_refresh")
    cost = F.col("bytes_billed")
    averages = results.groupBy("node_id").agg(
        F.count_if(is_full_refresh).alias("refreshes"),
        F.avg(F.when(is_full_refresh, cost)).alias("refresh_bytes"),
        F.avg(F.when(~is_full_refresh, cost)).alias("incremental_bytes"),
    )
    return (
        read_input(spark, data_dir, "project_nodes")
        .where(F.col("strategy").isin(*INCREMENTAL_STRATEGIES))
        .select("node_id", requires_full_refresh().alias("awaits_refresh"))
        .join(averages, "node_id", "left")
        .fillna(0, ["refreshes"])
        .withColumn("refresh_factor", safe_divide("refresh_bytes", "incremental_bytes"))
    )


def needless_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and cost of each node's executions in runs where every parent ran without changing any rows."""
    results = read_input(spark, data_dir, "run_results")
    executed = results.where(F.col("status") != "skipped")
    edges = get_dependency_edges(read_input(spark, data_dir, "project_nodes"))
    dependencies = checkpoint_to_disk(
        skew_join(
            deduplicate_results(executed, "job_id"), edges, ["node_id"], like=executed
        )
    )
    noop_builds = deduplicate_results(results.where(is_noop_build()), F.lit(True)).toDF(
        "run_id", "parent_id", "idle"
    )
    reruns = (
        skew_join(dependencies, noop_builds, ["run_id", "parent_id"], "left")
        .groupBy("run_id", "node_id", "job_id")
        .agg(F.bool_and(F.isnotnull("idle")).alias("needless"))
        .where("needless")
    )
    costs = _sum_recursive_costs(spark, data_dir, "bytes_billed", "slot_ms")
    return (
        skew_join(reruns, costs, ["job_id"], "left", like=executed)
        .groupBy("node_id")
        .agg(F.count("*").alias("reruns"), *totals("bytes_billed", "slot_ms"))
    )


def _average_merge_metrics(
    spark: SparkSession, data_dir: str, costs: DataFrame
) -> DataFrame:
    """Return the incremental run count, average rows updated and average slot time per table and merge strategy."""
    merges = _get_production_builds(
        spark, data_dir, F.col("strategy").isin(*MERGE_STRATEGIES.values()), costs
    )
    measures = {
        "runs": (F.count, "run_id"),
        "rows": (F.avg, "rows_updated"),
        "slot_ms": (F.avg, "slot_ms"),
    }
    aggregations = [
        agg_func(F.when(F.col("strategy") == strategy, F.col(column))).alias(
            f"{prefix}_{measure}"
        )
        for measure, (agg_func, column) in measures.items()
        for prefix, strategy in MERGE_STRATEGIES.items()
    ]
    return merges.where(~F.col("full_refresh")).groupBy("node_id").agg(*aggregations)


def _get_production_builds(
    spark: SparkSession, data_dir: str, condition: Column, costs: DataFrame
) -> DataFrame:
    """Return successful production results matching `condition`, with their cost and the run's `full_refresh` flag."""
    builds = read_input(spark, data_dir, "run_results").where(
        (F.col("status") == "success") & condition
    )
    production_runs = read_input(spark, data_dir, "build_runs").where(
        F.col("env") == "prod"
    )
    runs = deduplicate_runs(
        production_runs, F.col("full_refresh").eqNullSafe(True).alias("full_refresh")
    )
    results = join_run_results(runs, builds, "strategy", "job_id", "rows_updated")
    return skew_join(results, costs, ["job_id"], "left", like=builds)


def _sum_recursive_costs(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Sum `measures` over each referenced `job_id` and all its descendants. Sums with no values are null."""
    job_log = read_input(spark, data_dir, "job_log")
    results = read_input(spark, data_dir, "run_results")
    return ScriptCosts.of(job_log, results, measures).sums.select(
        F.col("node").alias("job_id"), *measures
    )


def _sum_direct_costs(job_log: DataFrame, *measures: str) -> DataFrame:
    """Sum `measures` over each `job_id` and its direct child statements. Sums with no values are null."""
    return (
        deduplicate_jobs(job_log, "parent_job_id", *measures)
        .select(
            F.explode(F.array_distinct(F.array("job_id", "parent_job_id"))).alias(
                "job_id"
            ),
            *measures,
        )
        .groupBy("job_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
