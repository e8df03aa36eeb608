"""Check observed table reads against the manifest and data test results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total, totals
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.operators.ordered import OrderedGroups, previous_row, running_sum
from tallyhouse.operators.skew import KeySet, skew_join
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.jobs import deduplicate_jobs, is_failed_job, get_label, labels
from tallyhouse.staging.nodes import get_parent_tables
from tallyhouse.staging.runs import deduplicate_runs, join_run_results

NODE_LABELS = ["project", "resource_type", "model_name"]
MATERIALIZED_RESOURCE_TYPES = ("model", "snapshot")
TEST_STATUSES = ("pass", "warn", "fail")


def dependency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find `undeclared` tables read by each model's production jobs, and declared dependencies that are `unused`.

    A model's jobs are those with its labels plus all their descendant statements. Reads are combined from the job
    export and the access audit. A model's own table is excluded, and models without jobs are skipped.
    """
    nodes = read_input(spark, data_dir, "project_nodes")
    job_log = read_input(spark, data_dir, "job_log")
    prod_build_jobs = job_log.where(
        (get_label("env") == "prod")
        & get_label("resource_type").isin(*MATERIALIZED_RESOURCE_TYPES)
    )
    root_jobs = checkpoint_to_disk(
        deduplicate_jobs(prod_build_jobs, *labels(*NODE_LABELS)).withColumnRenamed(
            "job_id", "node"
        )
    )
    job_edges = (
        job_log.select("parent_job_id", "job_id")
        .dropna()
        .distinct()
        .toDF("node", "next_node")
    )
    jobs = find_reachable_nodes(root_jobs, job_edges).select(
        *NODE_LABELS, F.col("node").alias("job_id")
    )

    referenced_tables = job_log.select(
        "job_id", F.explode("referenced_tables").alias("table_name")
    )
    reads = referenced_tables.union(
        read_input(spark, data_dir, "job_reads").select("job_id", "table_name")
    )
    observed_deps = (
        skew_join(
            reads.distinct(),
            jobs.join(deduplicate_jobs(job_log, "created_at"), "job_id"),
            ["job_id"],
            like=reads,
        )
        .groupBy(*NODE_LABELS, "table_name")
        .agg(F.count("*").alias("jobs"), F.max("created_at").alias("last_read_at"))
    )
    built_nodes = nodes.select(
        "node_id", *NODE_LABELS, F.col("table_name").alias("own_table")
    )
    built_nodes = checkpoint_to_disk(
        skew_join(
            built_nodes,
            root_jobs.select(*NODE_LABELS).distinct(),
            NODE_LABELS,
            "left_semi",
        )
    )
    sources = read_input(spark, data_dir, "project_sources").select(
        F.explode("used_by"), "table_name"
    )
    declared_deps = skew_join(
        get_parent_tables(nodes, nodes).union(sources), built_nodes, ["node_id"]
    )
    all_deps = skew_join(
        checkpoint_to_disk(observed_deps), built_nodes, NODE_LABELS
    ).unionByName(declared_deps, allowMissingColumns=True)

    drift = F.when(F.count("jobs") == 0, "unused").when(
        F.count("jobs") == F.count("*"), "undeclared"
    )
    return (
        all_deps.where(
            F.isnotnull("table_name")
            & ~F.col("table_name").eqNullSafe(F.col("own_table"))
        )
        .groupBy("node_id", "table_name")
        .agg(
            drift.alias("drift"),
            *totals("jobs"),
            F.max("last_read_at").alias("last_read_at")
        )
        .where(F.isnotnull("drift"))
    )


def failing_table_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and cost of each principal's reads of a production table while a data test on it was failing.

    A test is failing from a `fail` result until its next `pass` or `warn`. Failed jobs and test jobs are excluded.
    Each table's reads and status transitions are merged into one timeline, which avoids joining reads to tests.
    """
    nodes = read_input(spark, data_dir, "project_nodes")
    job_log = read_input(spark, data_dir, "job_log")
    transitions = _get_test_status_transitions(
        read_input(spark, data_dir, "build_runs"),
        read_input(spark, data_dir, "run_results"),
    )
    tested_tables = get_parent_tables(
        nodes.join(transitions.select("node_id").distinct(), "node_id"), nodes
    )
    failure_deltas = checkpoint_to_disk(
        skew_join(transitions, tested_tables.distinct(), ["node_id"])
        .groupBy("table_name", F.col("ended_at").alias("at"))
        .agg(total("step").alias("step"))
    )
    reader_jobs = job_log.where(
        ~is_failed_job() & ~get_label("resource_type").eqNullSafe("test")
    )
    reads = reader_jobs.withColumns(
        {"table_name": F.explode("referenced_tables"), "at": F.col("created_at")}
    )
    reads = deduplicate_jobs(
        KeySet.of(failure_deltas, ["table_name"]).narrow(reads),
        "table_name",
        "at",
        "principal",
        "bytes_billed",
    )

    # Transitions have a null job ID, so they sort before reads with the same timestamp.
    events = checkpoint_to_disk(
        failure_deltas.unionByName(reads, allowMissingColumns=True)
    )
    timeline = OrderedGroups.of(events, ["table_name"], ["at", "job_id"]).with_columns(
        failing=running_sum(F.col("step"))
    )
    time_bounds = F.min("at").alias("first_at"), F.max("at").alias("last_at")
    return (
        timeline.rows.where(F.isnotnull("job_id") & (F.col("failing") > 0))
        .groupBy("table_name", "principal")
        .agg(F.count("*").alias("jobs"), *totals("bytes_billed"), *time_bounds)
    )


def _get_test_status_transitions(
    build_runs: DataFrame, run_results: DataFrame
) -> DataFrame:
    """Return each time (`ended_at`) a production test started failing (`step` 1) or stopped failing (`step` -1)."""
    is_completed_test = (
        (F.col("resource_type") == "test")
        & F.col("status").isin(*TEST_STATUSES)
        & F.isnotnull("ended_at")
    )
    failure_flag = (F.col("status") == "fail").cast("int").alias("fails")
    test_results = run_results.where(is_completed_test)
    prod_results = join_run_results(
        deduplicate_runs(build_runs.where(F.col("env") == "prod")),
        test_results,
        "ended_at",
        failure_flag,
    )
    ordered = OrderedGroups.of(
        prod_results, ["node_id"], ["ended_at", "run_id"], like=test_results
    )
    delta = (F.col("fails") - F.coalesce("before.fails", F.lit(0))).alias("step")
    failure_deltas = ordered.with_columns(before=previous_row("fails")).rows.select(
        "node_id", "ended_at", delta
    )
    return checkpoint_to_disk(failure_deltas.where(F.col("step") != 0))
