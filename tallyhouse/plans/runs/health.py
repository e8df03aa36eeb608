"""Track node and test health over time. Results are ordered by run start time, then by run id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.runs import SUCCESS_STATUSES, deduplicate_runs, join_run_results

RUN_ORDER = ("started_at", "run_id")


def node_current_state(
    spark: SparkSession, data_dir: str, env: str = "prod"
) -> DataFrame:
    """Return each node's latest result in `env`, its last success time, and the number of results since then."""
    runs = deduplicate_runs(
        read_input(spark, data_dir, "build_runs").where(F.col("env") == env),
        "started_at",
    )
    run_results = read_input(spark, data_dir, "run_results")
    ordered = OrderedGroups.of(
        join_run_results(runs, run_results, "status"),
        ["node_id"],
        RUN_ORDER,
        like=run_results,
    )
    with_row_number = ordered.with_columns(number=running_sum(F.lit(1)))
    success_row_number = F.when(
        F.col("status").isin(*SUCCESS_STATUSES), F.col("number")
    )
    states = with_row_number.rows.groupBy("node_id").agg(
        F.count("*").alias("results"),
        F.max_by("run_id", "number").alias("last_run_id"),
        F.max_by("status", "number").alias("last_status"),
        F.max_by("started_at", success_row_number).alias("last_good_at"),
        (F.count("*") - F.coalesce(F.max(success_row_number), F.lit(0))).alias(
            "results_since_good"
        ),
    )
    nodes = read_input(spark, data_dir, "project_nodes").select("node_id")
    return nodes.join(states, "node_id", "left").fillna(
        0, ["results", "results_since_good"]
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive warnings and failures into incidents per test and env, each resolved by the next pass."""
    status = F.col("status")
    test_results = read_input(spark, data_dir, "run_results").where(
        (F.col("resource_type") == "test") & status.isin("pass", "warn", "fail")
    )
    runs = deduplicate_runs(
        read_input(spark, data_dir, "build_runs"), "env", "started_at"
    )
    results = checkpoint_to_disk(
        join_run_results(
            runs, test_results, (status == "pass").alias("passed"), "failures"
        )
    )
    passed = F.col("passed")
    ordered = OrderedGroups.of(results, ["node_id", "env"], RUN_ORDER)
    with_pass_count = ordered.with_columns(passes=running_sum(passed.cast("int")))
    # Gaps and islands: a streak and the pass that resolves it have the same number of preceding passes.
    return (
        with_pass_count.rows.groupBy(
            "node_id", "env", F.col("passes") - passed.cast("int")
        )
        .agg(
            F.min(F.struct(*RUN_ORDER)).alias("first"),
            F.count_if(~passed).alias("results"),
            F.max(F.when(~passed, F.col("failures"))).alias("max_failures"),
            F.max(F.when(passed, F.col("started_at"))).alias("resolved_at"),
        )
        .where(F.col("results") > 0)
        .select(
            "node_id",
            F.col("first.run_id").alias("first_run_id"),
            "env",
            F.col("first.started_at").alias("opened_at"),
            "results",
            "max_failures",
            "resolved_at",
        )
    )
