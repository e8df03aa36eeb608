"""Streaming jobs that maintain cost metrics and budget alerts from job exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import totals
from tallyhouse.functions.times import hour_start
from tallyhouse.operators.increments import append_missing
from tallyhouse.operators.lookup import read_candidate_rows
from tallyhouse.operators.merge import MergeSpec, merge_into
from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.operators.reconcile import replace_groups
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import stream_input
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.jobs import (
    deduplicate_jobs,
    is_failed_job,
    job_date,
    get_label,
    get_display_labels,
)
from tallyhouse.streaming.runner import process_available_batches, insert_new_records

COST_COLUMNS = ("bytes_billed", "slot_ms")
RESULT_COLUMNS = ("run_id", "node_id", "job_id", "resource_type", "status")
DAILY_BUDGET_BYTES = 20_000_000_000


def stream_job_cost_hourly(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate cost by hour, project and resource type. Each job counts once, in its creation hour, even if late."""
    exports = stream_input(spark, data_dir, "job_log").select(
        "job_id", "created_at", "labels", "error_reason", *COST_COLUMNS
    )
    return process_available_batches(
        Dataset(spark, warehouse), "hourly_cost", exports, update_hourly_cost
    ).drop("job_date")


def update_hourly_cost(dataset: Dataset, exports: DataFrame) -> None:
    """Store a micro-batch of jobs, then recompute the hourly aggregates for the affected dates."""
    daily_layout = Layout.by_date("job_date")
    state_table = dataset.table("hourly_jobs", daily_layout)
    hour = hour_start(F.col("created_at")).alias("hour")
    jobs = deduplicate_jobs(
        exports,
        job_date(),
        hour,
        *get_display_labels("project", "resource_type"),
        is_failed_job(),
        *COST_COLUMNS,
    )
    _, affected_dates = insert_new_records(state_table, jobs, ["job_id"])
    hourly_costs = (
        state_table.read(affected_dates)
        .groupBy("job_date", "hour", "project", "resource_type")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if("failed").alias("failed_jobs"),
            *totals(*COST_COLUMNS),
        )
    )
    dataset.table("hourly_cost", daily_layout).replace(hourly_costs, affected_dates)


def stream_job_attribution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append each result with the cost of its job as soon as both have arrived, in either order."""
    results = (
        stream_input(spark, data_dir, "run_results")
        .where(F.isnotnull("job_id"))
        .select(*RESULT_COLUMNS)
    )
    jobs = stream_input(spark, data_dir, "job_log").select("job_id", *COST_COLUMNS)
    combined_stream = results.unionByName(jobs, allowMissingColumns=True)
    return process_available_batches(
        Dataset(spark, warehouse), "result_costs", combined_stream, match_results
    )


def match_results(dataset: Dataset, arrivals: DataFrame) -> None:
    """Store a micro-batch's jobs, then join new and pending results to job costs. Job rows have a null `run_id`.

    All three tables are range-partitioned by job ID, so a batch reads and writes only the ranges containing its jobs.
    Matches are written before being deleted from `waiting_results`, so an interruption in between loses no data.
    """
    is_result = F.isnotnull("run_id")
    result_key = ["job_id", "run_id", "node_id"]
    jobs_table = dataset.table("job_costs")
    jobs_table.layout = jobs_table.layout or Layout.by_key(arrivals, ["job_id"])
    append_missing(
        jobs_table,
        deduplicate_jobs(arrivals.where(~is_result), *COST_COLUMNS),
        ["job_id"],
    )

    pending_table = dataset.table("waiting_results", jobs_table.layout)
    results = arrivals.where(is_result).select(*RESULT_COLUMNS)
    if pending_table.exists:
        results = results.unionByName(
            read_candidate_rows(pending_table, arrivals.where(~is_result), ["job_id"])
        )
    costs = read_candidate_rows(jobs_table, results, ["job_id"]).withColumn(
        "matched", F.lit(True)
    )
    joined_df = checkpoint_to_disk(
        skew_join(results.distinct(), costs, ["job_id"], "left", like=results)
    )

    matched_df = joined_df.where("matched").select(*RESULT_COLUMNS, *COST_COLUMNS)
    append_missing(
        dataset.table("result_costs", jobs_table.layout), matched_df, result_key
    )
    merge_spec = MergeSpec(result_key, skip_unchanged=True, delete_column="matched")
    merge_into(pending_table, joined_df.select(*RESULT_COLUMNS, "matched"), merge_spec)


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    budget_bytes: int = DAILY_BUDGET_BYTES,
) -> DataFrame:
    """Maintain one alert per project and day that exceeded the budget, identifying the first job to cross it."""
    exports = stream_input(spark, data_dir, "job_log").select(
        "job_id", "created_at", "labels", "bytes_billed"
    )
    update_fn = partial(update_budget_alerts, budget_bytes=budget_bytes)
    return process_available_batches(
        Dataset(spark, warehouse), "budget_alerts", exports, update_fn
    )


def update_budget_alerts(
    dataset: Dataset, exports: DataFrame, budget_bytes: int
) -> None:
    """Store a micro-batch of jobs and recompute alerts for its projects and dates, since late jobs can change them."""
    group_keys = ["project", "job_date"]
    state_table = dataset.table("project_jobs", Layout.by_date("job_date"))
    cost = F.coalesce("bytes_billed", F.lit(0)).alias("bytes")
    batch_df = deduplicate_jobs(
        exports, get_label("project"), job_date(), "created_at", cost
    ).where(F.isnotnull("project"))
    batch_df, affected_dates = insert_new_records(state_table, batch_df, ["job_id"])

    affected_groups = batch_df.select(*group_keys).distinct()
    jobs = state_table.read(affected_dates)
    # Only sort jobs in groups whose charges, excluding credits, exceed the budget.
    candidate_groups = checkpoint_to_disk(
        jobs.groupBy(*group_keys)
        .agg(
            F.sum("bytes").alias("day_bytes"),
            F.sum(F.greatest("bytes", F.lit(0))).alias("charges"),
        )
        .where(F.col("charges") > budget_bytes)
        .join(affected_groups, group_keys)
    )
    ordered = OrderedGroups.of(
        skew_join(jobs, candidate_groups, group_keys),
        group_keys,
        ["created_at", "job_id"],
        like=jobs,
    )
    alerts = (
        ordered.with_columns(so_far=running_sum(F.col("bytes")))
        .rows.where(F.col("so_far") > budget_bytes)
        .groupBy(*group_keys, "day_bytes")
        .agg(F.min(F.struct("created_at", "job_id")).alias("first"))
        .select(
            *group_keys,
            "first.job_id",
            F.col("first.created_at").alias("crossed_at"),
            "day_bytes",
        )
    )
    replace_groups(
        dataset.table("budget_alerts", Layout.by_week("job_date")),
        alerts,
        group_keys,
        affected_groups,
    )
