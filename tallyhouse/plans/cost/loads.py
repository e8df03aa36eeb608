"""Load raw job exports and event logs into cost tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import totals
from tallyhouse.labels import LABELS, UNLABELLED
from tallyhouse.operators.increments import append_missing, plan_daily_loads
from tallyhouse.operators.skew import repartition_by_key
from tallyhouse.session import run_concurrently, union_all
from tallyhouse.sources import event_log, scratch
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layout import Layout
from tallyhouse.staging.jobs import (
    deduplicate_jobs,
    is_failed_job,
    job_date,
    labels,
    get_display_labels,
)


def job_log_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the job export into a table with one row per job and the five labels as columns.

    Reads only new export files, including late arrivals. Each job is appended once, partitioned by creation date.
    """
    jobs = Dataset(spark, warehouse).table("jobs", Layout.by_date("job_date"))
    for increment in plan_daily_loads(
        jobs, read_input(spark, data_dir, "job_log"), "exported_at"
    ):
        deduplicated = deduplicate_jobs(
            increment.rows,
            job_date(),
            *labels(*LABELS),
            is_failed_job(),
            "bytes_billed",
            "slot_ms"
        )
        append_missing(jobs, deduplicated, ["job_id", "job_date"])
        jobs.set_marks(increment.marks)
    return jobs.read()


def feed_cost(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the reporting feed of daily cost by the five labels. Includes unlabelled jobs so totals reconcile."""
    dataset = Dataset(spark, warehouse)
    with scratch.temporary():
        return dataset.save(
            "feed_cost", build_cost_feed(read_input(spark, data_dir, "job_log"))
        )


def build_cost_feed(job_log: DataFrame) -> DataFrame:
    """Aggregate job counts and costs by date and labels for the `feed_cost` table."""
    cost_columns = ["bytes_billed", "slot_ms"]
    # Checkpoint because label extraction is expensive and repartitioning scans the result up to three times.
    jobs = scratch.checkpoint_to_disk(
        job_log.select(
            "job_id",
            job_date(),
            *get_display_labels(*LABELS),
            is_failed_job(),
            "cache_hit",
            *cost_columns
        )
    )
    measures = [
        F.count("*").alias("jobs"),
        F.count_if("failed").alias("failed_jobs"),
        F.count_if("cache_hit").alias("cached_jobs"),
        *totals(*cost_columns),
    ]
    return union_all(
        deduplicate_jobs(subset, *subset.drop("job_id").columns)
        .groupBy("job_date", *LABELS)
        .agg(*measures)
        for subset in repartition_by_key(jobs, ["job_date", "project"])
    )


def update_cost_feed(
    feed: DataFrame, job_log: DataFrame, watermark: Column
) -> DataFrame:
    """Incrementally update `feed`, the output of `build_cost_feed` for jobs exported before `watermark`.

    Job dates affected by any other export are fully recomputed, so a job exported before and after counts once.
    """
    new_exports = job_log.where(
        F.isnull("exported_at") | (F.col("exported_at") >= watermark)
    )
    affected_days = new_exports.agg(F.collect_set(F.unix_date(job_date()))).first()[0]

    def is_affected(day: Column) -> Column:
        return day.isNull() | F.unix_date(day).isin(affected_days)

    return feed.where(~is_affected(F.col("job_date"))).unionByName(
        build_cost_feed(job_log.where(is_affected(job_date())))
    )


def event_log_cost(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Aggregate jobs, tasks, CPU, time and bytes per labelled table, test and hook from build event logs.

    Reads the logs in `log_dir` (rolling and compressed, or plain) if given, otherwise the lines in the
    `event_log_lines` input table.
    """
    lines = (
        event_log.read_logs(spark, log_dir)
        if log_dir
        else read_input(spark, data_dir, "event_log_lines")
    )
    node_labels = ["project", "resource_type", "model_name"]
    return (
        load_event_logs(Dataset(spark, warehouse), lines)
        .fillna(UNLABELLED, node_labels)
        .groupBy(*node_labels)
        .agg(F.count("job_id").alias("jobs"), *totals("tasks", *event_log.TASK_METRICS))
    )


def load_event_logs(dataset: Dataset, lines: DataFrame) -> DataFrame:
    """Overwrite `spark_job_costs` with the cost of each application's jobs and return the table.

    Malformed lines are written to `event_log_quarantine`.
    """
    with scratch.temporary():
        # Checkpoint because parsing is expensive and three downstream steps reuse the few parsed columns.
        events = scratch.checkpoint_to_disk(event_log.parse_events(lines))
        malformed_lines = events.select(
            "log_file", "position.*", "unreadable_line"
        ).where(F.isnotnull("unreadable_line"))
        jobs, _ = run_concurrently(
            dataset.spark,
            partial(
                dataset.save, "spark_job_costs", event_log.aggregate_job_costs(events)
            ),
            partial(dataset.save, "event_log_quarantine", malformed_lines),
        )
    return jobs
