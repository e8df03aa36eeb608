"""Wasted cost and cost anomaly reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide, total, totals
from tallyhouse.sources.inputs import read_input
from tallyhouse.staging.jobs import (
    deduplicate_jobs,
    is_failed_job,
    job_date,
    labels,
    get_display_labels,
)
from tallyhouse.staging.runs import is_noop_build, get_main_job_ids


def wasted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's slot time spent on failed jobs and idle jobs (table builds that changed no rows)."""
    noop_builds = read_input(spark, data_dir, "run_results").where(is_noop_build())
    idle_job_ids = get_main_job_ids(noop_builds).withColumn("flag", F.lit(True))
    jobs = deduplicate_jobs(
        read_input(spark, data_dir, "job_log"),
        "parent_job_id",
        *get_display_labels("project"),
        is_failed_job(),
        "slot_ms"
    )
    # Pre-aggregate each script's statements before joining on the parent job.
    totals_by_parent = (
        jobs.join(idle_job_ids.toDF("job_id", "idle_itself"), "job_id", "left")
        .groupBy("project", "failed", "idle_itself", "parent_job_id")
        .agg(F.count("*").alias("jobs"), *totals("slot_ms"))
    )
    is_failed = F.col("failed")
    is_idle = ~is_failed & F.coalesce("idle_itself", "idle_parent")
    return (
        totals_by_parent.join(
            idle_job_ids.toDF("parent_job_id", "idle_parent"), "parent_job_id", "left"
        )
        .groupBy("project")
        .agg(
            total("jobs").alias("jobs"),
            total("jobs", is_failed).alias("failed_jobs"),
            total("jobs", is_idle).alias("idle_jobs"),
            total("slot_ms").alias("total_slot_ms"),
            total("slot_ms", is_failed).alias("failed_slot_ms"),
            total("slot_ms", is_idle).alias("idle_slot_ms"),
        )
        .withColumn(
            "wasted_share",
            safe_divide(
                F.col("failed_slot_ms") + F.col("idle_slot_ms"), "total_slot_ms"
            ),
        )
    )


def cost_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 7,
    mad_threshold: float = 5,
    ratio_threshold: float = 2,
) -> DataFrame:
    """Return the days on which a model or test cost far more than its daily median.

    The cost must be more than `mad_threshold` median absolute deviations (MAD) above the median, and more than
    `ratio_threshold` times the median. MAD is used because it is robust to the spikes themselves. Each series
    has one value per day, so an exact median is cheap regardless of job count.
    """
    model_keys = ["project", "model_name"]
    model_window = Window.partitionBy(*model_keys)
    cost = F.col("bytes_billed")
    median = F.col("median_bytes")
    return (
        deduplicate_jobs(
            read_input(spark, data_dir, "job_log"),
            *labels(*model_keys),
            job_date(),
            "bytes_billed"
        )
        .dropna(subset=model_keys)
        .groupBy(*model_keys, "job_date")
        .agg(*totals("bytes_billed"))
        .withColumns(
            {
                "days": F.count("*").over(model_window),
                "median_bytes": F.median(cost).over(model_window),
            }
        )
        .where(F.col("days") >= min_days)
        .withColumn("mad_bytes", F.median(F.abs(cost - median)).over(model_window))
        .where(
            (cost > median + mad_threshold * F.col("mad_bytes"))
            & (cost > ratio_threshold * median)
        )
        .drop("days")
    )
