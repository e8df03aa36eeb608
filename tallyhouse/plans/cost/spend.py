"""Cost breakdowns by label, model, test, week and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide, total, totals
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
    week_start,
)
from tallyhouse.labels import LABELS
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk, checkpoint_with_metrics
from tallyhouse.staging.jobs import (
    deduplicate_jobs,
    job_date,
    get_label,
    labels,
    get_display_labels,
)
from tallyhouse.staging.runs import deduplicate_results

NODE_LABELS = ("project", "resource_type", "model_name")


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost by table, test or hook (level 3), resource type (2), project (1) and grand total (0)."""
    jobs = deduplicate_jobs(
        read_input(spark, data_dir, "job_log"),
        *get_display_labels(*NODE_LABELS),
        "principal",
        "bytes_billed",
        "slot_ms",
    )
    # Pre-aggregate because the rollup duplicates its input rows for every grouping set.
    costs = jobs.groupBy(*NODE_LABELS, "principal").agg(
        F.count("*").alias("jobs"), *totals("bytes_billed", "slot_ms")
    )
    measures = [
        *totals("jobs"),
        F.count_distinct("principal").alias("principals"),
        *totals("bytes_billed", "slot_ms"),
    ]
    subtotals = costs.groupingSets(
        [NODE_LABELS, NODE_LABELS[:2], NODE_LABELS[:1]], *NODE_LABELS
    ).agg(*measures)
    rollup = subtotals.unionByName(costs.agg(*measures), allowMissingColumns=True)
    return rollup.select(
        sum(F.isnotnull(name).cast("int") for name in NODE_LABELS).alias("level"), "*"
    )


def cost_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data test's total cost, number of failures or warnings, and bytes billed per failure or warning."""
    tests = read_input(spark, data_dir, "run_results").where(
        F.col("resource_type") == "test"
    )
    outcomes = (
        deduplicate_results(tests, "status")
        .groupBy("node_id")
        .agg(
            F.count_if(F.col("status") != "skipped").alias("executions"),
            F.count_if(F.col("status").isin("fail", "warn")).alias("catches"),
        )
    )
    jobs = deduplicate_jobs(
        read_input(spark, data_dir, "job_log"), "bytes_billed", "slot_ms"
    )
    test_jobs = tests.where(F.isnotnull("job_id")).select("node_id", "job_id")
    costs = (
        skew_join(test_jobs.distinct(), jobs, ["job_id"], like=test_jobs)
        .groupBy("node_id")
        .agg(F.count("*").alias("jobs"), *totals("bytes_billed", "slot_ms"))
    )
    bytes_per_detection = safe_divide("bytes_billed", "catches")
    return (
        outcomes.join(costs, "node_id", "left")
        .fillna(0)
        .withColumn("bytes_per_catch", bytes_per_detection)
    )


def model_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bytes billed for each model's builds, post-hooks and tests. Shared tests count in full for each model."""
    nodes = read_input(spark, data_dir, "project_nodes")
    resource_type = F.col("resource_type")
    join_keys = ["project", "model_name"]
    costs = (
        deduplicate_jobs(
            read_input(spark, data_dir, "job_log"),
            *labels(*NODE_LABELS),
            "bytes_billed",
        )
        .groupBy(*join_keys)
        .agg(
            *[
                total("bytes_billed", resource_type == name).alias(name)
                for name in ("model", "post_hook", "test")
            ]
        )
    )
    # Charge each model for jobs labelled with its own name or the name of any test that depends on it.
    charged_to = F.when(resource_type == "model", F.array("node_id")).when(
        resource_type == "test", F.col("depends_on")
    )
    allocations = nodes.select(
        F.explode(charged_to).alias("node_id"),
        *join_keys,
        (resource_type == "model").alias("own"),
    ).distinct()
    is_direct_cost = F.col("own")
    return (
        skew_join(allocations, costs, join_keys, "left")
        .groupBy("node_id")
        .agg(
            F.max(is_direct_cost).alias("is_model"),
            total("model", is_direct_cost).alias("build_bytes"),
            total("post_hook", is_direct_cost).alias("hook_bytes"),
            total("test", ~is_direct_cost).alias("test_bytes"),
        )
        .where("is_model")
        .drop("is_model")
        .withColumn(
            "total_bytes",
            F.col("build_bytes") + F.col("hook_bytes") + F.col("test_bytes"),
        )
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily cost by `missing`, the list of null or empty labels (an empty string if fully labelled)."""
    missing_labels = [
        F.when(F.coalesce(get_label(name), F.lit("")) == "", name) for name in LABELS
    ]
    missing = F.concat_ws(",", *missing_labels).alias("missing")
    return (
        deduplicate_jobs(
            read_input(spark, data_dir, "job_log"), job_date(), missing, "bytes_billed"
        )
        .groupBy("job_date", "missing")
        .agg(F.count("*").alias("jobs"), *totals("bytes_billed"))
        .withColumn(
            "bytes_share",
            safe_divide(
                "bytes_billed",
                F.sum("bytes_billed").over(Window.partitionBy("job_date")),
            ),
        )
    )


def costliest_models_weekly(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return each week's `top_n` models by cost, including hooks, with their share and previous week's cost."""
    model_keys = ["project", "model_name"]
    builds = read_input(spark, data_dir, "job_log").where(
        get_label("resource_type").isin("model", "post_hook")
    )
    weekly_costs = checkpoint_to_disk(
        deduplicate_jobs(
            builds,
            week_start(job_date()).alias("week"),
            *labels(*model_keys),
            "bytes_billed",
        )
        .dropna(subset=model_keys)
        .groupBy("week", *model_keys)
        .agg(*totals("bytes_billed"))
    )
    window = Window.partitionBy(*model_keys).orderBy("week")
    previous_bytes = F.when(
        F.lag("week").over(window) == F.date_sub("week", 7),
        F.lag("bytes_billed").over(window),
    )
    # Spark applies the top-N limit within each task before shuffling a week's rows to a single partition.
    rank = F.row_number().over(
        Window.partitionBy("week").orderBy(F.desc("bytes_billed"), *model_keys)
    )
    top_models = (
        weekly_costs.withColumn("previous_bytes", previous_bytes)
        .withColumn("place", rank)
        .where(F.col("place") <= top_n)
    )
    week_totals = weekly_costs.groupBy("week").agg(
        total("bytes_billed").alias("week_bytes")
    )
    share = safe_divide("bytes_billed", "week_bytes").alias("week_share")
    return top_models.join(week_totals, "week").select(
        "week", "place", *model_keys, "bytes_billed", share, "previous_bytes"
    )


def weekly_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each project's week-over-week cost change into four additive components.

    `from_new` and `from_retired` cover tables, tests and hooks that ran in only one of the two weeks. For the rest,
    `from_volume` is the change in job count at the previous week's average cost, and `from_size` is the residual.
    """
    week = F.col("week")
    job_log = read_input(spark, data_dir, "job_log")
    weekly_costs, week_bounds = checkpoint_with_metrics(
        deduplicate_jobs(
            job_log,
            week_start(job_date()).alias("week"),
            *get_display_labels(*NODE_LABELS),
            "bytes_billed",
        )
        .groupBy("week", *NODE_LABELS)
        .agg(F.count("*").alias("jobs"), *totals("bytes_billed")),
        first=F.min(week),
        last=F.max(week),
    )
    previous_costs = weekly_costs.withColumn("week", F.date_add(week, 7)).toDF(
        "week", *NODE_LABELS, "previous_jobs", "previous_bytes"
    )
    job_count_delta = F.col("jobs") - F.col("previous_jobs")
    return (
        weekly_costs.join(previous_costs, ["week", *NODE_LABELS], "full")
        .where((week > week_bounds["first"]) & (week <= week_bounds["last"]))
        .groupBy("week", "project")
        .agg(
            *totals("bytes_billed", "previous_bytes"),
            total("bytes_billed", F.isnull("previous_jobs")).alias("from_new"),
            (-total("previous_bytes", F.isnull("jobs"))).alias("from_retired"),
            total(job_count_delta * F.expr("previous_bytes div previous_jobs")).alias(
                "from_volume"
            ),
        )
        .withColumn(
            "from_size",
            F.expr(
                "bytes_billed - previous_bytes - from_new - from_retired - from_volume"
            ),
        )
    )


def slot_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate slot usage by clock hour and env, prorating each job's slot time across the hours it ran."""
    timed_jobs = read_input(spark, data_dir, "job_log").where(
        (F.col("ended_at") >= F.col("started_at")) & F.isnotnull("slot_ms")
    )
    jobs = deduplicate_jobs(
        timed_jobs,
        *get_display_labels("env"),
        epoch_micros(F.col("started_at")).alias("start"),
        epoch_micros(F.col("ended_at")).alias("end"),
        "slot_ms",
    )
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    one_hour = F.lit(MICROS_PER_HOUR)
    hour_buckets = F.sequence(
        start - F.pmod(start, one_hour), F.greatest(start, end - 1), one_hour
    )
    overlap = F.least(end, hour + one_hour) - F.greatest(start, hour)
    overlap_fraction = F.coalesce(safe_divide(overlap, end - start), F.lit(1.0))
    return (
        jobs.withColumn("hour", F.explode(hour_buckets))
        .groupBy("hour", "env")
        .agg(
            F.count("*").alias("jobs"),
            F.sum(F.col("slot_ms") * overlap_fraction).alias("slot_ms"),
        )
        .withColumn("hour", from_epoch_micros(hour))
    )
