"""Attribute warehouse jobs to the runs, nodes and scripts that issued them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total, totals
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.graph import nearest_marked_ancestor
from tallyhouse.operators.intervals import enclosing_intervals
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.jobs import deduplicate_jobs, get_label, labels
from tallyhouse.staging.runs import deduplicate_runs, get_main_job_ids, join_run_results
from tallyhouse.staging.scripts import ScriptCosts

RUN_METRICS = ("jobs", "bytes_billed", "slot_ms")


def job_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each job to a run result, or classify it as a statement, hook, unreported or ad hoc job."""
    fallback_origin = (
        F.when(F.isnotnull("parent_job_id"), "statement")
        .when(get_label("resource_type") == "post_hook", "hook")
        .when(get_label("model_name").isNotNull(), "unreported")
        .otherwise("ad_hoc")
    )
    jobs = deduplicate_jobs(
        read_input(spark, data_dir, "job_log"),
        fallback_origin.alias("otherwise"),
        get_label("model_name"),
        "bytes_billed",
    )
    issuers = (
        read_input(spark, data_dir, "run_results")
        .groupBy("job_id")
        .agg(F.min(F.struct("run_id", "node_id")).alias("issuer"))
    )
    origin = F.when(F.isnotnull("issuer"), "node").otherwise(F.col("otherwise"))
    return jobs.join(issuers, "job_id", "left").select(
        "job_id", origin.alias("origin"), "issuer.*", "model_name", "bytes_billed"
    )


def unreported_job_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cost of labelled top-level jobs, such as post-hooks, that no run result references."""
    node_labels = ["project", "resource_type", "model_name"]
    labelled_jobs = read_input(spark, data_dir, "job_log").where(
        F.isnull("parent_job_id") & get_label("model_name").isNotNull()
    )
    return (
        deduplicate_jobs(
            labelled_jobs,
            *labels(*node_labels),
            "created_at",
            "bytes_billed",
            "slot_ms",
        )
        .join(
            get_main_job_ids(read_input(spark, data_dir, "run_results")),
            "job_id",
            "left_anti",
        )
        .groupBy(*node_labels)
        .agg(
            F.count("*").alias("jobs"),
            *totals("bytes_billed", "slot_ms"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def hook_run_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each post-hook job to the run result for its project, env and model that spans its creation time.

    `candidates` counts the matching results. If there are several, the most recently started one is used.
    """
    join_keys = ["project", "env", "model_name"]
    hook_jobs = read_input(spark, data_dir, "job_log").where(
        get_label("resource_type") == "post_hook"
    )
    hooks = deduplicate_jobs(
        hook_jobs, *labels(*join_keys), "created_at", "bytes_billed"
    )
    runs = deduplicate_runs(read_input(spark, data_dir, "build_runs"), "project", "env")
    results = join_run_results(
        runs,
        read_input(spark, data_dir, "run_results"),
        "model_name",
        "started_at",
        "ended_at",
    )
    latest_first = F.struct(
        (-epoch_micros(F.col("started_at"))).alias("age"), "run_id", "node_id"
    )
    attributed_hooks = enclosing_intervals(
        hooks, results, join_keys, "created_at", "started_at", "ended_at", latest_first
    )
    return attributed_hooks.select(
        "job_id",
        F.col("enclosing").alias("candidates"),
        "best.run_id",
        "best.node_id",
        "bytes_billed",
    )


def label_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled statement the project and model of its nearest labelled ancestor script, if any."""
    label_names = ["project", "model_name"]
    is_labelled = F.isnotnull("project") & F.isnotnull("model_name")
    jobs = checkpoint_to_disk(
        deduplicate_jobs(
            read_input(spark, data_dir, "job_log"),
            "parent_job_id",
            *labels(*label_names),
            "bytes_billed",
        ).select(
            F.col("job_id").alias("node"),
            F.when(~is_labelled, F.col("parent_job_id")).alias("parent"),
            is_labelled.alias("marked"),
            *label_names,
            "bytes_billed",
        )
    )
    ancestor_labels = jobs.where("marked").select(
        F.col("node").alias("ancestor"), *label_names
    )
    return skew_join(
        nearest_marked_ancestor(jobs.drop(*label_names)),
        ancestor_labels,
        ["ancestor"],
        "left",
    ).select(
        F.col("node").alias("job_id"),
        F.col("ancestor").alias("source_job_id"),
        "steps",
        *label_names,
        "bytes_billed",
    )


def cost_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cost from the jobs its results reference, including all nested statements.

    Costs are pre-aggregated per referenced job before the join to runs, so a large script is
    processed only once however many runs reference it.
    """
    results = read_input(spark, data_dir, "run_results")
    script_costs = ScriptCosts.of(
        read_input(spark, data_dir, "job_log"), results, ["bytes_billed", "slot_ms"]
    )
    main_jobs = results.where(F.isnotnull("job_id")).select(
        "run_id", F.col("job_id").alias("node")
    )
    costs = (
        skew_join(
            _flag_top_level_jobs(main_jobs.distinct(), script_costs.above),
            script_costs.sums,
            ["node"],
            like=main_jobs,
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("main_jobs"),
            *[total(name, F.col("outermost")).alias(name) for name in RUN_METRICS],
        )
    )
    runs = deduplicate_runs(read_input(spark, data_dir, "build_runs"), "project", "env")
    return runs.join(costs, "run_id", "left").fillna(0, ["main_jobs", *RUN_METRICS])


def _flag_top_level_jobs(
    main_jobs: DataFrame, ancestors: DataFrame | None
) -> DataFrame:
    """Flag jobs with no ancestor in the same run. Only these count towards its total, to avoid double counting."""
    if ancestors is None:
        return main_jobs.withColumn("outermost", F.lit(True))
    node, ancestor = F.col("node"), F.col("outer")
    # Jobs in a cycle are all ancestors of each other, so use the smallest ID as the representative.
    cyclic_jobs = ancestors.where(node == ancestor).select(
        "node", F.lit(True).alias("loops")
    )
    acyclic_ancestors = ancestors.join(cyclic_jobs, "node", "left").where(
        F.isnull("loops") | (ancestor < node)
    )
    nested_jobs = (
        skew_join(main_jobs, acyclic_ancestors, ["node"])
        .join(main_jobs.toDF("run_id", "outer"), ["run_id", "outer"], "left_semi")
        .select("run_id", "node", F.lit(False).alias("outermost"))
        .distinct()
    )
    return main_jobs.join(nested_jobs, ["run_id", "node"], "left").fillna(
        {"outermost": True}
    )
