"""Approximate job log aggregations using mergeable sketches whose size does not grow with the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.query_text import query_shape
from tallyhouse.session import create_small_df
from tallyhouse.sources.inputs import read_input
from tallyhouse.staging.jobs import deduplicate_jobs, get_display_labels

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
HLL_PRECISION = 12
MAX_TRACKED_QUERY_PATTERNS = 20_000


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 slot time per project and resource type, with a rank error of at most 0.05%."""
    group_keys = ["project", "resource_type"]
    jobs_with_slot_time = read_input(spark, data_dir, "job_log").where(
        F.isnotnull("slot_ms")
    )
    quantiles = F.percentile_approx(
        "slot_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_jobs(
            jobs_with_slot_time, *get_display_labels(*group_keys), "slot_ms"
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("jobs"),
            F.max("slot_ms").alias("max_slot_ms"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_table_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's last read time and approximate distinct counts of the principals and queries reading it.

    The HyperLogLog sketches count small sets exactly and large ones with a standard error of 1.6%. Duplicates
    do not affect them, so the log needs no deduplication and only sketches are shuffled.
    """
    columns_by_metric = {"principals": "principal", "queries": "query_text"}
    hashes = [
        F.when(F.isnotnull(column), F.xxhash64(column)).alias(column)
        for column in columns_by_metric.values()
    ]
    return (
        read_input(spark, data_dir, "job_log")
        .select("created_at", "referenced_tables", *hashes)
        .withColumn("table_name", F.explode("referenced_tables"))
        .where(F.isnotnull("table_name"))
        .groupBy("table_name")
        .agg(
            F.max("created_at").alias("last_read_at"),
            *[
                F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_PRECISION)).alias(
                    name
                )
                for name, column in columns_by_metric.items()
            ],
        )
    )


def approx_frequent_queries(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the query patterns (literals and numbers masked) that account for at least `min_share` of all jobs.

    A frequent-items sketch counts pattern hashes to within 0.02% of all jobs, so patterns down to 90% of
    `min_share` may also appear. A second scan fetches the few matching texts, so no other text is shuffled.
    """
    patterns = (
        read_input(spark, data_dir, "job_log")
        .where(F.isnotnull("query_text"))
        .select("job_id", query_shape(F.col("query_text")).alias("shape"))
        .withColumn("item", F.xxhash64("shape"))
    )
    share_threshold = 0.9 * min_share
    max_patterns = int(1 / share_threshold) + 1
    top_k = F.call_function(
        "approx_top_k",
        F.col("item"),
        F.lit(max_patterns),
        F.lit(max(MAX_TRACKED_QUERY_PATTERNS, max_patterns)),
    )
    total_jobs, counts = (
        deduplicate_jobs(patterns, "item").agg(F.count("*"), top_k).first()
    )
    frequent_items = [
        {"item": item, "jobs": count}
        for item, count in counts
        if count >= share_threshold * total_jobs
    ]
    estimates = create_small_df(spark, frequent_items, "item bigint, jobs bigint")
    return (
        patterns.join(F.broadcast(estimates), "item").select("shape", "jobs").distinct()
    )
