"""Usage reports covering unread tables, chargeback to readers and repeated queries.

A job's reads are its referenced tables, excluding its own destination. Tests and hooks are table maintenance,
so they do not count as reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total, totals
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.jobs import deduplicate_jobs, job_date, get_label


def unread_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write cost of tables that have no reads outside their own builds, tests and hooks."""
    job_log = read_input(spark, data_dir, "job_log")
    return _aggregate_table_writes(job_log).join(
        _get_table_reads(job_log).select("table_name").distinct(),
        "table_name",
        "left_anti",
    )


def table_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each table's write cost to the principals that read it, in proportion to their read counts.

    These charges plus the unallocated cost in `unread_tables` equal the total write cost.
    """
    job_log = read_input(spark, data_dir, "job_log")
    reads = deduplicate_jobs(_get_table_reads(job_log), "table_name", "principal")
    read_counts = checkpoint_to_disk(
        reads.groupBy("table_name", "principal").agg(F.count("*").alias("reads"))
    )
    unit_costs = (
        _aggregate_table_writes(job_log)
        .join(read_counts.groupBy("table_name").agg(*totals("reads")), "table_name")
        .select(
            "table_name",
            (F.col("bytes_billed") / F.col("reads")).alias("bytes_per_read"),
        )
    )
    charged_bytes = F.sum(F.col("reads") * F.col("bytes_per_read"))
    return (
        skew_join(read_counts, unit_costs, ["table_name"])
        .groupBy("principal")
        .agg(
            F.count("*").alias("tables"),
            *totals("reads"),
            charged_bytes.alias("charged_bytes")
        )
    )


def repeated_query_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SELECT queries rerun with identical text on the same day, and sum the cost of the repeats.

    Excludes failed jobs and cache hits. Queries are identified by `first_job_id` because only hashes of the
    query text are shuffled.
    """
    billed_queries = read_input(spark, data_dir, "job_log").where(
        (F.col("statement_type") == "SELECT")
        & F.isnotnull("query_text")
        & F.isnull("error_reason")
        & ~F.col("cache_hit").eqNullSafe(True)
    )
    cost = F.coalesce("bytes_billed", F.lit(0)).alias("bytes")
    first_job = F.min(F.struct("created_at", "job_id", "bytes")).alias("first")
    daily_repeats = (
        deduplicate_jobs(
            billed_queries,
            F.unhex(F.sha2("query_text", 256)).alias("digest"),
            "created_at",
            cost,
        )
        .groupBy("digest", job_date())
        .agg(F.count("*").alias("jobs"), *totals("bytes"), first_job)
        .where(F.col("jobs") > 1)
    )
    return (
        daily_repeats.groupBy("digest")
        .agg(
            F.min("first")["job_id"].alias("first_job_id"),
            F.count("*").alias("days"),
            total(F.col("jobs") - 1).alias("repeats"),
            total(F.col("bytes") - F.col("first.bytes")).alias("repeat_bytes"),
        )
        .drop("digest")
    )


def _aggregate_table_writes(job_log: DataFrame) -> DataFrame:
    write_jobs = job_log.where(
        F.isnotnull("destination_table") & F.isnull("error_reason")
    )
    return (
        deduplicate_jobs(
            write_jobs,
            F.col("destination_table").alias("table_name"),
            "bytes_billed",
            "created_at",
        )
        .groupBy("table_name")
        .agg(
            F.count("*").alias("writes"),
            *totals("bytes_billed"),
            F.max("created_at").alias("last_written_at")
        )
    )


def _get_table_reads(job_log: DataFrame) -> DataFrame:
    """Explode each job log record into one row per `table_name` that it reads."""
    return (
        job_log.where(
            ~F.coalesce(get_label("resource_type"), F.lit("")).isin("test", "post_hook")
        )
        .withColumn("table_name", F.explode("referenced_tables"))
        .where(
            F.isnotnull("table_name")
            & ~F.col("table_name").eqNullSafe(F.col("destination_table"))
        )
    )
