"""Apply collations to table schemas and identify columns that would benefit from one."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build.model import Model, materialize
from tallyhouse.build.strategies import Incremental
from tallyhouse.functions.collation import collate_binary, case_insensitive_columns
from tallyhouse.functions.measures import total, totals
from tallyhouse.functions.query_text import case_wrapped_columns
from tallyhouse.operators.increments import last_run
from tallyhouse.operators.merge import MergeSpec
from tallyhouse.session import union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.jobs import deduplicate_jobs

TEXT_COLUMNS = ("account_name", "email", "city", "segment")


def collated_table_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    ignore_case: Sequence[str] = ("email", "city", "segment"),
) -> DataFrame:
    """Write the CRM extract rows with the `ignore_case` columns collated, then profile the stored text columns.

    `distinct_values` is the distinct count under the column's own collation; `spellings` uses binary collation.
    """
    dataset = Dataset(spark, warehouse)
    model = Model("extract_rows", ignore_case=ignore_case)
    materialize(
        dataset,
        model,
        read_input(spark, data_dir, "crm_accounts").dropDuplicates(["row_id"]),
    )
    stored = dataset.read(model.name)

    def profile_column(name: str) -> DataFrame:
        exact_values = (
            stored.where(F.isnotnull(name))
            .select(collate_binary(F.col(name)).alias("spelling"))
            .distinct()
        )
        variant_counts = exact_values.groupBy(
            F.col("spelling").cast(stored.schema[name].dataType)
        ).count()
        return variant_counts.agg(
            F.lit(name).alias("column_name"),
            F.lit(name in case_insensitive_columns(stored.schema)).alias(
                "ignores_case"
            ),
            F.count("*").alias("distinct_values"),
            total("count").alias("spellings"),
        )

    return union_all(profile_column(name) for name in TEXT_COLUMNS)


def collation_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    probe_city: str = "vélmonde",
) -> DataFrame:
    """Make `city` case-insensitive in an incremental table and collect table metrics after each phase.

    Comparisons remain case-sensitive after the incremental run; only a full refresh applies the new collation.
    """
    dataset = Dataset(spark, warehouse)
    extracts = read_input(spark, data_dir, "crm_accounts")
    extracted_at = F.col("extracted_at")
    is_latest = extracted_at == last_run(extracts, extracted_at)
    binary_model = Model(
        "row_cities", Incremental(MergeSpec(["row_id"], skip_unchanged=True))
    )
    ci_model = replace(binary_model, ignore_case=["city"])

    def run_phase(
        name: str, model: Model, source: DataFrame, full_refresh: bool
    ) -> DataFrame:
        materialize(
            dataset, model, source.select("row_id", "city").distinct(), full_refresh
        )
        stored = dataset.read(model.name)
        metrics = stored.agg(
            F.lit(name).alias("phase"),
            F.lit("city" in case_insensitive_columns(stored.schema)).alias(
                "ignores_case"
            ),
            F.count("*").alias("row_count"),
            F.count_if(F.col("city") == probe_city).alias("matches"),
        )
        return checkpoint_to_disk(metrics)

    return union_all(
        [
            run_phase(
                "initial", binary_model, extracts.where(~is_latest), full_refresh=True
            ),
            run_phase(
                "incremental", ci_model, extracts.where(is_latest), full_refresh=False
            ),
            run_phase("full_refresh", ci_model, extracts, full_refresh=True),
        ]
    )


def collation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that queries wrap in UPPER or LOWER, and aggregate query cost by referenced table and column."""
    jobs = deduplicate_jobs(
        read_input(spark, data_dir, "job_log").where(F.size("referenced_tables") > 0),
        F.explode(case_wrapped_columns(F.col("query_text"))).alias("column_name"),
        "referenced_tables",
        "bytes_billed",
        "slot_ms",
    )
    return (
        jobs.withColumn("table_name", F.explode(F.array_distinct("referenced_tables")))
        .where(F.isnotnull("table_name"))
        .groupBy("table_name", "column_name")
        .agg(F.count("*").alias("jobs"), *totals("bytes_billed", "slot_ms"))
    )
