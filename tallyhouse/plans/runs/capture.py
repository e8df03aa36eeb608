"""Initialise a dataset's run metadata tables and log runs to them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build import metadata
from tallyhouse.build.run_log import capture_runs, read_logged_results
from tallyhouse.session import run_concurrently, create_small_df, union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk


def run_artifact_capture(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append the results of runs with capture enabled to the log tables, and return all logged results."""
    dataset = Dataset(spark, warehouse)
    capture_runs(
        dataset,
        read_input(spark, data_dir, "build_runs"),
        read_input(spark, data_dir, "run_results"),
    )
    return read_logged_results(dataset).drop("started_at", "job_id", "message")


def manifest_capture(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    capture: bool = True,
) -> DataFrame:
    """Store every project's nodes, sources, dependencies and columns, and return the node catalogue.

    If `capture` is false, the tables and views are created but not populated.
    """
    dataset = Dataset(spark, warehouse)
    read_table = partial(read_input, spark, data_dir)
    metadata.create_metadata(dataset)
    if capture:
        metadata.capture_manifest(
            dataset, read_table("project_nodes"), read_table("project_sources")
        )
    return dataset.read("meta_catalogue")


def metadata_bootstrap(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    capture: bool = True,
) -> DataFrame:
    """Create all metadata tables and views, then capture the manifest and runs if `capture` is true.

    Returns each object's name, kind and row count after each of the two steps.
    """
    dataset = Dataset(spark, warehouse)
    read_table = partial(read_input, spark, data_dir)
    metadata.create_metadata(dataset)
    object_kinds = dict.fromkeys(metadata.METADATA_TABLES, "table") | dict.fromkeys(
        metadata.METADATA_VIEWS, "view"
    )

    def count_rows(count_column: str) -> DataFrame:
        df = union_all(
            dataset.read(name).select(F.lit(name).alias("object_name"))
            for name in object_kinds
        )
        return df.groupBy("object_name").agg(F.count("*").alias(count_column))

    bootstrap_counts = checkpoint_to_disk(count_rows("rows_after_bootstrap"))
    if capture:
        run_concurrently(
            spark,
            partial(
                metadata.capture_manifest,
                dataset,
                read_table("project_nodes"),
                read_table("project_sources"),
            ),
            partial(
                capture_runs,
                dataset,
                read_table("build_runs"),
                read_table("run_results"),
            ),
        )
    records = [
        {"object_name": name, "object_kind": kind}
        for name, kind in object_kinds.items()
    ]
    return (
        create_small_df(spark, records, "object_name string, object_kind string")
        .join(bootstrap_counts, "object_name", "left")
        .join(count_rows("rows_after_capture"), "object_name", "left")
        .fillna(0)
    )
