"""A build that reports the cost of each step, including the post-hook, which the run results omit."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build.hooks import audit_row_count
from tallyhouse.build.model import Model
from tallyhouse.build.run import BuildRun
from tallyhouse.build.run_log import read_logged_results
from tallyhouse.functions.measures import totals
from tallyhouse.labels import LABELS, run_marker_job, usage_by_tag
from tallyhouse.operators import checks
from tallyhouse.session import create_small_df
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input

ACCOUNT_IDS_MODEL = Model("dim_accounts", post_hooks=[audit_row_count])
KNOWN_ACCOUNTS_CHECK = checks.relationship(
    "known_accounts", "account_id", ACCOUNT_IDS_MODEL.name, "account_id"
)


def labelled_build_cost(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build a table, run its post-hook and a test, and count the Spark jobs and tasks under each step's labels.

    `in_artifacts` indicates whether a step is in the captured run results; a post-hook appears only in the labels.
    Tables are written to the warehouse's `labelled` directory, separate from those of the daily build.
    """

    def read_account_ids(table: str) -> DataFrame:
        return (
            read_input(spark, data_dir, table)
            .select("account_id")
            .where(F.isnotnull("account_id"))
            .distinct()
        )

    dataset = Dataset(spark, warehouse and f"{warehouse}/labelled")
    start_marker = run_marker_job(spark)
    with BuildRun(dataset, "accounts") as run:
        run.build(ACCOUNT_IDS_MODEL, read_account_ids("crm_accounts"))
        run.test(read_account_ids("billing_changes"), [KNOWN_ACCOUNTS_CHECK])

    join_keys = ["resource_type", "model_name"]
    node_results = (
        read_logged_results(dataset)
        .where(F.col("run_id") == run.run_id)
        .select(
            *join_keys,
            F.coalesce("failures", "rows_inserted").alias("result_rows"),
            F.lit(True).alias("in_artifacts"),
        )
    )
    hook_result = (
        dataset.read(f"{ACCOUNT_IDS_MODEL.name}_audit")
        .where(F.col("table_version") == dataset.table(ACCOUNT_IDS_MODEL.name).version)
        .select(
            F.lit("post_hook"),
            F.lit(ACCOUNT_IDS_MODEL.name),
            F.count("*"),
            F.lit(False),
        )
    )
    return (
        node_results.union(hook_result)
        .join(get_run_usage(run, start_marker), join_keys)
        .select(
            *join_keys,
            "app",
            "project",
            "env",
            "result_rows",
            "in_artifacts",
            "jobs",
            "tasks",
        )
    )


def get_run_usage(run: BuildRun, start_marker: str) -> DataFrame:
    """Return the five labels of each step in a finished run, with its `jobs` and `tasks` counts."""
    usage = usage_by_tag(run.spark, list(run.labels_by_tag), start_marker)
    records = [
        asdict(labels) | asdict(usage[tag]) for tag, labels in run.labels_by_tag.items()
    ]
    schema = ", ".join(
        [*[f"{label} string" for label in LABELS], "jobs bigint", "tasks bigint"]
    )
    return (
        create_small_df(run.spark, records, schema)
        .groupBy(*LABELS)
        .agg(*totals("jobs", "tasks"))
    )
