"""Data tests for source tables: a suite that counts failures, and checks that list the violations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build.run import BuildRun
from tallyhouse.build.run_log import read_logged_results
from tallyhouse.operators import checks
from tallyhouse.session import run_concurrently, union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.staging.accounts import SEGMENTS
from tallyhouse.staging.billing import STATUSES

SOURCE_CHECKS = {
    "crm_accounts": [
        checks.not_null("crm_account_not_null", "account_id"),
        checks.unique("crm_account_unique", "extracted_at", "account_id"),
        checks.row_count_between("crm_not_empty", least=1),
    ],
    "billing_changes": [
        checks.not_null("billing_amount_not_null", "amount_cents"),
        checks.not_null("billing_date_not_null", "booked_on"),
        checks.unique("billing_change_unique", "change_id"),
        checks.accepted_values("billing_status_accepted", "status", STATUSES),
        checks.relationship(
            "billing_account_known", "account_id", "crm_accounts", "account_id"
        ),
    ],
}

REQUIRED_ACCOUNT_FIELDS = ("account_id", "account_name", "email", "segment")

# (table, column, accepted values)
ACCEPTED_VALUES = [
    ("crm_accounts", "segment", SEGMENTS),
    ("billing_changes", "status", STATUSES),
]

# (child table, foreign key column, parent table, referenced column)
FOREIGN_KEYS = {
    "billing_account": ("billing_changes", "account_id", "crm_accounts", "account_id"),
    "result_job": ("run_results", "job_id", "job_log", "job_id"),
    "job_parent": ("job_log", "parent_job_id", "job_log", "job_id"),
}


def data_test_suite(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the declared tests on the raw source tables, each under its own job labels, and log the results."""
    read_table = partial(read_input, spark, data_dir)
    with BuildRun(Dataset(spark, warehouse), "accounts", command="test") as run:
        run_concurrently(
            spark,
            *[
                partial(run.test, read_table(name), suite, read_table)
                for name, suite in SOURCE_CHECKS.items()
            ]
        )
    results = read_logged_results(run.dataset).where(F.col("run_id") == run.run_id)
    return results.select(F.col("model_name").alias("check_name"), "failures", "status")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null required field in each CRM extract record."""
    missing_fields = checks.find_missing_fields(
        read_input(spark, data_dir, "crm_accounts"), REQUIRED_ACCOUNT_FIELDS
    )
    return missing_fields.select(
        "row_id", "column_name", "extracted_at", "account_id"
    ).distinct()


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order line keys. One distinct version means exact duplicates; more mean conflicting rows."""
    return checks.find_duplicate_keys(
        read_input(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments and statuses outside the accepted values, flagging those that differ only by case."""
    return union_all(
        checks.find_unaccepted_values(
            read_input(spark, data_dir, table), column, accepted
        ).select(F.lit(column).alias("column_name"), "*")
        for table, column, accepted in ACCEPTED_VALUES
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys: account and job ids with no matching parent row."""
    read_table = partial(read_input, spark, data_dir)
    return union_all(
        checks.find_orphaned_keys(
            read_table(child), child_column, read_table(parent), parent_column
        ).select(F.lit(relation).alias("relation"), "*")
        for relation, (
            child,
            child_column,
            parent,
            parent_column,
        ) in FOREIGN_KEYS.items()
    )


def check_group_size(
    spark: SparkSession, data_dir: str, min_lines: int = 1, max_lines: int = 7
) -> DataFrame:
    """Return orders with too few or too many line items, including orders with none."""
    orders = read_input(spark, data_dir, "orders")
    line_items = read_input(spark, data_dir, "lineitem")
    return checks.find_cardinality_violations(
        orders, "o_orderkey", line_items, "l_orderkey", min_lines, max_lines
    )
