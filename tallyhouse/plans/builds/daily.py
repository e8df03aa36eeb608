"""Daily warehouse build from the CRM extracts and the billing change feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build.hooks import audit_row_count
from tallyhouse.build.model import Model
from tallyhouse.build.run import BuildRun
from tallyhouse.build.strategies import Incremental, Snapshot
from tallyhouse.functions.measures import total, totals
from tallyhouse.operators import checks
from tallyhouse.operators.contracts import Contract
from tallyhouse.operators.increments import Increment, get_unread_increment
from tallyhouse.operators.merge import MergeSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layout import Layout
from tallyhouse.staging.accounts import get_latest_accounts_in_increment, deliveries
from tallyhouse.staging.billing import LINE_KEY, STATUSES

PROJECT = "accounts"

ACCOUNT_COLUMNS = """
    account_id bigint, account_name string, email string, city string, segment string, score double,
    tags array<string>"""
ACCOUNTS_MODEL = Model(
    "dim_accounts",
    Incremental(
        MergeSpec(["account_id"], skip_unchanged=True, run_column="extracted_at")
    ),
    contract=Contract(ACCOUNT_COLUMNS, not_null=["account_id"]),
    checks=[
        checks.unique("account_id_unique", "account_id"),
        checks.not_null("account_has_segment", "segment"),
    ],
)
ACCOUNT_SNAPSHOT_MODEL = Model(
    "snap_accounts",
    Snapshot(["account_id"], "extracted_at"),
    contract=Contract(
        f"{ACCOUNT_COLUMNS}, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
        not_null=["account_id", "valid_from", "is_current"],
    ),
    checks=[checks.unique("account_version_unique", "account_id", "valid_from")],
    resource_type="snapshot",
)
INVOICE_LINES_MODEL = Model(
    "fct_invoice_lines",
    Incremental(
        MergeSpec(LINE_KEY, skip_unchanged=True, delete_column="is_deleted"),
        sequence="change_id",
    ),
    Layout.by_week("booked_on"),
    contract=Contract(
        "invoice_id bigint, line_no int, account_id bigint, status string, amount_cents bigint, booked_on date",
        not_null=[*LINE_KEY, "booked_on"],
    ),
    checks=[
        checks.accepted_values("line_status_accepted", "status", STATUSES),
        checks.relationship(
            "line_account_known", "account_id", ACCOUNTS_MODEL.name, "account_id"
        ),
    ],
)
REVENUE_MODEL = Model(
    "mart_segment_revenue",
    contract=Contract(
        "booked_on date, segment string, lines bigint, accounts bigint, amount_cents bigint",
        not_null=["lines", "accounts", "amount_cents"],
    ),
    post_hooks=[audit_row_count],
    checks=[checks.row_count_between("revenue_not_empty", least=1)],
)


def daily_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    full_refresh: bool = False,
    capture: bool = True,
) -> DataFrame:
    """Update the dimension, snapshot and fact tables, rebuild the segment revenue mart, run tests and log the run.

    Only unprocessed input is merged into the stored tables, regardless of how many days it spans.
    """
    extracts = read_input(spark, data_dir, "crm_accounts")
    changes = read_input(spark, data_dir, "billing_changes")
    dataset = Dataset(spark, warehouse)
    with BuildRun(dataset, PROJECT, full_refresh=full_refresh, capture=capture) as run:
        update_base_tables(run, extracts, changes)
        run.build(
            REVENUE_MODEL,
            aggregate_segment_revenue(
                dataset.read(ACCOUNTS_MODEL.name),
                dataset.read(INVOICE_LINES_MODEL.name),
            ),
        )
        run.test_models(
            ACCOUNTS_MODEL, ACCOUNT_SNAPSHOT_MODEL, INVOICE_LINES_MODEL, REVENUE_MODEL
        )
    return dataset.read(REVENUE_MODEL.name)


def update_base_tables(run: BuildRun, extracts: DataFrame, changes: DataFrame) -> None:
    """Update the dimension, snapshot and fact tables. They are independent, so they are built concurrently."""

    def get_increment(model: Model, source: DataFrame, arrival_col: str) -> Increment:
        with run.working_on(model.resource_type, model.name):
            return get_unread_increment(run.table(model), source, arrival_col)

    def build_dimension() -> None:
        increment = get_increment(ACCOUNTS_MODEL, extracts, "extracted_at")
        run.build(
            ACCOUNTS_MODEL, get_latest_accounts_in_increment(increment), increment.marks
        )

    def build_fact() -> None:
        increment = get_increment(INVOICE_LINES_MODEL, changes, "received_at")
        run.build(
            INVOICE_LINES_MODEL,
            increment.rows.drop("payer_email", "product", "changed_at", "received_at"),
            increment.marks,
        )

    def build_snapshot() -> None:
        increment = get_increment(ACCOUNT_SNAPSHOT_MODEL, extracts, "extracted_at")
        # An extract containing only null keys still counts as a run and closes every open version.
        strategy = replace(ACCOUNT_SNAPSHOT_MODEL.strategy, runs=increment.onward)
        run.build(
            replace(ACCOUNT_SNAPSHOT_MODEL, strategy=strategy),
            deliveries(increment.onward),
            increment.marks,
        )

    run_concurrently(run.spark, build_dimension, build_fact, build_snapshot)


def aggregate_segment_revenue(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate line count, account count and amount by booking date and lowercased segment.

    Pre-aggregating by date and account removes skew from the join and avoids a distinct count.
    """
    daily_totals = lines.groupBy("booked_on", "account_id").agg(
        F.count("*").alias("lines"), *totals("amount_cents")
    )
    return (
        daily_totals.join(
            accounts.select("account_id", F.lower("segment").alias("segment")),
            "account_id",
            "left",
        )
        .groupBy("booked_on", "segment")
        .agg(
            total("lines").alias("lines"),
            F.count("account_id").alias("accounts"),
            *totals("amount_cents"),
        )
    )
