"""A project built from seed files, which replace the CRM and billing source tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build.model import Model
from tallyhouse.build.run import BuildRun
from tallyhouse.build.strategies import Snapshot
from tallyhouse.functions.collation import collate_columns
from tallyhouse.functions.measures import totals
from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators import checks
from tallyhouse.operators.contracts import Contract
from tallyhouse.operators.latest import get_latest_records
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources import seeds
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.text_lines import read_lines
from tallyhouse.staging.accounts import SEGMENTS

CRM_SEED = seeds.Seed(
    "seed_crm",
    "crm.csv",
    "account_ref string, account_name string, segment string, opened_on date",
)
BILLING_SEED = seeds.Seed(
    "seed_billing",
    "billing.csv",
    "invoice_ref string, account_ref string, amount_cents bigint, booked_on date",
)
SEEDS = (CRM_SEED, BILLING_SEED)

ACCOUNTS_MODEL = Model(
    "dim_seeded_accounts",
    ignore_case=["account_ref"],
    contract=Contract(
        "account_ref string collate UNICODE_CI, account_name string, segment string, opened_on date",
        not_null=["account_ref"],
    ),
    checks=[
        checks.unique("account_ref_unique", "account_ref"),
        checks.accepted_values("account_segment_accepted", "segment", SEGMENTS),
    ],
)
INVOICES_MODEL = Model(
    "fct_seeded_invoices",
    ignore_case=["account_ref"],
    contract=Contract(
        "invoice_ref string, account_ref string collate UNICODE_CI, amount_cents bigint, booked_on date",
        not_null=["invoice_ref"],
    ),
    checks=[
        checks.unique("invoice_ref_unique", "invoice_ref"),
        checks.not_null("invoice_amount_not_null", "amount_cents"),
        checks.relationship(
            "invoice_account_known", "account_ref", ACCOUNTS_MODEL.name, "account_ref"
        ),
    ],
)
ACCOUNT_SNAPSHOT_MODEL = Model(
    "snap_seeded_accounts",
    Snapshot(["account_ref"], "taken_at"),
    contract=Contract(
        f"{ACCOUNTS_MODEL.contract.columns}, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
        not_null=["account_ref", "valid_from", "is_current"],
    ),
    resource_type="snapshot",
)
REVENUE_MODEL = Model(
    "mart_seeded_revenue",
    contract=Contract(
        "segment string, booked_on date, invoices bigint, amount_cents bigint",
        not_null=["invoices", "amount_cents"],
    ),
)


def seed_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    seed_dir: str | None = None,
) -> DataFrame:
    """Load seed files into typed tables, quarantine files with any error, and return each file's validation result.

    Reads the files under `seed_dir` if given, otherwise the lines in the `csv_lines` input table.
    """
    return seeds.load_seeds(
        Dataset(spark, warehouse), _read_seed_lines(spark, data_dir, seed_dir), SEEDS
    )


def seed_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse billing seed files that have a valid header, returning each record's typed values or parse error."""
    lines = read_input(spark, data_dir, "csv_lines").where(BILLING_SEED.owns_line())
    valid_file_lines = skew_join(
        lines,
        lines.where(BILLING_SEED.is_header()).select("path"),
        ["path"],
        "left_semi",
    )
    error_aliases = {"bad_amount_cents": "bad_amount", "bad_booked_on": "bad_date"}
    return seeds.parse_records(valid_file_lines, BILLING_SEED).replace(
        error_aliases, subset=["fault"]
    )


def seed_and_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    seed_dir: str | None = None,
    capture: bool = True,
) -> DataFrame:
    """Load the seed files and build the dimension, snapshot, fact table and daily revenue mart by segment."""
    lines = _read_seed_lines(spark, data_dir, seed_dir)
    dataset = Dataset(spark, warehouse)
    with BuildRun(dataset, "seeded", capture=capture) as run:
        with run.working_on("seed", "seed_files"):
            files = seeds.validate_seed_files(dataset, lines, SEEDS)
            run_concurrently(
                spark,
                partial(seeds.quarantine_files, dataset, lines, files, SEEDS),
                partial(
                    _build_from_seed,
                    run,
                    lines,
                    files,
                    CRM_SEED,
                    ACCOUNTS_MODEL,
                    "account_ref",
                ),
                partial(
                    _build_from_seed,
                    run,
                    lines,
                    files,
                    BILLING_SEED,
                    INVOICES_MODEL,
                    "invoice_ref",
                ),
            )
        accounts = dataset.read(ACCOUNTS_MODEL.name)
        invoices = dataset.read(INVOICES_MODEL.name)
        run_concurrently(
            spark,
            partial(_snapshot_accounts, run, accounts),
            partial(run.build, REVENUE_MODEL, _aggregate_revenue(accounts, invoices)),
            partial(run.test_models, ACCOUNTS_MODEL, INVOICES_MODEL),
        )
    return dataset.read(REVENUE_MODEL.name)


def _read_seed_lines(
    spark: SparkSession, data_dir: str, seed_dir: str | None
) -> DataFrame:
    return (
        read_lines(spark, seed_dir)
        if seed_dir
        else read_input(spark, data_dir, "csv_lines")
    )


def _build_from_seed(
    run: BuildRun,
    lines: DataFrame,
    files: DataFrame,
    seed: seeds.Seed,
    model: Model,
    key: str,
) -> None:
    """Load a seed table, then build `model` from the last record for each key."""
    run.build(
        Model(seed.table, resource_type="seed"),
        seeds.parse_valid_records(lines, files, seed),
    )
    records = collate_columns(run.dataset.read(seed.table), model.ignore_case).where(
        F.isnotnull(key)
    )
    run.build(
        model,
        get_latest_records(records, [key], ["path", "line_no"]).drop("path", "line_no"),
    )


def _snapshot_accounts(run: BuildRun, accounts: DataFrame) -> None:
    taken_at = timestamp_ntz_literal(run.started_at).alias("taken_at")
    strategy = replace(
        ACCOUNT_SNAPSHOT_MODEL.strategy,
        runs=run.spark.range(1, numPartitions=1).select(taken_at),
    )
    run.build(
        replace(ACCOUNT_SNAPSHOT_MODEL, strategy=strategy),
        accounts.select("*", taken_at),
    )


def _aggregate_revenue(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Aggregate revenue by segment and day, pre-aggregating by account and day to limit join skew."""
    daily_totals = invoices.groupBy("account_ref", "booked_on").agg(
        F.count("*").alias("invoices"), *totals("amount_cents")
    )
    return (
        daily_totals.join(accounts, "account_ref", "left")
        .groupBy("segment", "booked_on")
        .agg(*totals("invoices", "amount_cents"))
    )
