"""Check that stateful jobs produce the same rows regardless of input batching or interruptions."""

import json
from collections import Counter
from contextlib import suppress
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import streaming
from tallyhouse.jobs import JOBS
from tallyhouse.plans.billing import fact_self_repair
from tallyhouse.plans.builds import daily_warehouse_build
from tallyhouse.plans.definitions import get_definition_sql
from tallyhouse.sources import files, table
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import BATCH_BYTES_SETTING, read_input
from tallyhouse.staging.billing import aggregate_line_totals
from tests.support import (
    FORCE_SKEW_JOIN_CONF,
    add_input_file,
    assert_matches_sql,
    list_data_files,
    collect_sorted,
    run_selected,
    settings,
    write_inputs,
)

ARRIVAL_COLUMNS = {
    "crm_accounts": "extracted_at",
    "billing_changes": "received_at",
    "job_log": "exported_at",
    "build_runs": "started_at",
}
LOAD_TIMES = (datetime(2025, 3, 11), datetime(2025, 3, 21))

# Incremental load jobs and their target tables, which must not be rewritten when there is no new input.
LOAD_JOB_TABLES = {
    "merge_when_changed": "accounts",
    "merge_always": "accounts_as_delivered",
    "merge_compare_subset": "account_placements",
    "merge_collated_key": "contacts",
    "account_snapshot": "account_history",
    "billing_merge_changes": "invoice_lines",
    "job_log_load": "jobs",
    "run_artifact_capture": "meta_node_results",
    "daily_warehouse_build": "fct_invoice_lines",
}
INTERRUPTED_JOBS = [
    "merge_when_changed",
    "account_snapshot",
    "billing_merge_changes",
    "job_log_load",
    "run_artifact_capture",
    "daily_warehouse_build",
    "seed_and_build",
    "fact_self_repair",
    "replace_partitions",
    "sync_delete",
    "stale_output_removal",
    "report_refresh",
    "manifest_capture",
    *streaming.__all__,
]
# A retry does not report changes that the interrupted run already applied. For these jobs, compare the target
# table instead, deriving the expected rows from the report of an uninterrupted run.
RUN_DEPENDENT_JOBS = {
    "fact_self_repair": ("daily_billing", "SELECT * EXCLUDE repaired FROM ({})"),
    "sync_delete": (
        "active_accounts",
        "SELECT * EXCLUDE action FROM ({}) WHERE action <> 'delete'",
    ),
}


class SimulatedInterruption(Exception):
    pass


def split_into_batches(
    tables: dict[str, list[dict]], in_order: bool
) -> list[dict[str, list[dict]]]:
    """Split the tables into three batches, either by arrival time or at random."""
    rng = Random(6)
    batches = [{name: [] for name in tables} for _ in range(3)]
    for name, rows in tables.items():
        for row in rows:
            if in_order and name in ARRIVAL_COLUMNS:
                batch_index = sum(
                    row[ARRIVAL_COLUMNS[name]] >= load_time for load_time in LOAD_TIMES
                )
            else:
                batch_index = rng.randrange(3)
            batches[batch_index][name].append(row)
    return batches


class TestIncrementalLoads:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, odd_tables, tmp_path_factory):
        root = tmp_path_factory.mktemp("instalments")

        def load_in_batches(name: str) -> None:
            job_dir = root / name
            job = JOBS[name]
            dataset = Dataset(spark, str(job_dir / "warehouse"))
            for batch in split_into_batches(odd_tables, in_order=False):
                data_dir = write_inputs(job_dir / "inputs", **batch)
                assert_matches_sql(
                    job(spark, data_dir, dataset.path),
                    get_definition_sql(job),
                    data_dir,
                )
            if name in LOAD_JOB_TABLES:
                files_before = list_data_files(dataset.table(LOAD_JOB_TABLES[name]))
                assert_matches_sql(
                    job(spark, data_dir, dataset.path),
                    get_definition_sql(job),
                    data_dir,
                )
                assert (
                    files_before
                    and list_data_files(dataset.table(LOAD_JOB_TABLES[name]))
                    == files_before
                )

        with settings(spark, FORCE_SKEW_JOIN_CONF):
            return run_selected(request, load_in_batches)

    @pytest.mark.parametrize("name", [*LOAD_JOB_TABLES, *streaming.__all__])
    def test_table_matches_reference_after_each_batch(self, outcomes, name):
        outcomes[name].result()


class TestFailureRecovery:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, odd_tables, tmp_path_factory):
        root = tmp_path_factory.mktemp("stops")
        attempts = Counter()

        def flaky_write_text(session, path: str, text: str) -> None:
            """Fail each of a table's first two writes once, between the data write and the metadata commit."""
            version = json.loads(text).get("version")
            attempts[path, version] += 1
            if attempts[path, version] == 1 and version in (1, 2):
                raise SimulatedInterruption(path)
            files.write_text(session, path, text)

        def run_with_retries(job, data_dir: str, warehouse: str):
            for _ in range(40):
                with suppress(SimulatedInterruption, StreamingQueryException):
                    return job(spark, data_dir, warehouse)
            raise AssertionError("the job never finished")

        def check_recovery(name: str) -> None:
            job_dir = root / name
            batches = (
                split_into_batches(odd_tables, in_order=False)[:2]
                if name in streaming.__all__
                else [odd_tables]
            )
            for batch in batches:
                data_dir = write_inputs(job_dir / "inputs", **batch)
                result_df = run_with_retries(
                    JOBS[name], data_dir, str(job_dir / "warehouse")
                )
                sql = get_definition_sql(JOBS[name])
                if name in RUN_DEPENDENT_JOBS:
                    target, template = RUN_DEPENDENT_JOBS[name]
                    result_df = Dataset(spark, str(job_dir / "warehouse")).read(target)
                    sql = template.format(sql)
                assert_matches_sql(result_df, sql, data_dir)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(table, "write_text", flaky_write_text)
            return run_selected(request, check_recovery)

    @pytest.mark.parametrize("name", INTERRUPTED_JOBS)
    def test_retry_after_interruption_produces_same_rows(self, outcomes, name):
        outcomes[name].result()


def test_stream_handles_empty_input_then_processes_micro_batches(
    spark, dataset, odd_tables, tmp_path
):
    job = streaming.stream_billing_merge
    (tmp_path / "billing_changes.parquet").mkdir()
    assert job(spark, str(tmp_path), dataset.path).count() == 0

    for batch in split_into_batches(odd_tables, in_order=False):
        add_input_file(tmp_path, "billing_changes", batch["billing_changes"])
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert_matches_sql(
            job(spark, str(tmp_path), dataset.path), get_definition_sql(job), tmp_path
        )
    assert (
        len(list(Path(dataset.path).glob("_checkpoints/live_lines/commits/[0-9]"))) == 3
    )
    files_before = list_data_files(dataset.table("live_lines"))

    add_input_file(tmp_path, "billing_changes", odd_tables["billing_changes"])
    job(spark, str(tmp_path), dataset.path)
    assert list_data_files(dataset.table("live_lines")) == files_before


def test_late_arriving_extract_corrects_streamed_history(
    spark, dataset, odd_tables, tmp_path
):
    job = streaming.stream_account_snapshot
    first_batch, late_batch, last_batch = split_into_batches(odd_tables, in_order=True)
    for batch in (first_batch, last_batch, late_batch, {}):
        data_dir = write_inputs(tmp_path, **batch)
        assert_matches_sql(
            job(spark, data_dir, dataset.path), get_definition_sql(job), data_dir
        )


def test_null_key_rows_are_quarantined_once(spark, dataset, odd_dir, odd_tables):
    for _ in range(2):
        JOBS["merge_collated_key"](spark, odd_dir, dataset.path)
    null_key_rows = {
        (row["row_id"],)
        for row in odd_tables["crm_accounts"]
        if row.get("email") is None
    }
    assert collect_sorted(dataset.read("contacts_quarantine"), "row_id") == sorted(
        null_key_rows
    )


def test_repair_is_idempotent_and_advances_lookback_window(
    spark, dataset, odd_tables, tmp_path
):
    data_dir = write_inputs(tmp_path, **odd_tables)
    assert fact_self_repair(spark, data_dir, dataset.path).where("repaired").count() > 0
    assert (
        fact_self_repair(spark, data_dir, dataset.path).where("repaired").count() == 0
    )

    common_fields = {
        "line_no": 1,
        "is_deleted": False,
        "account_id": 7,
        "received_at": datetime(2025, 3, 31),
    }
    late_rows = [
        {
            "change_id": 900 + day,
            "invoice_id": 900 + day,
            "booked_on": date(2025, 3, day),
        }
        for day in (21, 25)
    ]
    add_input_file(
        tmp_path, "billing_changes", [change | common_fields for change in late_rows]
    )
    repaired_df = fact_self_repair(spark, data_dir, dataset.path).where("repaired")
    assert collect_sorted(repaired_df, "booked_on") == [(date(2025, 3, 25),)]


def test_feeds_expose_only_current_rows_to_catalog_and_parquet_readers(
    spark, dataset, odd_dir
):
    JOBS["report_refresh"](spark, odd_dir, dataset.path)
    for name in ("feed_cost", "feed_runs", "feed_checks"):
        for df in (
            spark.table(dataset.sql_name(name)),
            spark.read.parquet(dataset.table(name).location),
        ):
            assert_matches_sql(df, get_definition_sql(JOBS[name]), odd_dir)


def test_daily_build_full_refresh_produces_same_rows(spark, dataset, odd_dir):
    rows_before = collect_sorted(daily_warehouse_build(spark, odd_dir, dataset.path))
    files_before = list_data_files(dataset.table("fct_invoice_lines"))
    assert (
        collect_sorted(
            daily_warehouse_build(spark, odd_dir, dataset.path, full_refresh=True)
        )
        == rows_before
    )
    assert list_data_files(dataset.table("fct_invoice_lines")).isdisjoint(files_before)
    assert collect_sorted(dataset.read("meta_invocations"), "full_refresh") == [
        (False,),
        (True,),
    ]


def test_full_refresh_repairs_rows_before_lookback_window(spark, dataset, odd_dir):
    expected = collect_sorted(
        aggregate_line_totals(
            read_input(spark, odd_dir, "billing_changes"), "booked_on", "account_id"
        )
    )
    assert (
        collect_sorted(fact_self_repair(spark, odd_dir, dataset.path).drop("repaired"))
        != expected
    )
    assert (
        collect_sorted(
            fact_self_repair(spark, odd_dir, dataset.path, full_refresh=True).drop(
                "repaired"
            )
        )
        == expected
    )
