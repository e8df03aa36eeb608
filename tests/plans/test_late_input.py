"""Test that incremental loads match a full refresh when input arrives in parts, late, or after older input expires."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.operators.increments import get_unread_increment
from tallyhouse.plans.definitions import get_definition_sql
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.staging.accounts import get_latest_accounts
from tests.support import (
    add_input_file,
    assert_matches_sql,
    assert_same_rows,
    database,
    collect_sorted,
    run_selected,
)

ARRIVAL_COLUMNS = {
    "crm_accounts": "extracted_at",
    "billing_changes": "received_at",
    "job_log": "exported_at",
}
LOAD_JOBS = [
    "merge_when_changed",
    "merge_always",
    "merge_compare_subset",
    "merge_collated_key",
    "account_snapshot",
    "sync_delete",
    "billing_merge_changes",
    "job_log_load",
    "daily_warehouse_build",
]
# The input categories that arrive before each run. The `early` files expire before the last run.
ARRIVAL_BATCHES = [
    ("early", "on time"),
    ("rest of last day",),
    ("late day",),
    ("late day after expiry",),
]


def classify_arrival(arrived_at: datetime, row_index: int) -> str:
    if arrived_at < datetime(2025, 3, 9):
        return "early"
    if arrived_at >= datetime(2025, 3, 30) and row_index % 2:
        return "rest of last day"
    return {"03-14": "late day", "03-25": "late day after expiry"}.get(
        f"{arrived_at:%m-%d}", "on time"
    )


def assert_matches_full_refresh(
    job_name: str, result_df, dataset: Dataset, full_input_dir: Path
) -> None:
    if job_name == "sync_delete":
        expected_rows = (
            database(full_input_dir)
            .sql(get_definition_sql(JOBS[job_name]))
            .filter("action <> 'delete'")
            .fetchall()
        )
        assert_same_rows(
            dataset.read("active_accounts").collect(),
            [row[:-1] for row in expected_rows],
        )
        return
    assert_matches_sql(result_df, get_definition_sql(JOBS[job_name]), full_input_dir)
    if job_name == "daily_warehouse_build":
        expected_history = database(full_input_dir).sql(
            get_definition_sql(JOBS["account_snapshot"])
        )
        assert_same_rows(
            dataset.read("snap_accounts").select(*expected_history.columns).collect(),
            expected_history.fetchall(),
        )
        accounts_df = get_latest_accounts(
            read_input(dataset.spark, str(full_input_dir), "crm_accounts")
        ).drop("extracted_at")
        assert_same_rows(dataset.read("dim_accounts").collect(), accounts_df.collect())


class TestLateInput:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, sample_dir, tmp_path_factory):
        root = tmp_path_factory.mktemp("late")
        tables = {
            name: pq.read_table(f"{sample_dir}/{name}.parquet")
            for name in ARRIVAL_COLUMNS
        }
        row_categories = {
            name: [
                classify_arrival(arrived_at, row_index)
                for row_index, arrived_at in enumerate(tables[name][column].to_pylist())
            ]
            for name, column in ARRIVAL_COLUMNS.items()
        }

        def load_and_verify(name: str) -> None:
            input_dir = root / name / "inputs"
            full_input_dir = root / name / "whole"
            dataset = Dataset(spark, root / name / "kept")
            files = {}
            for batch in ARRIVAL_BATCHES:
                for category, table in (
                    (category, table) for category in batch for table in tables
                ):
                    rows = tables[table].filter(
                        [
                            row_category == category
                            for row_category in row_categories[table]
                        ]
                    )
                    files[category, table] = add_input_file(input_dir, table, rows)
                    add_input_file(full_input_dir, table, rows)
                for table in tables if batch == ARRIVAL_BATCHES[-1] else ():
                    files["early", table].unlink()
                assert_matches_full_refresh(
                    name,
                    JOBS[name](spark, str(input_dir), dataset.path),
                    dataset,
                    full_input_dir,
                )

        return run_selected(request, load_and_verify)

    @pytest.mark.parametrize("name", LOAD_JOBS)
    def test_split_late_and_partly_expired_input(self, outcomes, name):
        outcomes[name].result()


def corrupt_file(file: Path, footer_too: bool = True) -> None:
    """Zero out a Parquet file, optionally keeping its footer, without changing its size or modification time."""
    stat = file.stat()
    bytes_to_zero = stat.st_size - (
        0 if footer_too else pq.read_metadata(file).serialized_size + 8
    )
    file.write_bytes(bytes(bytes_to_zero) + file.read_bytes()[bytes_to_zero:])
    os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))


@pytest.mark.parametrize(
    "name", ["merge_when_changed", "merge_always", "account_snapshot"]
)
def test_completes_partial_extract_without_reading_earlier_extracts(
    spark, dataset, tmp_path, name
):
    def write_extract_file(day: int, account_id: int) -> Path:
        row = {
            "row_id": 10 * day + account_id,
            "extracted_at": datetime(2025, 3, day),
            "account_id": account_id,
        }
        return add_input_file(tmp_path, "crm_accounts", [row | {"score": float(day)}])

    earlier_files = [write_extract_file(1, 1), write_extract_file(1, 2)]
    write_extract_file(2, 1)
    JOBS[name](spark, str(tmp_path), dataset.path)
    for file in earlier_files:
        corrupt_file(file, footer_too=False)
    write_extract_file(2, 2)
    assert collect_sorted(
        JOBS[name](spark, str(tmp_path), dataset.path).where("score = 2"), "account_id"
    ) == [(1,), (2,)]


def test_reads_late_row_without_opening_other_files(spark, dataset, tmp_path):
    def make_export_rows(job_id: int, day: int) -> list[dict]:
        return [
            {
                "job_id": job_id,
                "created_at": datetime(2025, 3, day),
                "exported_at": datetime(2025, 3, day),
            }
        ]

    first_file = add_input_file(
        tmp_path / "in put", "job_log", make_export_rows(1, 5) + make_export_rows(2, 9)
    )
    first_file = first_file.rename(first_file.with_name("first export 100%.parquet"))
    JOBS["job_log_load"](spark, str(tmp_path / "in put"), dataset.path)
    corrupt_file(first_file)

    add_input_file(tmp_path / "in put", "job_log", make_export_rows(3, 4))
    increment = get_unread_increment(
        dataset.table("jobs"),
        read_input(spark, str(tmp_path / "in put"), "job_log"),
        "exported_at",
    )
    assert increment.is_late and collect_sorted(increment.rows, "job_id") == [(3,)]
    assert (
        JOBS["job_log_load"](spark, str(tmp_path / "in put"), dataset.path).count() == 3
    )


def test_reprocesses_file_rewritten_with_more_rows(
    spark, dataset, odd_tables, tmp_path
):
    job = JOBS["merge_compare_subset"]
    extracts = odd_tables["crm_accounts"]
    file = add_input_file(tmp_path, "crm_accounts", extracts[::2])
    job(spark, str(tmp_path), dataset.path)
    add_input_file(tmp_path, "crm_accounts", extracts).replace(file)
    assert_matches_sql(
        job(spark, str(tmp_path), dataset.path), get_definition_sql(job), tmp_path
    )
