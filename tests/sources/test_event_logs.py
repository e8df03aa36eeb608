"""Tests for reading Spark event logs. All logs, including the truncated ones, are synthetic."""

from collections import defaultdict

import pyarrow as pa
import pytest

from tallyhouse.plans.cost import event_log_cost
from tallyhouse.plans.definitions import get_definition_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "rolled", [False, True], ids=["plain", "rolled and compressed"]
)
def test_cost_from_log_files_matches_reference_sql(
    spark, dataset, odd_dir, odd_tables, tmp_path, rolled
):
    lines_by_file = defaultdict(list)
    log_dir = tmp_path / "logs"
    for row in odd_tables["event_log_lines"]:
        lines_by_file[row["log_file"]].append(f"{row['line']}\n".encode())
    log_dir.mkdir()
    for name, lines in lines_by_file.items():
        app_id = name.removesuffix(".inprogress")
        if not rolled:
            (log_dir / name).write_bytes(b"".join(lines))
            continue
        (app_dir := log_dir / f"eventlog_v2_{app_id}").mkdir()
        (app_dir / f"appstatus_{name}").touch()
        for index, start in enumerate(range(0, len(lines), 3), 1):
            compressed = pa.compress(
                b"".join(lines[start : start + 3]), "zstd", asbytes=True
            )
            (app_dir / f"events_{index}_{app_id}.zstd").write_bytes(
                compressed if name == app_id else compressed[:9]
            )

    for _ in range(2):
        costs_df = event_log_cost(spark, odd_dir, dataset.path, log_dir=str(log_dir))
        assert_matches_sql(costs_df, get_definition_sql(event_log_cost), odd_dir)
    assert (
        dataset.read("event_log_quarantine").where("unreadable_line = '7'").count() > 0
    )
