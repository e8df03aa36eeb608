import os
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import tallyhouse
from tallyhouse.cli import build_parser
from tallyhouse.plans.cost import event_log_cost
from tests.support import collect_sorted


def test_cli_options_match_job_parameters():
    parse = build_parser().parse_args
    args = parse(
        [
            "fact_self_repair",
            "inputs",
            "--last-built-on",
            "2025-01-31",
            "--full-refresh",
        ]
    )
    assert (args.last_built_on, args.full_refresh, args.lookback_days) == (
        date(2025, 1, 31),
        True,
        7,
    )
    assert parse(
        ["snapshot_as_of", "inputs", "--moments", "2025-03-01T02:00"]
    ).moments == [datetime(2025, 3, 1, 2)]
    assert parse(["daily_warehouse_build", "inputs", "--no-capture"]).capture is False


def test_help_lists_jobs():
    assert "approx_cost_percentiles" in build_parser().format_help()


def test_event_log_cost_matches_usage_reported_by_real_build(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "result")
    log_dir.mkdir()
    conf = {
        "eventLog.enabled": "true",
        "eventLog.dir": log_dir,
        "checkpoint.dir": tmp_path / "checkpoints",
    }
    submit_args = " ".join(f"--conf spark.{key}={value}" for key, value in conf.items())
    subprocess.run(
        [
            sys.executable,
            "-m",
            "tallyhouse",
            "labelled_build_cost",
            data_dir,
            "--cores",
            "2",
            "--output",
            output_dir,
        ],
        cwd=Path(tallyhouse.__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell"},
        check=True,
        timeout=300,
    )

    assert list(log_dir.glob("eventlog_v2_*/events_1_*.zstd"))
    usage_columns = ("resource_type", "model_name", "jobs", "tasks")
    costs_df = event_log_cost(spark, data_dir, log_dir=str(log_dir)).where(
        "resource_type != 'operation' AND cpu_ns > 0"
    )
    assert collect_sorted(costs_df, *usage_columns) == collect_sorted(
        spark.read.parquet(output_dir), *usage_columns
    )
