"""Test that the feeds minimize shuffles and aggregate edge-case rows correctly."""

from datetime import date, datetime

import pytest

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.labels import UNLABELLED
from tallyhouse.plans.cost.loads import build_cost_feed, update_cost_feed
from tallyhouse.plans.runs import report_refresh
from tallyhouse.plans.runs.feeds import aggregate_run_metrics
from tallyhouse.sources.inputs import read_input
from tests.support import get_physical_plan, collect_sorted, settings, write_inputs


def make_job_row(
    job_id: int | None,
    created: int | None,
    project: str | None,
    slot_ms: int | None,
    exported: int | None = 1,
):
    """Build a job log row. `created` and `exported` are days of the month in March 2025."""
    return {
        "job_id": job_id,
        "created_at": created and datetime(2025, 3, created),
        "exported_at": exported and datetime(2025, 3, exported),
        "labels": project and [{"key": "project", "value": project}],
        "slot_ms": slot_ms,
    }


def test_jobs_are_shuffled_once(spark, odd_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_physical_plan(
                build_cost_feed(read_input(spark, odd_dir, "job_log"))
            ).count("Exchange")
            == 1
        )


def test_hot_keys_do_not_cause_rescan_of_job_labels(spark, odd_dir, as_if_large):
    assert not any(
        "job_log" in path
        for path in build_cost_feed(read_input(spark, odd_dir, "job_log")).inputFiles()
    )


def test_cost_feed_drops_duplicates_but_keeps_distinct_rows_with_same_job_id(
    spark, tmp_path, any_size
):
    jobs = [
        make_job_row(1, 3, "shop", 5),
        make_job_row(1, 3, "shop", 7),
        make_job_row(None, 3, "shop", None),
        make_job_row(2, None, None, 1),
    ]
    jobs += [make_job_row(job_id, 4, None, 1) for job_id in range(10, 40)]
    write_inputs(tmp_path, job_log=jobs)
    data_dir = write_inputs(tmp_path, job_log=[*jobs, make_job_row(1, 5, "shop", 2)])
    assert collect_sorted(
        build_cost_feed(read_input(spark, data_dir, "job_log")),
        "job_date",
        "project",
        "jobs",
        "slot_ms",
    ) == [
        (None, UNLABELLED, 1, 1),
        (date(2025, 3, 3), "shop", 3, 12),
        (date(2025, 3, 4), UNLABELLED, 30, 30),
        (date(2025, 3, 5), "shop", 1, 2),
    ]


def test_run_metrics_drop_duplicates_but_keep_distinct_rows_with_same_node_id(
    spark, tmp_path, any_size
):
    success_row = {
        "run_id": "r1",
        "node_id": "a",
        "status": "success",
        "rows_inserted": 4,
    }
    results = [
        success_row,
        success_row,
        success_row | {"status": "error"},
        success_row | {"run_id": None},
        {"run_id": "r2"},
    ]
    metrics_df = aggregate_run_metrics(
        read_input(spark, write_inputs(tmp_path, run_results=results), "run_results")
    )
    assert collect_sorted(metrics_df) == [
        (None, 1, 0, 0, 4),
        ("r1", 2, 1, 0, 8),
        ("r2", 1, 0, 0, 0),
    ]


def test_empty_inputs_produce_empty_aggregates(spark, empty_dir, any_size):
    assert build_cost_feed(read_input(spark, empty_dir, "job_log")).isEmpty()
    assert aggregate_run_metrics(read_input(spark, empty_dir, "run_results")).isEmpty()


def test_update_cost_feed_recomputes_only_days_with_new_exports(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        job_log=[
            make_job_row(1, 3, "shop", 5),
            make_job_row(2, 4, "shop", 5),
            make_job_row(3, 4, "shop", 1, 20),
        ],
    )
    jobs_df = read_input(spark, data_dir, "job_log")
    watermark = timestamp_ntz_literal(datetime(2025, 3, 20))
    sentinel_feed_df = build_cost_feed(
        jobs_df.where(jobs_df.exported_at < watermark)
    ).replace(5, -1, "slot_ms")
    assert collect_sorted(
        update_cost_feed(sentinel_feed_df, jobs_df, watermark), "job_date", "slot_ms"
    ) == [
        (date(2025, 3, 3), -1),
        (date(2025, 3, 4), 6),
    ]


@pytest.mark.parametrize(
    "day", [1, 20, 31], ids=["before all exports", "between", "after all exports"]
)
def test_incremental_refresh_matches_full_refresh(
    spark, dataset, tmp_path, as_if_large, day
):
    unchanged_jobs = [make_job_row(1, 3, "shop", 1)]
    reexported_jobs = [
        make_job_row(2, 4, "shop", 2),
        make_job_row(2, 4, "shop", 2, exported=25),
    ]
    null_timestamp_jobs = [
        make_job_row(3, 5, None, 4),
        make_job_row(4, 5, None, 8, exported=None),
        make_job_row(5, None, None, 16),
    ]
    late_jobs = [
        make_job_row(6, None, None, 32, exported=20),
        make_job_row(7, 6, "shop", 64, exported=20),
    ]
    data_dir = write_inputs(
        tmp_path / "inputs",
        job_log=unchanged_jobs + reexported_jobs + null_timestamp_jobs + late_jobs,
    )
    report_refresh(spark, data_dir, dataset.path, compare_with=date(2025, 3, day))
    assert collect_sorted(dataset.read("feed_cost")) == collect_sorted(
        build_cost_feed(read_input(spark, data_dir, "job_log"))
    )
