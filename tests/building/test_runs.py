from dataclasses import astuple, replace
from datetime import timedelta

import pytest

from tallyhouse.build.metadata import METADATA_TABLES
from tallyhouse.build.model import Model
from tallyhouse.build.run import BuildRun
from tallyhouse.build.run_log import read_logged_results
from tallyhouse.labels import LABELS, JobLabels, labelled, usage_by_tag
from tallyhouse.operators import checks
from tallyhouse.operators.contracts import Contract, ContractViolation
from tallyhouse.plans.builds import labelled_build_cost
from tallyhouse.plans.runs import metadata_bootstrap
from tallyhouse.session import run_concurrently
from tests.support import collect_sorted


def get_current_labels(spark) -> tuple:
    return tuple(spark.sparkContext.getLocalProperty(f"cost.{name}") for name in LABELS)


def test_labels_nest_propagate_to_threads_and_reset_on_failure(spark):
    outer = JobLabels("builder", "shop", "prod", "model", "orders")
    with labelled(spark, outer):
        with pytest.raises(ZeroDivisionError), labelled(
            spark, replace(outer, resource_type="test")
        ):
            assert get_current_labels(spark)[3] == "test"
            raise ZeroDivisionError
        assert run_concurrently(spark, lambda: get_current_labels(spark)) == [
            astuple(outer)
        ]
    assert get_current_labels(spark) == (None,) * 5


def test_post_hook_is_labelled_but_logs_no_result(spark, dataset):
    hook_labels = []
    with BuildRun(dataset, "shop", env="dev") as run:
        run.build(
            Model(
                "orders",
                post_hooks=[lambda *_: hook_labels.append(get_current_labels(spark))],
            ),
            spark.range(3),
        )
    assert hook_labels == [("builder", "shop", "dev", "post_hook", "orders")]
    results = collect_sorted(
        read_logged_results(dataset), "node_id", "status", "rows_inserted"
    )
    assert results == [("model.shop.orders", "success", 3)]


def test_suite_continues_after_check_failure_or_error(spark, dataset, caplog):
    suite = [
        checks.not_null("broken", "absent"),
        checks.row_count_between("many", 5),
        checks.unique("once", "id"),
    ]
    with BuildRun(dataset, "shop") as run:
        run.test(spark.range(3), suite)
    results = collect_sorted(
        dataset.read("meta_test_results"), "model_name", "status", "failures"
    )
    assert results == [
        ("broken", "error", None),
        ("many", "fail", 1),
        ("once", "pass", 0),
    ]
    assert "broken could not run" in caplog.text and "many found 1" in caplog.text


def test_failed_run_is_logged_once_across_retries(spark, dataset):
    for _ in range(2):
        with pytest.raises(ContractViolation), BuildRun(
            dataset, "shop", run_id="nightly"
        ) as run:
            run.build(Model("orders", contract=Contract("id int")), spark.range(3))
    assert collect_sorted(read_logged_results(dataset), "run_id", "status") == [
        ("nightly", "error")
    ]


def test_successful_next_day_retry_is_logged_under_original_run_date(
    spark, dataset, any_size
):
    with pytest.raises(ContractViolation), BuildRun(
        dataset, "shop", run_id="nightly"
    ) as first_run:
        first_run.started_at -= timedelta(days=1)
        first_run.build(Model("orders", contract=Contract("id int")), spark.range(3))
    with BuildRun(dataset, "shop", run_id="nightly") as retry:
        retry.build(Model("orders"), spark.range(3))
    assert collect_sorted(read_logged_results(dataset), "run_date", "status") == [
        (first_run.started_at.date(), "success")
    ]
    assert collect_sorted(dataset.read("meta_invocations"), "started_at") == [
        (first_run.started_at,)
    ]


def test_usage_by_tag_raises_when_start_job_is_not_retained(spark):
    with pytest.raises(LookupError, match="forgotten"):
        usage_by_tag(spark, [], since="a-tag-whose-job-is-gone")


def test_log_tables_exist_but_are_empty_when_capture_is_disabled(spark, dataset):
    with BuildRun(dataset, "shop", capture=False) as run:
        run.build(Model("orders"), spark.range(3))
    assert (
        read_logged_results(dataset).count()
        == dataset.read("meta_invocations").count()
        == 0
    )


def test_labelled_build_attributes_jobs_to_each_step(spark, odd_dir, odd_tables):
    crm_ids = {row["account_id"] for row in odd_tables["crm_accounts"]} - {None}
    billing_ids = {row["account_id"] for row in odd_tables["billing_changes"]} - {None}
    cost_df = labelled_build_cost(spark, odd_dir)
    assert collect_sorted(cost_df.drop("jobs", "tasks")) == [
        ("model", "dim_accounts", "builder", "accounts", "prod", len(crm_ids), True),
        ("post_hook", "dim_accounts", "builder", "accounts", "prod", 1, False),
        (
            "test",
            "known_accounts",
            "builder",
            "accounts",
            "prod",
            len(billing_ids - crm_ids),
            True,
        ),
    ]
    assert all(
        1 <= jobs <= tasks for jobs, tasks in collect_sorted(cost_df, "jobs", "tasks")
    )


def test_bootstrap_creates_empty_tables_and_populates_them_on_capture(
    spark, dataset, odd_dir, odd_tables
):
    created_df = metadata_bootstrap(spark, odd_dir, dataset.path, capture=False)
    assert all(dataset.table(name).exists for name in METADATA_TABLES)
    assert set(collect_sorted(created_df, "rows_after_capture")) == {(0,)}

    row_counts = dict(
        collect_sorted(
            metadata_bootstrap(spark, odd_dir, dataset.path),
            "object_name",
            "rows_after_capture",
        )
    )
    captured_run_ids = {
        run["run_id"] for run in odd_tables["build_runs"] if run["capture"]
    }
    result_keys = {
        (row["run_id"], row["node_id"])
        for row in odd_tables["run_results"]
        if row["run_id"] in captured_run_ids
    }
    assert (
        row_counts["meta_invocations"]
        == row_counts["meta_run_summaries"]
        == len(captured_run_ids)
    )
    assert (
        row_counts["meta_results"]
        == row_counts["meta_node_results"] + row_counts["meta_test_results"]
        == len(result_keys)
    )
    assert (
        row_counts["meta_nodes"]
        == row_counts["meta_current_nodes"]
        == len(odd_tables["project_nodes"])
    )
