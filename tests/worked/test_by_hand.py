"""Check every job that has a SQL definition against hand-computed results, to catch bugs shared by both versions."""

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.labels import LABELS, UNLABELLED
from tallyhouse.plans.definitions import get_definition_sql
from tests.support import assert_same_rows, collect_sorted, run_selected, write_inputs
from tests.worked.shop import (
    FIRST,
    HOUR_MS,
    LARGE_BYTE_COUNT,
    SECOND,
    TABLES,
    THIRD,
    march_datetime,
    march_date,
)

NONE, NO_LABEL = UNLABELLED, ",".join(LABELS)

# Each job name maps to the columns to compare, followed by the expected rows.
EXPECTED_ACCOUNTS = {
    "merge_when_changed": [
        "account_id created_at updated_at",
        *[(1, FIRST, THIRD), (2, FIRST, FIRST), (3, FIRST, FIRST), (4, THIRD, THIRD)],
    ],
    "merge_always": [
        "account_id updated_at",
        (1, THIRD),
        (2, SECOND),
        (3, FIRST),
        (4, THIRD),
    ],
    "merge_compare_subset": [
        "account_id score rewrites",
        (1, 2.0, 1),
        (2, 1.0, 0),
        (3, 1.0, 0),
        (4, 1.0, 0),
    ],
    "merge_collated_key": [
        "email account_id updated_at",
        ("A@X", 4, THIRD),
        ("b@x", 2, FIRST),
        ("c@x", 3, FIRST),
    ],
    "merge_plan": [
        "*",
        (1, "update", ["city", "segment"]),
        (2, "retain", []),
        (3, "retain", []),
        (4, "insert", []),
    ],
    "merge_savings_by_run": [
        "*",
        (FIRST, 3, 0, 0, 0, None),
        (SECOND, 0, 1, 1, 1, 0.5),
        (THIRD, 1, 1, 0, 2, 0.0),
    ],
    "merge_changed_columns": [
        "*",
        *[("score", 1, 1, 0, 0), ("city", 1, 0, 0, 0), ("segment", 1, 0, 0, 1)],
        *[
            (name, 0, 0, 0, 0)
            for name in ("account_name", "email", "tags", "last_seen_at")
        ],
    ],
    "merge_source_rejects": [
        "row_id reason copies",
        (6, "null_key", 1),
        (7, "conflict", 1),
        (8, "redelivered", 2),
    ],
    "sync_delete": [
        "account_id action",
        (1, "keep"),
        (2, "protected"),
        (3, "delete"),
        (4, "keep"),
    ],
    "account_snapshot": [
        "account_id valid_from valid_to",
        *[(1, FIRST, SECOND), (1, SECOND, THIRD), (1, THIRD, None)],
        *[(2, FIRST, THIRD), (3, FIRST, SECOND), (4, THIRD, None)],
    ],
    "stream_account_snapshot": [
        "account_id valid_to",
        (1, THIRD),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ],
    "snapshot_as_of": [
        "as_of account_id valid_from",
        *[
            (march_datetime(10), 1, FIRST),
            (march_datetime(10), 2, FIRST),
            (march_datetime(10), 3, FIRST),
        ],
        *[
            (march_datetime(20, 12), 1, FIRST),
            (march_datetime(20, 12), 2, FIRST),
            (THIRD, 1, THIRD),
            (THIRD, 4, THIRD),
        ],
    ],
    "ci_filter": ["row_id", (1,), (4,)],
    "upper_filter": [
        "row_id by_collation",
        (1, True),
        (2, False),
        (4, True),
        (5, False),
    ],
    "ci_sort": [
        "position account_name",
        (1, "Ash"),
        (2, "Äsh"),
        (3, "birch"),
        (4, "Cedar"),
    ],
    "ci_key_collisions": ["*", ("A@X", 2, 2, 1)],
    "ci_join": ["invoice_id matched_account_id", (1, 1), (1, 4), (2, None), (4, None)],
    "collated_table_build": [
        "*",
        *[
            ("account_name", False, 4, 4),
            ("email", True, 3, 4),
            ("city", True, 3, 3),
            ("segment", True, 3, 4),
        ],
    ],
    "collation_full_refresh": [
        "phase row_count matches",
        *[("initial", 6, 0), ("incremental", 9, 0), ("full_refresh", 9, 2)],
    ],
}
EXPECTED_BILLING = {
    "billing_merge_changes": [
        "status updated_on",
        ("paid", march_date(21)),
        ("lost", march_date(28)),
        ("open", march_date(25)),
    ],
    "stream_billing_merge": [
        "invoice_id status amount_cents",
        (1, "paid", 100),
        (2, "lost", 70),
        (4, "open", 5),
    ],
    "history_from_log": [
        "change_id valid_to",
        (1, march_datetime(21)),
        (2, None),
        (4, march_datetime(23)),
        (5, None),
        (6, march_datetime(30)),
        (8, None),
    ],
    "billing_point_in_time": [
        "invoice_id segment_then",
        (1, "Startup"),
        (2, None),
        (4, "Enterprise"),
    ],
    "fact_drift_report": [
        "account_id state",
        (1, "ok"),
        (2, "ok"),
        (3, "missing"),
        (9, "extra"),
    ],
    "fact_self_repair": [
        "account_id amount_cents repaired",
        (1, 100, False),
        (2, 5, False),
        (3, 70, True),
    ],
    "replace_partitions": ["invoice_id replaced", (1, False), (2, False), (4, True)],
    "materialize_strategies": [
        "strategy invoice_id",
        *[
            (strategy, invoice_id)
            for strategy in ("table", "view", "incremental", "full_refresh")
            for invoice_id in (1, 2, 4)
        ],
        ("incremental", 3),
    ],
    "repair_lookback_coverage": [
        "lookback_days missed_changes missed_lines",
        *[(0, 6, 4), (1, 6, 4), (3, 5, 3), (7, 4, 3), (14, 0, 0), (28, 0, 0)],
    ],
    "daily_warehouse_build": [
        "segment lines amount_cents",
        *[("startup", 1, 100), ("public", 1, 70), ("enterprise", 1, 5)],
    ],
}
EXPECTED_QUALITY = {
    "data_test_suite": [
        "check_name failures",
        *[
            ("crm_account_not_null", 1),
            ("crm_account_unique", 1),
            ("crm_not_empty", 0),
            ("billing_account_known", 2),
        ],
        *[("billing_amount_not_null", 2), ("billing_date_not_null", 0)],
        *[("billing_change_unique", 1), ("billing_status_accepted", 1)],
    ],
    "check_required_fields": [
        "row_id column_name",
        *[(6, "account_id"), (6, "account_name"), (6, "email"), (9, "segment")],
    ],
    "check_accepted_values": [
        "*",
        ("segment", "startup", 2, True),
        ("status", "lost", 1, False),
    ],
    "check_relationships": ["*", ("billing_account", 9, 2), ("result_job", 99, 1)],
    "check_unique": ["*", (1, 1, 8, 2)],
    "check_group_size": ["*", (1, 8, "too_many"), (3, 0, "too_few")],
    "contract_audit": [
        "column_name fault",
        ("city", "wrong_collation"),
        ("note", "extra"),
    ],
    "untested_models": ["node_id dependents", ("mart", 1), ("top", 0)],
    "seed_load": [
        "*",
        *[("a/crm.csv", "loaded", 2, 2), ("a/billing.csv", "loaded", 2, 2)],
        *[("b/billing.csv", "bad_rows", 3, 0), ("b/crm.csv", "bad_header", 1, 0)],
    ],
    "seed_billing_rows": [
        "line_no fault",
        (2, None),
        (4, None),
        (2, "bad_amount"),
        (3, "bad_date"),
        (4, "bad_shape"),
    ],
    "seed_and_build": ["*", ("Startup", march_date(1), 1, 5), (None, None, 1, 0)],
}
EXPECTED_COST = {
    "job_log_load": [
        "job_date",
        *[(march_date(10),)] * 9,
        *[(march_date(11),)] * 3,
        (march_date(17),),
    ],
    "job_attribution": [
        "job_id origin",
        *[(job_id, "node") for job_id in (1, 6, 9, 13)],
        *[(job_id, "statement") for job_id in (2, 3, 4, 7, 8)],
        *[(5, "hook"), (10, "ad_hoc"), (11, "ad_hoc"), (12, "ad_hoc")],
    ],
    "unreported_job_cost": [
        "resource_type model_name jobs bytes_billed",
        ("post_hook", "base", 1, 16),
    ],
    "hook_run_attribution": ["*", (5, 1, "r1", "base", 16)],
    "label_inheritance": [
        "job_id source_job_id steps",
        (2, 1, 1),
        (3, 1, 2),
        (4, 1, 3),
        (7, 6, 1),
        (8, 6, 2),
    ],
    "cost_per_run": [
        "run_id main_jobs jobs bytes_billed",
        ("r1", 3, 8, 1111),
        ("r2", 1, 1, LARGE_BYTE_COUNT),
        ("r3", 0, 0, 0),
    ],
    "cost_rollup": [
        "level resource_type jobs slot_ms",
        *[(0, None, 13, 241), (1, None, 5, 91), (1, None, 8, 150), (2, "model", 3, 85)],
        *[(3, "model", 2, 25), (3, "model", 1, 60)],
        *[
            (level, *totals)
            for level in (2, 3)
            for totals in (("post_hook", 1, 0), ("test", 1, 6), (NONE, 8, 150))
        ],
    ],
    "cost_per_test": ["*", ("check", 2, 1, 1, 64, 6, 64.0)],
    "model_total_cost": [
        "*",
        ("base", LARGE_BYTE_COUNT + 1, 16, 64, LARGE_BYTE_COUNT + 81),
        ("mart", 32, 0, 0, 32),
        ("top", 0, 0, 0, 0),
    ],
    "label_coverage": [
        "missing bytes_share",
        ("", 113 / 1127),
        (NO_LABEL, 1014 / 1127),
        (NO_LABEL, 1.0),
        ("", 1.0),
    ],
    "costliest_models_weekly": [
        "place model_name previous_bytes",
        *[(1, "mart", None), (2, "base", None), (1, "base", 17)],
    ],
    "weekly_cost_change": [
        "project from_new from_retired from_size",
        *[("shop", 0, -112, LARGE_BYTE_COUNT - 1), (NONE, 0, -1314, 0)],
    ],
    "wasted_cost": [
        "*",
        ("shop", 5, 0, 1, 91, 0, 10, 10 / 91),
        (NONE, 8, 1, 1, 150, 10, 20, 0.2),
    ],
    "merge_opt_in_effect": ["*", ("base", 1, 1, 0.0, 2.0, 30.0, 15.0)],
    "merge_opt_in_candidates": [
        "node_id plain_slot_ms expected_saving_ms",
        *[("base", 150.0, 135.0), ("mart", 60.0, 54.0)],
    ],
    "full_refresh_cost": [
        "node_id incremental_bytes",
        ("base", (15 + LARGE_BYTE_COUNT) / 2),
        ("mart", 1032.0),
    ],
    "needless_reruns": ["*", ("mart", 1, 1032, 60), ("check", 1, 64, 6)],
    "slot_usage_hourly": [
        "hour slot_ms",
        (march_datetime(10, 1), 2.0),
        (march_datetime(10, 2), 4.0),
    ],
    "unread_tables": ["*", ("t.mart", 1, 32, march_datetime(10, 1))],
    "table_chargeback": [
        "principal tables reads",
        ("analyst", 1, 2),
        ("builder", 1, 1),
    ],
    "repeated_query_cost": ["*", (10, 1, 1, 200)],
    "collation_candidates": ["*", ("t.base", "city", 2, 300, 0)],
    "event_log_cost": [
        "model_name jobs tasks run_ms",
        ("base", 1, 2, 10),
        (NONE, 1, 1, 5),
    ],
    "feed_cost": [
        "resource_type jobs failed_jobs bytes_billed",
        *[
            ("model", 1, 0, 1),
            ("model", 1, 0, 32),
            ("post_hook", 1, 0, 16),
            ("test", 1, 0, 64),
            (NONE, 5, 0, 1014),
        ],
        *[(NONE, 3, 1, 300), ("model", 1, 0, LARGE_BYTE_COUNT)],
    ],
    "stream_job_cost_hourly": [
        "hour resource_type jobs",
        *[
            (march_datetime(10), "model", 1),
            (march_datetime(10), "post_hook", 1),
            (march_datetime(10), NONE, 3),
        ],
        *[
            (march_datetime(10, 1), "model", 1),
            (march_datetime(10, 1), "test", 1),
            (march_datetime(10, 1), NONE, 2),
        ],
        *[
            (march_datetime(11), NONE, 1),
            (march_datetime(11, 1), NONE, 2),
            (march_datetime(17), "model", 1),
        ],
    ],
    "stream_job_attribution": [
        "node_id bytes_billed",
        ("base", 1),
        ("mart", 32),
        ("check", 64),
        ("base", LARGE_BYTE_COUNT),
    ],
    "stream_budget_alerts": [
        "*",
        ("shop", march_date(17), 13, march_datetime(17), LARGE_BYTE_COUNT),
    ],
}
EXPECTED_RUNS = {
    "run_artifact_capture": [
        "run_id duration_ms",
        *[
            ("r1", HOUR_MS),
            ("r1", HOUR_MS),
            ("r1", HOUR_MS // 2),
            ("r3", HOUR_MS),
            *[("r3", None)] * 3,
        ],
    ],
    "node_current_state": [
        "node_id last_good_at",
        *[
            ("base", march_datetime(17)),
            ("mart", march_datetime(10)),
            ("top", None),
            ("check", march_datetime(17)),
        ],
    ],
    "failure_streaks": [
        "*",
        ("check", "r1", "prod", march_datetime(10), 1, 3, march_datetime(17)),
    ],
    "feed_runs": [
        "nodes failed_nodes rows_written outcome",
        *[(3, 1, 8, "failed"), (2, 0, 3, "ok"), (4, 1, 0, "stopped")],
    ],
    "feed_checks": [
        "run_date failures pass_rate",
        (march_date(10), 3, 0.0),
        (march_date(17), 0, 1.0),
        (march_date(28), 0, None),
    ],
    "report_refresh": [
        "refresh report_date jobs runs failed_checks",
        *[
            (1, march_date(10), 9, 1, 1),
            (1, march_date(11), 3, 0, 0),
            (1, march_date(17), 0, 1, 0),
        ],
        *[
            (2, march_date(10), 9, 1, 1),
            (2, march_date(11), 3, 0, 0),
            (2, march_date(17), 1, 1, 0),
            (2, march_date(28), 0, 1, 0),
        ],
    ],
    "manifest_capture": [
        "node_id parents children tests column_count",
        *[
            ("raw", 0, 1, 0, 0),
            ("base", 1, 2, 1, 2),
            ("mart", 1, 1, 0, 0),
            ("top", 1, 0, 0, 0),
            ("check", 1, 0, 0, 0),
        ],
    ],
    "lineage_upstream_cost": [
        "ancestors upstream_bytes",
        (0, 0),
        (1, LARGE_BYTE_COUNT + 1),
        (1, LARGE_BYTE_COUNT + 1),
        (2, LARGE_BYTE_COUNT + 33),
    ],
    "full_refresh_impact": [
        "node_id distance",
        ("base", 0),
        ("mart", 1),
        ("check", 1),
        ("top", 2),
    ],
    "run_critical_path": [
        "run_id critical_ms depth",
        *[("r1", 2 * HOUR_MS, 2), ("r2", 2 * HOUR_MS, 2), ("r3", HOUR_MS, 3)],
    ],
    "failure_impact": ["*", ("r1", "check", 0, 0, 0), ("r3", "base", 3, 1, 2)],
    "dependency_drift": [
        "*",
        ("base", "raw.a", "unused", 0, None),
        ("base", "raw.b", "undeclared", 2, march_datetime(10, 0, 30)),
    ],
    "failing_table_reads": [
        "*",
        ("t.base", "analyst", 2, 300, march_datetime(11), march_datetime(11, 1)),
    ],
}
EXPECTED_PAGES = {
    "wrap_lines": ["*", (1, 0, f"R&D {'x' * 32}"), (1, 1, "y" * 70)],
    "wrap_and_rejoin": [
        "*",
        (1, f"R&amp;D {'x' * 32}\n{'y' * 70}", 2, 70),
        (2, "", 0, 0),
    ],
    "escape_markup": [
        "as_attribute heading",
        ("&lt;a b=&quot;c&quot;&gt;&amp;amp;", "STRASSE?A&amp;B"),
    ],
    "overlay_facts": [
        "*",
        (1, "owner", None, "inline", 1),
        (1, "Owner", "Elm", "file", 0),
    ],
    "overlay_palette": [
        "value origin",
        ("__BG__", "default"),
        ("red", "override"),
        ("1", "added"),
        ("", "default"),
    ],
    "replace_tokens": [
        "painted",
        ("white white __bg__",),
        ("__EDGE__  __bg__",),
        *[(None,)] * 4,
    ],
    "variant_fanout": [
        "template_id variant overwritten",
        *[
            (1, "light", True),
            (1, "dark", False),
            (2, "light", False),
            (3, "light", False),
        ],
    ],
    "stale_output_removal": [
        "file_name action freed_bytes",
        *[
            ("top-light.svg", "create", 0),
            ("top-dark.svg", "rewrite", 0),
            ("a.txt", "keep", 0),
        ],
        *[("note-light.svg", "create", 0), ("note-dark.svg", "delete", 2)],
    ],
    "normalise_cast_lines": [
        "line_no text role role_known",
        (0, "a", "muted", True),
        (2, "", "loud", False),
    ],
    "spec_validate": [
        "fault",
        ("missing_title",),
        ("bad_accent",),
        ("missing_name",),
        ("bad_role",),
    ],
}
EXPECTED = (
    EXPECTED_ACCOUNTS
    | EXPECTED_BILLING
    | EXPECTED_QUALITY
    | EXPECTED_COST
    | EXPECTED_RUNS
    | EXPECTED_PAGES
)


class TestShop:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, tmp_path_factory):
        data_dir = write_inputs(tmp_path_factory.mktemp("shop"), **TABLES)
        return run_selected(
            request,
            lambda name: collect_sorted(
                JOBS[name](spark, data_dir), *EXPECTED[name][0].split()
            ),
        )

    @pytest.mark.parametrize("name", EXPECTED)
    def test_job_returns_expected_rows(self, outcomes, name):
        assert_same_rows(outcomes[name].result(), EXPECTED[name][1:])


def test_every_job_with_sql_definition_has_expected_results():
    jobs_with_sql = {name for name, job in JOBS.items() if get_definition_sql(job)}
    assert jobs_with_sql == {
        *EXPECTED,
        "cost_anomalies",
        "learn_cost_forecast",
        "source_freshness",
    }


def test_cost_anomalies_flags_only_days_far_above_series_median(spark, tmp_path):
    def collect_anomalies(*costs: int) -> list[tuple]:
        daily_overrides = [
            {"job_id": day, "created_at": march_datetime(day), "bytes_billed": cost}
            for day, cost in enumerate(costs, 1)
        ]
        data_dir = write_inputs(
            tmp_path / str(len(costs)),
            job_log=[TABLES["job_log"][0] | overrides for overrides in daily_overrides],
        )
        return collect_sorted(
            JOBS["cost_anomalies"](spark, data_dir),
            "job_date",
            "median_bytes",
            "mad_bytes",
        )

    assert collect_anomalies(9, 10, 10, 10, 11, 20, 21) == [(march_date(7), 10.0, 1.0)]
    assert collect_anomalies(9, 10, 10, 10, 11, 99) == []


def test_cost_forecast_extrapolates_linear_trend_including_days_without_jobs(
    spark, tmp_path
):
    daily_overrides = [
        {"job_id": day, "created_at": march_datetime(day), "bytes_billed": cost}
        for day, cost in ((1, 6), (3, 12))
    ]
    data_dir = write_inputs(
        tmp_path,
        job_log=[TABLES["job_log"][0] | overrides for overrides in daily_overrides],
    )
    assert collect_sorted(JOBS["learn_cost_forecast"](spark, data_dir))[:2] == [
        ("shop", march_date(4), 12.0),
        ("shop", march_date(5), 15.0),
    ]


def test_source_freshness_reports_missing_days_for_stale_or_empty_sources(
    spark, tmp_path
):
    changes = [{"changed_at": march_datetime(1), "received_at": march_datetime(1, 2)}]
    data_dir = write_inputs(
        tmp_path,
        billing_changes=changes,
        job_log=[{"created_at": march_datetime(3), "exported_at": march_datetime(3)}],
    )
    assert collect_sorted(JOBS["source_freshness"](spark, data_dir)) == [
        ("billing_changes", march_date(1), 1, 2 * HOUR_MS),
        *[("billing_changes", march_date(day), 0, None) for day in (2, 3)],
        *[("crm_accounts", march_date(day), 0, None) for day in (1, 2, 3)],
        ("job_log", march_date(3), 1, 0),
    ]
    assert JOBS["source_freshness"](spark, data_dir, until=march_date(4)).count() == 10


def test_untested_models_counts_transitive_dependents(spark, tmp_path):
    untested_df = JOBS["untested_models"](
        spark, write_inputs(tmp_path, project_nodes=TABLES["project_nodes"][:3])
    )
    assert collect_sorted(untested_df, "node_id", "dependents") == [
        ("base", 2),
        ("mart", 1),
        ("top", 0),
    ]
