"""Check report physical plans for column pruning, predicate pushdown and the absence of Cartesian joins."""

import inspect
import re

import pytest

from tallyhouse.jobs import JOBS
from tests.support import (
    FORCE_SKEW_JOIN_CONF,
    get_physical_plan,
    run_selected,
    settings,
)

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse" not in inspect.signature(job).parameters
]
QUERY_TEXT_JOBS = {
    "collation_candidates",
    "repeated_query_cost",
    "approx_table_readers",
    "approx_frequent_queries",
}
ROW_WISE_JOBS = {
    "contract_audit",
    "escape_markup",
    "asset_labels",
    "spec_validate",
    "normalise_cast_lines",
}


@pytest.fixture(scope="module")
def plan_of(request, spark, data_root):
    with settings(
        spark, FORCE_SKEW_JOIN_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        futures = run_selected(
            request, lambda name: JOBS[name](spark, str(data_root / "sf0.001"))
        )
        yield lambda name: get_physical_plan(futures[name].result())


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_plan_avoids_expensive_operations(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert bool(re.search("ReadSchema: .*query_text", plan)) == (
        name in QUERY_TEXT_JOBS
    )
    assert not re.search("Exchange .*query_text", plan)
    assert name not in ROW_WISE_JOBS or "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("cost_per_test", "EqualTo(resource_type,test)"),
        ("merge_plan", "EqualTo(extracted_at,"),
        ("snapshot_as_of", "LessThanOrEqual(extracted_at,"),
        ("check_required_fields", "IsNull(email)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)
