import pytest

from tallyhouse.functions.collation import collate_columns
from tallyhouse.operators import checks
from tallyhouse.operators.contracts import Contract, ContractErrors, ContractViolation
from tests.support import create_df, get_physical_plan, collect_sorted

CONTRACT = Contract("id bigint, city string, score double", not_null=["id", "city"])


def test_counts_failures_for_each_check_type(spark):
    df = create_df(
        spark,
        "id int, state string",
        (1, "on"),
        (1, "ON"),
        (1, None),
        (None, "off"),
        (None, ""),
        (7, "on"),
    )
    suite = [
        checks.not_null("filled", "id"),
        checks.unique("once", "id"),
        checks.accepted_values("known", "state", ["on", "off"]),
        checks.relationship("linked", "id", "parents", "key"),
        checks.row_count_between("some", least=1),
        checks.row_count_between("few", least=0, most=5),
    ]
    tables = {"parents": create_df(spark, "key int", (7,), (7,), (None,))}
    failures = dict(collect_sorted(checks.count_failures(df, suite, tables.get)))
    assert failures == {
        "filled": 2,
        "once": 1,
        "known": 2,
        "linked": 3,
        "some": 0,
        "few": 1,
    }


def test_row_level_checks_share_one_scan(spark, dataset):
    df = dataset.save("rows", create_df(spark, "id int, state string", (1, "on")))
    suite = [
        checks.not_null("a", "id"),
        checks.not_null("b", "state"),
        checks.accepted_values("c", "state", ["on"]),
    ]
    assert get_physical_plan(checks.count_failures(df, suite)).count("FileScan") == 1


def test_contract_reorders_columns_to_match_schema(spark):
    df = create_df(spark, "score double, city string, id bigint", (None, "Oslo", 1))
    assert collect_sorted(CONTRACT.enforce(df)) == [(1, "Oslo", None)]


def test_contract_reports_all_violations_at_once(spark):
    df = create_df(
        spark,
        "id int, city string, rank double",
        (None, None, 1.0),
        (1, None, 1.0),
        (2, "Oslo", None),
    )
    with pytest.raises(ContractViolation) as exc_info:
        CONTRACT.enforce(df)
    assert exc_info.value.faults == ContractErrors(
        ("score",), ("rank",), ("id",), null_rows=2
    )


def test_contract_reports_collation_mismatch_as_wrong_type_and_duplicate_column_as_extra(
    spark,
):
    df = collate_columns(create_df(spark, CONTRACT.columns), ["city"]).select("*", "id")
    assert CONTRACT.faults(df) == ContractErrors(
        extra_columns=("id",), wrong_types=("city",)
    )
