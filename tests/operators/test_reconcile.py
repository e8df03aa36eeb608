from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.increments import append_missing
from tallyhouse.operators.reconcile import (
    delete_unmatched_rows,
    reconcile_table,
    replace_groups,
    replace_partitions,
)
from tallyhouse.sources.layout import Layout
from tests.support import list_data_files, create_df, collect_sorted

SCHEMA = "day date, account int, cents int"
KEYS = ["day", "account"]
FIRST = date(2025, 3, 1)
SECOND = date(2025, 3, 2)
THIRD = date(2025, 3, 3)
STORED_ROWS = [(FIRST, 1, 10), (SECOND, None, 20), (SECOND, 1, 30), (THIRD, 1, 40)]


@pytest.fixture
def fact(spark, dataset):
    """Yield a date-partitioned table and check on teardown that its first partition was not rewritten."""
    table = dataset.table("fact", Layout.by_date("day"))
    table.overwrite(create_df(spark, SCHEMA, *STORED_ROWS))
    first_partition_files = list_data_files(table, str(FIRST))
    yield table
    assert list_data_files(table, str(FIRST)) == first_partition_files


def test_reconcile_table_corrects_rows_in_scope_and_is_idempotent(spark, fact):
    source_df = create_df(
        spark,
        SCHEMA,
        (FIRST, 1, 99),
        (SECOND, None, 21),
        (SECOND, 1, 30),
        (SECOND, 2, 5),
    )
    report = reconcile_table(fact, source_df, KEYS, F.col("day") >= SECOND)

    assert collect_sorted(fact.read()) == [
        (FIRST, 1, 10),
        (SECOND, None, 21),
        (SECOND, 1, 30),
        (SECOND, 2, 5),
    ]
    assert (report.inserted, report.updated, report.deleted, report.unchanged) == (
        1,
        1,
        1,
        1,
    )
    assert (
        reconcile_table(fact, source_df, KEYS, F.col("day") >= SECOND).rows_written == 0
    )


def test_overwrites_only_partitions_present_in_source(spark, fact):
    report = replace_partitions(fact, create_df(spark, SCHEMA, (SECOND, 7, 7)))
    assert collect_sorted(fact.read()) == [
        (FIRST, 1, 10),
        (SECOND, 7, 7),
        (THIRD, 1, 40),
    ]
    assert report.partitions_replaced == (str(SECOND),)


def test_drops_touched_partition_without_source_rows(spark, fact):
    replace_partitions(
        fact,
        create_df(spark, SCHEMA, (FIRST, 7, 7)),
        touched=create_df(spark, "day date", (THIRD,)),
    )
    assert collect_sorted(fact.read()) == STORED_ROWS[:3]


def test_replaces_only_listed_groups(spark, fact, any_size):
    replace_groups(
        fact,
        create_df(spark, SCHEMA, (SECOND, 2, 5)),
        KEYS,
        create_df(spark, "day date", (SECOND,)),
    )
    assert collect_sorted(fact.read()) == [
        (FIRST, 1, 10),
        (SECOND, 2, 5),
        (THIRD, 1, 40),
    ]


def test_deletes_unmatched_rows_only_within_scope(spark, fact):
    arguments = (
        create_df(spark, "cents int", (20,), (20,)),
        ["cents"],
        F.col("day") > FIRST,
    )
    assert delete_unmatched_rows(fact, *arguments).deleted == 2
    assert collect_sorted(fact.read()) == STORED_ROWS[:2]
    assert delete_unmatched_rows(fact, *arguments).deleted == 0


def test_only_missing_keys_are_appended(spark, fact, any_size):
    files_before = list_data_files(fact)
    append_missing(fact, create_df(spark, SCHEMA, (FIRST, 1, 99), (THIRD, 2, 50)), KEYS)
    assert collect_sorted(fact.read()) == [*STORED_ROWS, (THIRD, 2, 50)]
    assert files_before < list_data_files(fact)


def test_append_missing_skips_key_stored_in_another_partition_at_any_size(
    spark, fact, any_size
):
    append_missing(
        fact, create_df(spark, SCHEMA, (THIRD, 9, 10), (THIRD, 9, 11)), ["cents"]
    )
    assert collect_sorted(fact.read()) == [*STORED_ROWS, (THIRD, 9, 11)]
