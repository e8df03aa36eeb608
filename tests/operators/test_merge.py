from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.functions.collation import collate_columns
from tallyhouse.operators.change_feed import apply_change_feed
from tallyhouse.operators.lookup import read_candidate_rows
from tallyhouse.operators.merge import MergeSpec, merge_into
from tallyhouse.sources.layout import PARTITION_BYTES_SETTING, Layout
from tallyhouse.sources.table import SchemaChangedError, Table
from tests.support import (
    list_data_files,
    create_df,
    get_physical_plan,
    collect_sorted,
    settings,
)

SCHEMA = "id int, city string"
MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)
ALWAYS_UPDATE_SPEC = MergeSpec(["id"], updated_column="updated_at")
SKIP_UNCHANGED_SPEC = replace(ALWAYS_UPDATE_SPEC, skip_unchanged=True)


@pytest.fixture
def cities(spark, dataset):
    """Create a table with three rows, one per partition."""
    table = dataset.table("cities", Layout("part", "id", ["id"]))
    merge_into(
        table,
        create_df(spark, SCHEMA, (1, "Oslo"), (2, None), (3, "Bern")),
        ALWAYS_UPDATE_SPEC,
        MONDAY,
    )
    return table


def test_writes_only_new_and_changed_rows(spark, cities, any_size):
    unchanged_files = list_data_files(cities, "1", "3")
    report = merge_into(
        cities,
        create_df(spark, SCHEMA, (1, "Oslo"), (2, "Rome"), (4, None)),
        SKIP_UNCHANGED_SPEC,
        TUESDAY,
    )

    rows = collect_sorted(cities.read())
    assert rows == [
        (1, "Oslo", MONDAY),
        (2, "Rome", TUESDAY),
        (3, "Bern", MONDAY),
        (4, None, TUESDAY),
    ]
    assert (report.inserted, report.updated, report.unchanged, report.rows_written) == (
        1,
        1,
        1,
        2,
    )
    assert list_data_files(cities, "1", "3") == unchanged_files


def test_merge_without_changes_writes_nothing(spark, cities):
    version = cities.version
    report = merge_into(
        cities,
        create_df(spark, SCHEMA, (1, "Oslo"), (2, None)),
        SKIP_UNCHANGED_SPEC,
        TUESDAY,
    )
    assert (report.unchanged, report.rows_written, cities.version) == (2, 0, version)


def test_skip_unchanged_is_disabled_by_default(spark, cities):
    report = merge_into(
        cities, create_df(spark, SCHEMA, (1, "Oslo")), ALWAYS_UPDATE_SPEC, TUESDAY
    )
    assert report.updated == 1
    assert collect_sorted(cities.read(["1"])) == [(1, "Oslo", TUESDAY)]


@pytest.mark.parametrize(
    "spec", [ALWAYS_UPDATE_SPEC, SKIP_UNCHANGED_SPEC], ids=["plain", "aware"]
)
@pytest.mark.parametrize(
    ("rows", "problem"),
    [([(None, "Rome")], "null key"), ([(1, "Rome"), (1, "Rome")], "key twice")],
)
def test_null_or_duplicate_key_fails_merge_without_committing(
    spark, dataset, cities, spec, rows, problem
):
    for table in (cities, dataset.table("new")):
        with pytest.raises(SparkRuntimeException, match=problem):
            merge_into(
                table, create_df(spark, SCHEMA, (9, "Riga"), *rows), spec, TUESDAY
            )
    assert (dataset.table("cities").version, dataset.table("new").exists) == (1, False)


def test_schema_change_requires_full_refresh(spark, cities):
    with pytest.raises(SchemaChangedError, match="city, town"):
        merge_into(
            cities,
            create_df(spark, "id int, town string", (1, "Oslo")),
            SKIP_UNCHANGED_SPEC,
            TUESDAY,
        )


def test_rejects_invalid_merge_spec(spark, cities):
    with pytest.raises(ValueError, match="list of columns"):
        MergeSpec("id")
    with pytest.raises(ValueError, match="no effect"):
        MergeSpec(["id"], compare=["city"])
    with pytest.raises(ValueError, match="source lacks: town"):
        merge_into(
            cities,
            create_df(spark, SCHEMA),
            replace(SKIP_UNCHANGED_SPEC, compare=["town"]),
        )


@pytest.mark.parametrize(
    "value",
    [
        "map('k', n)",
        "parse_json(string(n))",
        "array(named_struct('k', string(n) COLLATE UNICODE_CI))",
        "cast(n AS decimal(30, 2))",
        "binary(string(n))",
    ],
)
def test_merges_columns_of_any_type_in_any_order(spark, dataset, value):
    def merge(*rows, columns):
        source_df = create_df(spark, "id int, n int", *rows).selectExpr(*columns)
        return merge_into(
            dataset.table("values"), source_df, MergeSpec(["id"], skip_unchanged=True)
        )

    merge((1, 1), (2, 2), columns=["id", f"{value} AS value"])
    report = merge((1, 1), (2, 3), columns=[f"{value} AS value", "id"])
    assert (report.unchanged, report.updated, dataset.read("values").count()) == (
        1,
        1,
        2,
    )


@pytest.mark.parametrize("name", ["id", "old", "new", "action", "row", "order id"])
def test_merges_key_only_table_with_any_column_name(spark, dataset, name):
    table = dataset.table("keys")
    for num_rows in (1, 3):
        report = merge_into(
            table,
            spark.range(num_rows).toDF(name),
            MergeSpec([name], skip_unchanged=True),
        )
    assert (report.inserted, report.unchanged) == (2, 1)


def test_case_change_in_collated_key_updates_existing_row(spark, dataset, any_size):
    table = dataset.table("contacts", Layout.by_hash(["email"], 16))
    spec = MergeSpec(["email"], skip_unchanged=True)
    for emails in (["a@x", "b@x", "é@x"], ["A@X", "b@x", "e@x"]):
        report = merge_into(
            table,
            collate_columns(create_df(spark, "email string", *zip(emails)), ["email"]),
            spec,
        )
    assert collect_sorted(table.read()) == [("A@X",), ("b@x",), ("e@x",), ("é@x",)]
    assert (report.inserted, report.updated, report.unchanged) == (1, 1, 1)


def test_multi_run_merge_matches_sequential_merges(spark, dataset):
    random = Random(1)
    source_rows = [
        (
            run,
            key,
            random.choice(["a", "A", None]),
            random.random(),
            random.random() < 0.15,
        )
        for run in range(9)
        for key in random.sample(range(60), 40)
    ]
    expected = {}
    for run, key, tracked_value, untracked_value, is_deleted in source_rows:
        if is_deleted:
            expected.pop(key, None)
        elif key not in expected:
            expected[key] = (key, tracked_value, untracked_value, run, run, 0)
        elif tracked_value != expected[key][1]:
            expected[key] = (
                key,
                tracked_value,
                untracked_value,
                expected[key][3],
                run,
                expected[key][5] + 1,
            )

    audit_columns = {
        "created_column": "created",
        "updated_column": "updated",
        "rewrites_column": "rewrites",
    }
    spec = MergeSpec(
        ["id"],
        skip_unchanged=True,
        compare=["watched"],
        run_column="run",
        delete_column="gone",
        **audit_columns,
    )
    source_df = create_df(
        spark,
        "run int, id int, watched string, volatile double, gone boolean",
        *source_rows,
    )
    table = dataset.table("merged")
    for run_filter in ("run < 4", "run = 4", "run > 4"):
        merge_into(table, source_df.where(run_filter), spec)
    assert collect_sorted(table.read()) == sorted(expected.values())


def test_small_batch_prunes_partitions_and_avoids_shuffle(spark, dataset):
    table = dataset.table("large", Layout.by_hash(["id"], 8))
    table.overwrite(spark.range(100_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        candidates_df = read_candidate_rows(
            table, create_df(spark, "id bigint", (7,)), ["id"]
        )
        assert collect_sorted(candidates_df) == [(7,)]
    assert sum(table.path in path for path in candidates_df.inputFiles()) == 1
    assert "hashpartitioning" not in get_physical_plan(candidates_df)


class TestChangeFeed:
    SPEC = MergeSpec(["id"], skip_unchanged=True, delete_column="deleted")
    MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)

    @pytest.fixture
    def fact(self, dataset):
        return dataset.table("fact", Layout.by_date("day"))

    def apply(self, table, *changes):
        changes_df = create_df(
            table.spark, "sequence int, id int, day date, deleted boolean", *changes
        )
        return apply_change_feed(table, changes_df, self.SPEC, "sequence")

    def test_only_newer_change_restores_deleted_row(self, fact, any_size):
        self.apply(
            fact,
            (1, 1, self.MARCH, False),
            (5, 1, self.MARCH, True),
            (6, 2, self.MARCH, True),
        )
        self.apply(
            fact,
            (3, 1, self.APRIL, False),
            (7, 2, self.APRIL, False),
            (7, 2, self.APRIL, False),
        )
        assert collect_sorted(fact.read()) == [(2, self.APRIL)]

    def test_noop_change_writes_no_rows_but_supersedes_older_changes(self, fact):
        self.apply(fact, (1, 1, self.MARCH, False))
        assert self.apply(fact, (9, 1, self.MARCH, False)).rows_written == 0
        self.apply(fact, (5, 1, self.APRIL, False))
        assert collect_sorted(fact.read()) == [(1, self.MARCH)]

    def test_partition_value_change_removes_row_from_old_partition(
        self, fact, any_size
    ):
        self.apply(fact, (0, 1, None, False))
        self.apply(fact, (1, 1, self.MARCH, False))
        self.apply(fact, (2, 1, self.APRIL, False))
        assert list_data_files(fact) == list_data_files(fact, "2025-04-01")
        assert collect_sorted(fact.spark.sql(f"SHOW PARTITIONS {fact.sql_name}")) == [
            ("day=2025-04-01",)
        ]

    def test_small_batch_prunes_sequence_and_fact_table_partitions(
        self, spark, fact, monkeypatch
    ):
        day = F.date_add(F.lit(self.MARCH), F.expr("int(id div 200)")).alias("day")
        initial_df = spark.range(4000).select(
            F.col("id").cast("int"), day, F.lit(False).alias("deleted")
        )
        with settings(spark, {PARTITION_BYTES_SETTING: "2600"}):
            apply_change_feed(
                fact,
                initial_df.withColumn("sequence", F.col("id")),
                self.SPEC,
                "sequence",
            )

        files_read = defaultdict(set)
        original_read = Table.read

        def read_spy(table, partitions=None):
            files_read[table.name].update(
                (df := original_read(table, partitions)).inputFiles()
            )
            return df

        monkeypatch.setattr(Table, "read", read_spy)
        assert self.apply(fact, (5000, 2100, self.APRIL, False)).updated == 1
        assert (
            len(list_data_files(fact.companion("sequences"))) > 10
            and len(list_data_files(fact)) > 20
        )
        assert {name: len(files) for name, files in files_read.items()} == {
            "fact": 1,
            "fact_sequences": 1,
        }
