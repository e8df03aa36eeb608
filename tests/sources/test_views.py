import pytest

from tallyhouse.build.model import Model, materialize
from tallyhouse.build.strategies import View
from tallyhouse.plans.runs import (
    manifest_capture,
    metadata_bootstrap,
    run_artifact_capture,
)
from tallyhouse.sources.dataset import Dataset
from tests.support import create_df, collect_sorted, reopen_dataset


@pytest.mark.parametrize("as_sql", [True, False], ids=["sql", "frame"])
def test_view_reflects_source_table_rebuilds_and_appends(spark, dataset, as_sql):
    materialize(dataset, Model("numbers"), spark.range(3))
    query = (
        "SELECT * FROM {dataset}.numbers WHERE id % 2 = 0"
        if as_sql
        else dataset.read("numbers").where("id % 2 = 0")
    )
    materialize(dataset, Model("even", View()), query)
    for row_count in (9, 0, 5):
        materialize(dataset, Model("numbers"), spark.range(row_count))
        assert dataset.read("even").count() == (row_count + 1) // 2
    dataset.table("numbers").append(spark.range(10, 11))
    assert collect_sorted(dataset.read("even")) == [(0,), (2,), (4,), (10,)]


def test_nested_views_are_restored_in_new_session(spark, dataset):
    dataset.save("names", create_df(spark, "name string", ("Ash",), ("ASH",), ("Elm",)))
    materialize(
        dataset,
        Model("people", View(), ignore_case=["name"]),
        "SELECT * FROM {dataset}.names",
    )
    materialize(
        dataset,
        Model("ashes", View()),
        "SELECT * FROM {dataset}.people WHERE name = 'ash'",
    )
    reopened = reopen_dataset(dataset)
    assert reopened.spark.table(reopened.sql_name("ashes")).count() == 2


def test_model_can_switch_between_table_and_persistent_view(spark, dataset):
    for model, row_count in (
        (Model("sized"), 1),
        (Model("sized", View()), 2),
        (Model("sized"), 3),
    ):
        materialize(dataset, model, f"SELECT * FROM range({row_count})")
        assert (
            dataset.read("sized").count()
            == spark.table(dataset.sql_name("sized")).count()
            == row_count
        )


def test_views_include_artifacts_captured_after_bootstrap(spark, dataset, odd_dir):
    metadata_bootstrap(spark, odd_dir, dataset.path, capture=False)
    assert dataset.read("meta_results").isEmpty()
    row_count = run_artifact_capture(spark, odd_dir, dataset.path).count()
    assert (
        0
        < row_count
        == dataset.read("meta_results").count()
        == reopen_dataset(dataset).read("meta_results").count()
    )


def test_writes_are_visible_to_other_sessions(spark, dataset):
    dataset.save("numbers", spark.range(1))
    dataset.create_view("all_numbers", "SELECT * FROM {dataset}.numbers")
    other_session = spark.newSession()
    for row_count in (2, 3):
        dataset.save("numbers", spark.range(row_count))
        assert (
            Dataset(other_session, dataset.path).read("all_numbers").count()
            == row_count
        )


def test_views_show_latest_manifest_without_duplicates(
    spark, dataset, odd_dir, sample_dir
):
    assert manifest_capture(spark, sample_dir, dataset.path, capture=False).isEmpty()
    for data_dir in (sample_dir, odd_dir, odd_dir):
        catalog_df = manifest_capture(spark, data_dir, dataset.path)
    assert collect_sorted(catalog_df) == collect_sorted(
        manifest_capture(spark, odd_dir)
    )
    assert (
        dataset.read("meta_sources").count()
        == catalog_df.where("resource_type = 'source'").count()
        == 13
    )
