from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.functions.collation import collate_columns
from tallyhouse.sources import files, scratch
from tallyhouse.sources.layout import PARTITION_BYTES_SETTING, Layout
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted,
    reopen_dataset,
    settings,
)


def assert_all_readers_match(table, expected: list[tuple]) -> None:
    catalog_df = table.spark.table(table.sql_name)
    parquet_df = table.spark.read.parquet(table.location)
    for df in (table.read(), catalog_df, parquet_df):
        assert collect_sorted(df, *table.schema.names) == expected
    assert pq.read_table(table.path, partitioning=None).num_rows == len(expected)


def test_schema_layout_and_watermarks_persist_across_sessions(spark, dataset):
    df = collate_columns(
        create_df(
            spark, "day date, city string", (date(2025, 3, 5), "Oslo"), (None, "OSLO")
        ),
        ["city"],
    )
    dataset.save("cities", df, Layout.by_week("day"))
    dataset.table("cities").set_marks({"read_through": "2025-03-05"})

    table = reopen_dataset(dataset).table("cities")
    assert (table.layout, table.marks) == (
        Layout.by_week("day"),
        {"read_through": "2025-03-05"},
    )
    assert (
        table.spark.sql(f"SELECT * FROM {table.sql_name} WHERE city = 'oslo'").count()
        == 2
    )
    assert ("city", "string collate UNICODE_CI", None) in collect_sorted(
        table.spark.sql(f"DESCRIBE {table.sql_name}")
    )
    assert collect_sorted(table.read(["2025-03-03"]), "city") == [("Oslo",)]


@pytest.mark.parametrize(
    "layout",
    [Layout(), Layout("third", "nullif(id % 3, 0)")],
    ids=["undivided", "partitioned"],
)
def test_all_readers_return_current_rows(spark, dataset, layout):
    table = dataset.table("numbers", layout)
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    assert_all_readers_match(table, [(0,), (1,), (2,), (3,)])
    table.overwrite(table.read().where("id != 1"))
    assert_all_readers_match(table, [(0,), (2,), (3,)])
    table.replace(spark.range(7, 8), table.partitions())
    assert_all_readers_match(table, [(7,)])


def test_full_refresh_can_change_schema_and_layout(spark, dataset):
    dataset.save("numbers", spark.range(4), Layout.by_range("id", 2))
    dataset.save(
        "numbers",
        dataset.read("numbers").selectExpr("string(id) AS name").where("name > '1'"),
    )
    assert_all_readers_match(dataset.table("numbers"), [("2",), ("3",)])
    assert spark.table(dataset.sql_name("numbers")).columns == ["name"]


@pytest.mark.parametrize(
    "layout", [None, Layout.by_range("id", 50)], ids=["same layout", "other layout"]
)
def test_failed_write_leaves_table_unchanged(spark, dataset, layout):
    dataset.save("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        dataset.save(
            "numbers",
            spark.range(100).where(F.assert_true(F.col("id") < 99).isNull()),
            layout,
        )
    assert_all_readers_match(dataset.table("numbers"), [(0,), (1,)])


def test_save_rejects_unmanaged_directories_and_path_traversal(spark, dataset):
    spark.range(3).withColumn("table_part", F.lit(0)).write.partitionBy(
        "table_part"
    ).parquet(f"{dataset.path}/theirs")
    with pytest.raises(FileExistsError):
        dataset.save("theirs", spark.range(1))
    with pytest.raises(ValueError, match="only letters"):
        dataset.save("../outside", spark.range(1))
    assert spark.read.parquet(f"{dataset.path}/theirs").count() == 3


def test_key_partition_count_scales_with_data_size(spark):
    ids_df = spark.range(0, 300_000, 3)
    with settings(spark, {PARTITION_BYTES_SETTING: "80000"}):
        for df in (ids_df, ids_df.select(F.col("id").cast("double"))):
            assert (
                5
                <= df.select(Layout.by_key(df, ["id"]).partition()).distinct().count()
                <= 20
            )
    assert (
        ids_df.select(Layout.by_key(ids_df, ["id"]).partition()).distinct().count() == 1
    )


def test_write_text_overwrites_file_when_plain_rename_fails(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "note.json")
    fs, hadoop_path = files.locate(spark, path)
    raw_fs = fs.getRawFileSystem()
    stub_fs = SimpleNamespace(
        create=raw_fs.create,
        getUri=raw_fs.getUri,
        getConf=fs.getConf,
        rename=lambda *_: False,
    )
    monkeypatch.setattr(files, "locate", lambda *_: (stub_fs, hadoop_path))
    for text in ("first", "second"):
        files.write_text(spark, path, text)
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("note.json", "second")
    ]


def test_read_fails_for_missing_table_but_succeeds_for_empty_table(dataset):
    table = dataset.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_missing("id bigint, tags array<string>")
    assert (table.read().dtypes, table.read().count()) == (
        [("id", "bigint"), ("tags", "array<string>")],
        0,
    )


def test_rejects_string_partition_column(spark, dataset):
    with pytest.raises(ValueError, match="dates or integers"):
        dataset.save("cities", create_df(spark, "city string"), Layout.by_date("city"))


def test_checkpoints_use_shared_dir_and_temporary_ones_are_cleaned_up(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    retained_paths = get_input_paths(scratch.checkpoint_to_disk(spark.range(3)))
    with scratch.temporary():
        temp_paths = get_input_paths(scratch.checkpoint_to_disk(spark.range(3)))
    assert temp_paths and not any(path.exists() for path in temp_paths)
    assert all(
        path.exists() and path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in retained_paths
    )


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(yarn_session)


def test_unpartitioned_table_is_written_with_literal_partition_value(
    spark, dataset, monkeypatch
):
    root_operators = []

    def spy_writer(df):
        root_operators.append(get_physical_plan(df).splitlines()[1])
        return files.parquet_writer(df)

    monkeypatch.setattr("tallyhouse.sources.table.parquet_writer", spy_writer)
    assert collect_sorted(dataset.save("numbers", spark.range(2))) == [(0,), (1,)]
    assert "0 AS table_part" in root_operators[0]
