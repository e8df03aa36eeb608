"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import HOT_KEY_MIN_ROWS_SETTING
from tallyhouse.session import create_small_df
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.table import Table

# Exercise large-input code paths on small data: disable auto-broadcast joins and treat any skewed key as hot.
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_MIN_ROWS_SETTING: "1",
}


def create_df(spark: SparkSession, columns: str, *records: tuple) -> DataFrame:
    names = StructType.fromDDL(columns).names
    return create_small_df(
        spark, [dict(zip(names, record, strict=True)) for record in records], columns
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    value_type: str,
    values: Iterable,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"position int, value {value_type}", *enumerate(values))
    return [
        row[1] for row in sorted(df.select("position", function(df["value"])).collect())
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, selecting only `columns` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float differences caused by summation order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    if len(actual) != len(expected) or not all(map(_is_close, actual, expected)):
        actual_counts = Counter(map(repr, actual))
        expected_counts = Counter(map(repr, expected))
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}\n"
            f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = database(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def database(data_dir: str | Path):
    """Return an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def add_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> Path:
    """Add one Parquet file to an input table and return its path. Missing columns default to null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path := table_dir / f"{uuid4().hex}.parquet")
    return path


def list_data_files(table: Table, *partition_globs: str) -> set[Path]:
    """Return a table's data files, optionally limited to partitions matching the given glob patterns."""
    return {
        path
        for pattern in partition_globs or "*"
        for path in Path(table.path).glob(f"*={pattern}/*.parquet")
    }


def reopen_dataset(dataset: Dataset) -> Dataset:
    """Simulate an application restart by dropping the dataset's catalog entries and opening it in a new session."""
    for entry in dataset.spark.catalog.listTables(dataset.database):
        if not entry.isTemporary:
            dataset.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {dataset.sql_name(entry.name)}"
            )
    return Dataset(dataset.spark.newSession(), dataset.path)


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Add a file to every input table in `data_dir`; omitted tables get a file with no rows."""
    for name in SCHEMAS:
        add_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_selected(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run` with the `name` parameter of each selected test in the fixture's scope and return futures by name.

    The calls run concurrently because a job on small tables spends most of its time in single-threaded query planning.
    """
    selected = [
        item for item in request.session.items if request.node in item.listchain()
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run, name)
            for name in sorted({item.callspec.params["name"] for item in selected})
        }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return (2, 0) if value != value else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
