"""SparkSession setup and related utilities."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loops and daily loads reuse query plans, which Spark would evict and recompile with the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_STEPS = 8

_conf_override_lock = Lock()
_conf_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `cores` local threads, or on the spark-submit master if `cores` is None."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=DEFAULT_SPARK_CONF)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a boolean Spark config, restoring it when the last nested or concurrent block exits."""
    key = spark, setting
    with _conf_override_lock:
        _original_conf_values.setdefault(key, spark.conf.get(setting))
        _conf_override_ref_counts[key] += 1
        spark.conf.set(setting, "true")
    try:
        yield
    finally:
        with _conf_override_lock:
            _conf_override_ref_counts[key] -= 1
            if not _conf_override_ref_counts[key]:
                del _conf_override_ref_counts[key]
                spark.conf.set(setting, _original_conf_values.pop(key))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, inheriting the caller's job labels, and return their results.

    Waits for all steps to finish, then raises the first exception in argument order, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def make_unique_column_name(df: DataFrame, *reserved_names: str) -> str:
    """Return a temporary column name that does not collide with the columns of `df` or with `reserved_names`."""
    return "_" * (1 + max(map(len, [*df.columns, *reserved_names]), default=0))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from joins and unions."""
    return spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], columns: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a run's results, without starting a Python worker."""
    schema = StructType.fromDDL(columns)
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
