"""Spark runtime helpers for processing texts in size-bounded batches and materializing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import slice_by_size
from tallyhouse.session import switched_on, make_unique_column_name
from tallyhouse.sources.files import locate, parquet_writer
from tallyhouse.sources.scratch import create_scratch_dir, get_checkpoint_dir

Columns = Mapping[str, Any]

BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that a batch of empty texts is also bounded.
ROW_BYTES = 512

# A row may hold megabytes of packed arrays, so the writer has to check the row group size early and often.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL column list to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def bounded_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a batch into roughly equal slices of at most `max_bytes`. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    target_bytes = sizes.sum() // (sizes.sum() // max_bytes + 1)
    return slice_by_size(sizes, min(max_bytes, target_bytes + sizes.max(initial=0)))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    columns: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields `columns` as mappings from name to array or list."""
    ship_library(rows.sparkSession)
    schema = arrow_schema(columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, schema)
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, columns)


def text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[dict[str, pa.Array]]:
    """Split a task's batches to bound the size of `text`, and yield each slice as a dict of columns."""
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], max_bytes):
            columns = {name: batch[name][row_slice] for name in batch.schema.names}
            yield columns | {"text": columns["text"].cast(pa.string())}


def with_text_columns(
    docs: DataFrame, func: Callable[..., Columns], columns: str, *extra_inputs: Column
) -> DataFrame:
    """Add the `columns` that `func` computes from size-bounded batches of texts and `extra_inputs`.

    Only these inputs are sent to the Python workers. Existing columns with the same names are replaced.
    """
    ship_library(docs.sparkSession)
    schema = arrow_schema(columns)

    @F.arrow_udf(columns)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch.field(0)):
                texts, *extra_arrays = batch[row_slice].flatten()
                yield pa.RecordBatch.from_pydict(
                    func(texts.cast(pa.string()), *extra_arrays), schema
                ).to_struct_array()
                pa.default_memory_pool().release_unused()

    return with_struct_fields(
        docs, process_batches(F.struct(sanitized_text(), *extra_inputs)), schema.names
    )


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: list[str]
) -> DataFrame:
    """Evaluate a struct once and expand its fields into columns, replacing any with the same names."""
    temp_column = make_unique_column_name(rows, *field_names)
    return (
        rows.withColumn(temp_column, struct)
        .drop(*field_names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def materialize_rows(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Append `rows` as Parquet to `folder` (by default a new shared scratch directory) and return its full contents.

    The written data survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    folder = folder or create_scratch_dir(spark, "corpus")
    with switched_on(spark, SHUFFLE_CLEANUP_SETTING):
        parquet_writer(rows).options(**WIDE_ROW_OPTIONS).save(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, folder: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Run `materialize_rows` and compute integer aggregates in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    materialized = materialize_rows(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        folder,
    )
    return materialized, {name: observation.get.get(name) or 0 for name in metrics}


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, so that it only needs to be installed on the driver."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for module in package_dir.rglob("*.py"):
                    archive.write(module, module.relative_to(package_dir.parent))
            fs, zip_path = locate(
                spark,
                f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip",
            )
            stream = fs.create(zip_path, False)
            stream.write(zip_buffer.getvalue())
            stream.close()
            fs.deleteOnExit(zip_path)
            context.addPyFile(fs.makeQualified(zip_path).toString())
        _shipped_contexts.add(context)
