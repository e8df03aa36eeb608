"""Partitioned Parquet tables, written by Spark and registered in its catalog.

A table's directory contains only its current rows, so any Parquet reader can use it. Partitions are replaced with
dynamic partition overwrite, which stages the new files and commits them only after the whole job succeeds. A failed
write therefore leaves the table unchanged, and a table can be rebuilt from its own data. The commit itself is not
atomic across partitions.

`_definition.json`, stored alongside the data, records the schema and layout so that a session without a persistent
metastore can re-register the table. It also tracks load progress.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.collation import type_name_without_collation
from tallyhouse.session import create_empty_df
from tallyhouse.sources import scratch
from tallyhouse.sources.files import (
    list_dir,
    parquet_writer,
    qualify_path,
    read_text,
    write_text,
)
from tallyhouse.sources.layout import NULL_PARTITION, Layout, collect_partition_names

TableMarkers = Mapping[str, Any]

DEFINITION_FILE = "_definition.json"


class SchemaChangedError(ValueError):
    """Raised when incoming columns or types differ from the table schema, which requires a full refresh."""


def read_definition(spark: SparkSession, path: str) -> dict | None:
    """Read a table or view definition, or return None if the directory is not managed by this library."""
    text = read_text(spark, f"{path}/{DEFINITION_FILE}")
    return None if text is None else json.loads(text)


def claim_managed_dir(spark: SparkSession, path: str) -> None:
    """Mark a new or empty directory as managed. Raise if it contains other files, to avoid overwriting them."""
    if not all(name.startswith(DEFINITION_FILE) for name in list_dir(spark, path)):
        raise FileExistsError(
            f"{path} holds files that are not a table of this library"
        )
    write_definition(spark, path, {})


def write_definition(spark: SparkSession, path: str, definition: dict) -> None:
    """Write the definition file to a managed directory."""
    write_text(
        spark, f"{path}/{DEFINITION_FILE}", json.dumps(definition, sort_keys=True)
    )


def to_sql_literal(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A Parquet table registered in the catalog as `sql_name`. Concurrent writers are not supported.

    `layout` applies when the table is created; an existing table keeps its definition. With `full_refresh`, the
    table is treated as missing, and the first write replaces both its data and its definition. `marks` holds progress
    markers. They are saved after the data they describe, so loads must be idempotent.
    An optional `guard` callback receives all new rows, materialized once, before any are written. It can raise to
    reject them or reorder their columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        layout: Layout | None = None,
        full_refresh: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.database = database
        self._stored = read_definition(spark, path)
        definition = (
            self._stored
            if self._stored and "columns" in self._stored and not full_refresh
            else {}
        )
        self.version: int = (self._stored or {}).get("version", 0)
        self.schema: StructType | None = (
            StructType.fromDDL(definition["columns"]) if definition else None
        )
        self.layout: Layout | None = (
            Layout(**definition["layout"]) if definition else layout
        )
        self.marks: TableMarkers = definition.get("marks", {})
        self.guard: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def sql_name(self) -> str:
        return f"{self.database}.`{self.name}`"

    @property
    def location(self) -> str:
        """The Parquet data directory. Unpartitioned tables use a single partition so overwrites are equally safe."""
        return self._folder("0") if self.layout == Layout() else self.path

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def companion(self, suffix: str) -> "Table":
        """Return an auxiliary table, such as a quarantine table, that is reset whenever this one is."""
        return Table(
            self.spark,
            f"{self.path}_{suffix}",
            self.database,
            full_refresh=not self.exists,
        )

    def partitions(self) -> list[str]:
        """Return the sorted partition names, including partitions that have since been emptied."""
        prefix = f"{self.layout.column}="
        return [
            name.removeprefix(prefix)
            for name in list_dir(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The DataFrame is valid until one of them is overwritten."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        paths = [self.path]
        if partitions is not None:
            paths = [
                self._folder(name)
                for name in set(partitions).intersection(self.partitions())
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast columns to the collation the table was created with, overriding the incoming collation."""
        stored_types = {column.name: column.dataType for column in self.schema or []}
        collation_casts = {
            column.name: F.col(column.name).cast(stored_types[column.name])
            for column in rows.schema.toNullable()
            if stored_types.get(column.name, column.dataType) != column.dataType
            and type_name_without_collation(stored_types[column.name])
            == type_name_without_collation(column.dataType)
        }
        return rows.withColumns(collation_casts) if collation_casts else rows

    def require_columns(self, schema: StructType) -> None:
        """Raise `SchemaChangedError` if `schema` differs from the table's, ignoring column order and collation."""
        incoming = {
            (column.name, type_name_without_collation(column.dataType))
            for column in schema
        }
        stored = {
            (column.name, type_name_without_collation(column.dataType))
            for column in self.schema
        }
        if incoming != stored:
            changed = ", ".join(sorted({name for name, _ in incoming ^ stored}))
            raise SchemaChangedError(
                f"{self.name} needs a full refresh, as these columns changed: {changed}"
            )

    def create_if_missing(self, columns: str) -> None:
        """Create an empty table from a DDL column list if it does not exist."""
        if self._stored is None:
            claim_managed_dir(self.spark, self.path)
            self.schema, self.layout = (
                StructType.fromDDL(columns),
                self.layout or Layout(),
            )
            self._define()
        elif not self.exists:
            self.overwrite(create_empty_df(self.spark, StructType.fromDDL(columns)))

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> int:
        """Overwrite the table's data and schema with `rows` and return the number of rows written."""
        with scratch.temporary():
            rows = self._guarded(rows)
            if self._stored is None:
                claim_managed_dir(self.spark, self.path)
                self._stored = {}
            self.layout = layout or self.layout or Layout()
            existing_partitions, stale_partitions = self.partitions(), set()
            if sum("=" in name for name in list_dir(self.spark, self.path)) > len(
                existing_partitions
            ):
                # Dynamic overwrite would leave the old layout's directories behind. Checkpoint first, because
                # static overwrite deletes the existing files before writing.
                row_count, _ = self._write(
                    scratch.checkpoint_to_disk(rows), "overwrite", "static"
                )
            else:
                row_count, written_partitions = self._write(rows, "overwrite")
                self._clear(
                    stale_partitions := set(existing_partitions) - written_partitions
                )
        self.schema = rows.schema.toNullable()
        self._define(stale_partitions)
        return row_count

    def append(self, rows: DataFrame) -> int:
        """Append `rows` as new files and return the number of rows written."""
        return self._change(rows, "append", ())

    def replace(self, rows: DataFrame, partitions: Collection[str]) -> int:
        """Overwrite the given partitions and any others present in `rows`. Return the number of rows written."""
        return self._change(rows, "overwrite", partitions)

    @contextmanager
    def admitted(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Run the guard on all new rows up front, so validation cannot fail partway through the block's writes."""
        guard, self.guard = self.guard, None
        try:
            yield guard(rows) if guard else rows
        finally:
            self.guard = guard

    def set_marks(self, marks: TableMarkers | None) -> None:
        """Merge `marks` into the progress markers and save them if they changed."""
        if (merged := {**self.marks, **(marks or {})}) != self.marks:
            self.marks = merged
            self._store_definition()

    def register(self) -> None:
        """Register the table in the session catalog as an external table, so dropping it deletes no files."""
        schema, partition_clause = self.schema, ""
        if self.layout != Layout():
            schema = (
                create_empty_df(self.spark, schema)
                .withColumn(self.layout.column, self.layout.partition())
                .schema
            )
            partition_clause = f"PARTITIONED BY (`{self.layout.column}`)"
        location = to_sql_literal(qualify_path(self.spark, self.location))
        definition = f"({schema.toNullable().toDDL()}) USING parquet {partition_clause} LOCATION {location}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.sql_name} {definition}")
        self._list_partitions(self.partitions(), ())

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.layout.column}={partition}"

    def _guarded(self, rows: DataFrame) -> DataFrame:
        return self.guard(scratch.checkpoint_to_disk(rows)) if self.guard else rows

    def _change(
        self, rows: DataFrame, mode: str, replaced_partitions: Collection[str]
    ) -> int:
        if not self.exists:
            return self.overwrite(rows)
        self.require_columns(rows.schema)
        with scratch.temporary():
            row_count, written_partitions = self._write(
                self._guarded(self.conform(rows)).select(*self.schema.names), mode
            )
        stale_partitions = set(replaced_partitions) - written_partitions
        self._clear(
            stale_partitions and stale_partitions.intersection(self.partitions())
        )
        if row_count or stale_partitions:
            self.version += 1
            self._list_partitions(written_partitions, stale_partitions)
            self._store_definition()
        return row_count

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str = "dynamic"
    ) -> tuple[int, set[str]]:
        column = self.layout.column
        rows = rows.withColumn(column, self.layout.partition())
        if dict(rows.dtypes)[column] not in ("date", "int", "bigint"):
            raise ValueError(
                f"partitions must be dates or integers, unlike {self.layout.expression}"
            )
        if self.layout != Layout():
            # Unlike repartition, rebalance splits a partition that is too large for one task.
            rows = rows.hint("rebalance", column)
        metrics = Observation()
        rows = rows.observe(
            metrics,
            F.count("*").alias("rows"),
            collect_partition_names(F.col(column)).alias("names"),
        )
        if self.layout == Layout():
            # Spark sorts by the partition column unless the final projection shows that it is constant.
            rows = rows.withColumn(column, self.layout.partition())
        parquet_writer(rows).partitionBy(column).save(
            self.path, mode=mode, partitionOverwriteMode=overwrite_mode
        )
        return metrics.get["rows"], set(metrics.get["names"])

    def _clear(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions with a static overwrite, since dynamic overwrite cannot empty them."""
        for partition in partitions:
            empty_df = create_empty_df(
                self.spark, StructType.fromDDL("value int, part int")
            )
            writer = (
                parquet_writer(empty_df)
                .partitionBy("part")
                .option("partitionOverwriteMode", "static")
            )
            writer.save(self._folder(partition), mode="overwrite")

    def _list_partitions(
        self, added: Collection[str], dropped: Collection[str]
    ) -> None:
        def format_partition_specs(partitions: Collection[str]) -> list[str]:
            values = [
                "null" if name == NULL_PARTITION else to_sql_literal(name)
                for name in sorted(partitions)
            ]
            return [f"PARTITION (`{self.layout.column}` = {value})" for value in values]

        if self.layout == Layout():
            self.spark.catalog.refreshTable(self.sql_name)
            return
        if added:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {' '.join(format_partition_specs(added))}"
            )
        if dropped:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} DROP IF EXISTS {', '.join(format_partition_specs(dropped))}"
            )

    def _define(self, stale_partitions: Collection[str] = ()) -> None:
        """Update metadata after a create or overwrite. The catalog entry is dropped only if the definition changed."""
        previous_definition = self._stored or {}
        if "view" in previous_definition:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name}")
        elif any(
            previous_definition.get(key) != value
            for key, value in self._shape().items()
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")
        self.version += 1
        self._store_definition()
        self.register()
        self._list_partitions((), stale_partitions)

    def _shape(self) -> dict:
        return {
            "columns": self.schema.toDDL(),
            "layout": asdict(self.layout) | {"sources": list(self.layout.sources)},
        }

    def _store_definition(self) -> None:
        definition = self._shape() | {"version": self.version, "marks": self.marks}
        write_definition(self.spark, self.path, definition)
        self._stored = definition
