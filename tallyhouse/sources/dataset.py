"""A directory of related tables and views, registered as a database in the Spark catalog."""

import atexit
import re
from contextlib import suppress
from graphlib import TopologicalSorter
from hashlib import sha256

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import list_dir, qualify_path
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.table import (
    Table,
    claim_managed_dir,
    read_definition,
    to_sql_literal,
    write_definition,
)

# Placeholder for the dataset's database in view SQL, so that stored views don't depend on the database name.
DATABASE_PLACEHOLDER = "{dataset}"


class Dataset:
    """The tables stored under `path`, which defaults to a new scratch directory that lasts until the application exits.

    Opening a dataset registers any tables, partitions and views missing from the catalog. The `database` name is
    derived from the path, so it is stable across sessions.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else create_scratch_dir(spark, "dataset")
        )
        location = qualify_path(spark, self.path)
        db_prefix = re.sub("[^a-z0-9]+", "_", location.rpartition("/")[2].lower())[
            :40
        ].strip("_")
        self.database = f"{db_prefix}_{sha256(location.encode()).hexdigest()[:8]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(location)}"
        )
        if path:
            self._list_missing()
        elif spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._unlist)

    def sql_name(self, name: str) -> str:
        """Return the qualified name of a table or persistent view, for use in SQL and `spark.table`."""
        return f"{self.database}.`{name}`"

    def sql(self, query: str) -> DataFrame:
        """Run a query, replacing `{dataset}` with this dataset's database name."""
        return self.spark.sql(query.replace(DATABASE_PLACEHOLDER, self.database))

    def table(
        self, name: str, layout: Layout | None = None, full_refresh: bool = False
    ) -> Table:
        """Open a table in its current state. The table does not have to exist yet."""
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a name may have only letters, digits and underscores, unlike {name!r}"
            )
        return Table(
            self.spark, f"{self.path}/{name}", self.database, layout, full_refresh
        )

    def save(self, name: str, df: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        table = self.table(name, layout, full_refresh=True)
        table.overwrite(df)
        return table.read()

    def create_view(self, name: str, query: str | DataFrame) -> None:
        """Create or replace a view. It is not materialized, so it always reflects the current data in its tables.

        A SQL string, which may use `{dataset}`, is persisted with the dataset. A DataFrame becomes a temporary view.
        """
        if isinstance(query, DataFrame):
            query.createOrReplaceTempView(self._session_name(name))
            return
        table = self.table(name)
        if (stored_definition := read_definition(self.spark, table.path)) != {
            "view": query
        }:
            if stored_definition is None:
                claim_managed_dir(self.spark, table.path)
            if table.exists:
                self.spark.sql(f"DROP TABLE IF EXISTS {table.sql_name}")
            self._list_view(name, query)
            write_definition(self.spark, table.path, {"view": query})
        self.drop_session_view(name)

    def drop_session_view(self, name: str) -> None:
        """Drop the temporary view created from a DataFrame, if it exists."""
        self.spark.catalog.dropTempView(self._session_name(name))

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        if self.spark.catalog.tableExists(self._session_name(name)):
            self.spark.catalog.refreshTable(self._session_name(name))
            return self.spark.table(self._session_name(name))
        table = self.table(name)
        if table.exists or not self.spark.catalog.tableExists(table.sql_name):
            return table.read()
        self._refresh(name)
        return self.spark.table(table.sql_name)

    def _refresh(self, name: str) -> None:
        """Refresh the cached file listings of a view's underlying tables, which another session may have written to."""
        definition = read_definition(self.spark, f"{self.path}/{name}") or {}
        if "columns" in definition:
            self.spark.catalog.refreshTable(self.sql_name(name))
        for dependency in _extract_referenced_tables(definition.get("view", "")):
            self._refresh(dependency)

    def _unlist(self) -> None:
        """Drop a temporary dataset's database from a persistent metastore, unless the session has already stopped."""
        with suppress(Py4JError, PySparkException):
            self.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")

    def _session_name(self, name: str) -> str:
        return f"{self.database}_{name}"

    def _list_view(self, name: str, query: str) -> None:
        self.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(name)} WITH SCHEMA EVOLUTION AS {query}"
        )

    def _list_missing(self) -> None:
        names = [
            name
            for name in list_dir(self.spark, self.path)
            if re.fullmatch(r"\w+", name, re.ASCII)
        ]
        registered = (
            {
                row.tableName
                for row in self.sql(f"SHOW TABLES IN {self.database}").collect()
            }
            if names
            else ()
        )
        views = {}
        for name in names:
            definition = read_definition(self.spark, f"{self.path}/{name}") or {}
            if "columns" in definition:
                self.table(name).register()
            elif "view" in definition and name.lower() not in registered:
                views[name] = definition["view"]
        for name in TopologicalSorter(
            {name: _extract_referenced_tables(query) for name, query in views.items()}
        ).static_order():
            if name in views:
                self._list_view(name, views[name])


def _extract_referenced_tables(query: str) -> set[str]:
    return set(re.findall(rf"{re.escape(DATABASE_PLACEHOLDER)}\.`?(\w+)", query))
