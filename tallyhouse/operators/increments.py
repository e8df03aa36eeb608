"""Incremental file loading that is idempotent on reruns and never misses late-arriving files.

Each table tracks its processed input files by path, size and modification time. Any other file is new, regardless of
its rows' arrival times, and expired files have no effect. Spark skips processed files without opening them.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, time
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import WriteReport
from tallyhouse.operators.lookup import read_candidate_rows
from tallyhouse.sources import scratch
from tallyhouse.sources.table import TableMarkers, Table

FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class InputFile(NamedTuple):
    """A processed file: its `FILE_ID` and the earliest and latest arrival times of its rows, as strings."""

    id: int
    first: str
    last: str


@dataclass(frozen=True)
class Increment:
    """The unprocessed rows of `source`, where `arrival` names the arrival time column.

    `first` and `last` are the earliest and latest arrival times of the new rows. `is_late` is true if rows that arrived
    at or after `first` were already loaded. `has_expired` is true if the earliest rows ever loaded are no longer in
    the source. `marks` should be persisted once the increment is loaded.
    """

    source: DataFrame
    arrival: str
    is_new: Column
    first: str | None
    last: str | None
    is_late: bool
    has_expired: bool
    marks: TableMarkers

    @property
    def rows(self) -> DataFrame:
        """The new rows."""
        return self.source.where(self.is_new)

    @property
    def onward(self) -> DataFrame:
        """The new rows plus all rows that arrived at or after the earliest of them, for order-dependent loads."""
        if not self.is_late:
            return self.rows
        earlier_files = [
            file for file in self.marks["files"].values() if file.last < self.first
        ]
        return self.source.where(
            _exclude_files(earlier_files) & self._arrived_since(self.first)
        )

    def latest_day_apart(self) -> list["Increment"]:
        """Split into one increment for all earlier days, followed by one for the latest day."""
        if self.last is None:
            return [self]
        midnight = str(datetime.combine(datetime.fromisoformat(self.last), time.min))
        is_latest_day = self._arrived_since(midnight)
        backfill = replace(
            self, is_new=self.is_new & ~is_latest_day, marks={"read_through": midnight}
        )
        return [
            backfill,
            replace(self, is_new=self.is_new & is_latest_day, first=midnight),
        ]

    def _arrived_since(self, timestamp: str) -> Column:
        return F.col(self.arrival) >= F.lit(timestamp).cast(
            self.source.schema[self.arrival].dataType
        )


def get_unread_increment(
    table: Table, source: DataFrame, arrival_column: str
) -> Increment:
    """Return the increment of files the table has not processed. `source` is a file scan and may have added columns."""
    source_paths = set(map(_uri_to_path, source.inputFiles()))
    known_files = {
        path: InputFile(*file)
        for path, file in table.marks.get("files", {}).items()
        if path in source_paths
    }
    is_new = _exclude_files(known_files.values())
    by_file = source.where(is_new & F.isnotnull(arrival_column)).groupBy(
        "_metadata.file_path", F.expr(FILE_ID)
    )
    arrival_ranges_df = by_file.agg(
        F.min(arrival_column).cast("string"), F.max(arrival_column).cast("string")
    )
    new_files = {
        _uri_to_path(path): InputFile(*file)
        for path, *file in arrival_ranges_df.collect()
    }
    min_arrival = min((file.first for file in new_files.values()), default=None)
    max_arrival = max((file.last for file in new_files.values()), default=None)

    read_from = table.marks.get("read_from")
    read_through = table.marks.get("read_through")
    markers = {
        "files": known_files | new_files,
        "read_from": min(filter(None, [read_from, min_arrival]), default=None),
        "read_through": max(filter(None, [read_through, max_arrival]), default=None),
    }
    # If the table exists without markers, a previous load was interrupted before it could persist them.
    is_late = min_arrival is not None and (
        min_arrival <= read_through if read_through else table.exists
    )
    has_expired = bool(read_from) and all(
        file.first > read_from for file in markers["files"].values()
    )
    return Increment(
        source,
        arrival_column,
        is_new,
        min_arrival,
        max_arrival,
        is_late,
        has_expired,
        markers,
    )


def plan_daily_loads(
    table: Table, source: DataFrame, arrival_column: str
) -> list[Increment]:
    """Like `get_unread_increment`, but a new table is first backfilled with all days before the latest.

    The latest day is loaded separately so that its report reflects the cost of a daily load.
    """
    increment = get_unread_increment(table, source, arrival_column)
    return [increment] if table.exists else increment.latest_day_apart()


def last_run(source: DataFrame, run: Column) -> Column:
    """Return the maximum value of `run` as a literal, so that filters on it can be pushed down to the scan."""
    max_run_df = source.agg(F.max(run).alias("run"))
    return F.lit(max_run_df.select(F.col("run").cast("string")).first()[0]).cast(
        max_run_df.schema["run"].dataType
    )


def append_missing(table: Table, df: DataFrame, keys: Sequence[str]) -> WriteReport:
    """Append rows whose key is not yet in the table. `df` must be unique by key. Existing rows are never modified.

    If the keys include the table's partition columns, only the partitions present in `df` are scanned.
    """
    with scratch.temporary():
        if table.exists and table.partitions():
            df = df.join(read_candidate_rows(table, df, keys), list(keys), "left_anti")
        count = table.append(df)
    return WriteReport(inserted=count, rows_written=count).logged(table)


def _exclude_files(files: Collection[InputFile]) -> Column:
    return (
        F.expr(f"{FILE_ID} NOT IN ({', '.join(str(file.id) for file in files)})")
        if files
        else F.lit(True)
    )


def _uri_to_path(uri: str) -> str:
    return unquote(urlparse(uri).path)
