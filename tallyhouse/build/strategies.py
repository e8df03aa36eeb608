"""Materialization strategies for models. Subclass `Strategy` to add a new one."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.change_feed import apply_change_feed
from tallyhouse.operators.changes import WriteReport
from tallyhouse.operators.history import update_snapshot
from tallyhouse.operators.merge import MergeSpec, merge_into
from tallyhouse.operators.reconcile import reconcile_table, replace_partitions
from tallyhouse.sources.table import Table


class Strategy(ABC):
    """Base materialization strategy. `name` appears in run results; `rebuilds` means existing data is ignored.

    Set `rereads` if the input is read more than once, e.g. keys first. It is then checkpointed to avoid recomputation.
    """

    name: str
    rebuilds = False
    rereads = False

    @abstractmethod
    def write(self, table: Table, df: DataFrame) -> WriteReport:
        """Update `table` from `df`."""


class View:
    """Store no data; the query runs on every read. A view defined in SQL persists across sessions."""

    name = "view"


class Rebuild(Strategy):
    """Overwrite the whole table on every run."""

    name = "table"
    rebuilds = True

    def write(self, table: Table, df: DataFrame) -> WriteReport:
        row_count = table.overwrite(df)
        return WriteReport(inserted=row_count, rows_written=row_count).logged(table)


@dataclass(frozen=True)
class Incremental(Strategy):
    """Merge the input into the table. If `sequence` is set, treat it as a change feed ordered by that column."""

    merge: MergeSpec
    sequence: str | None = None
    rereads = True

    @property
    def name(self) -> str:
        return "merge_when_changed" if self.merge.skip_unchanged else "merge"

    def write(self, table: Table, df: DataFrame) -> WriteReport:
        if self.sequence:
            return apply_change_feed(table, df, self.merge, self.sequence)
        return merge_into(table, df, self.merge)


@dataclass(frozen=True)
class Snapshot(Strategy):
    """Track row history from full extracts. Pass `runs` to list all runs if some may be missing from the input."""

    keys: Sequence[str]
    run_column: str
    runs: DataFrame | None = None
    name = "snapshot"
    rereads = True

    def write(self, table: Table, df: DataFrame) -> WriteReport:
        return update_snapshot(table, df, self.keys, self.run_column, self.runs)


@dataclass(frozen=True)
class LookbackRefresh(Strategy):
    """Do a full load on the first run, then recompute and reconcile only rows dated `since` or later."""

    keys: Sequence[str]
    date_column: str
    since: date
    name = "self_repairing"

    def write(self, table: Table, df: DataFrame) -> WriteReport:
        lookback_filter = (
            F.col(self.date_column) >= self.since if table.exists else F.lit(True)
        )
        return reconcile_table(table, df, self.keys, lookback_filter)


@dataclass(frozen=True)
class ReplacePartitions(Strategy):
    """Overwrite the partitions present in the input, or those in `touched` if given."""

    touched: DataFrame | None = None
    name = "replace_partitions"

    def write(self, table: Table, df: DataFrame) -> WriteReport:
        return replace_partitions(table, df, self.touched)
