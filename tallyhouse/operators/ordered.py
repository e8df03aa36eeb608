"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task. Here, hot groups are first range-partitioned
into consecutive chunks. The window runs within each chunk, and a second, small window over one summary
row per chunk computes the value that each chunk carries over from the others.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.collation import case_insensitive_columns
from tallyhouse.operators.skew import find_hot_keys, is_hot_key, is_broadcastable
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint_to_disk


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed so that it can be evaluated chunk by chunk."""

    within_chunk: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across_chunks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: Column | str) -> ChunkedWindowFunction:
    """Return `columns` from the previous row (lag) as a struct; null for a group's first row."""
    return _build_offset_function(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: Column | str) -> ChunkedWindowFunction:
    """Return `columns` from the next row (lead) as a struct; null for a group's last row."""
    return _build_offset_function(F.struct(*columns), F.lead, F.min_by)


def running_sum(value: Column) -> ChunkedWindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return _build_running_aggregate(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_min(value: Column) -> ChunkedWindowFunction:
    """Return the minimum value up to and including the current row."""
    return _build_running_aggregate(value, F.min, F.least)


def preceding_max(value: Column) -> ChunkedWindowFunction:
    """Return the maximum value over all preceding rows; null for a group's first row."""
    return replace(
        _build_running_aggregate(value, F.max, F.greatest),
        within_chunk=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, with hot groups stored separately in chunks."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    chunked: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect hot groups and split them into chunks. Null is a valid key; without keys, all rows form one group.

        If given, `like` is used to measure group sizes. It should be cheaper to read, with groups at least as large.
        """
        if case_insensitive_columns(df.schema).intersection(keys):
            raise ValueError(
                "hot groups are found by hash, so their keys must compare exactly"
            )
        sizing_df = df if like is None else like
        hot_keys = [] if is_broadcastable(sizing_df) else find_hot_keys(sizing_df, keys)
        if not hot_keys:
            return cls(keys, order_by, df)
        partitioned_df = df.where(is_hot_key(keys, hot_keys)).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        # Range boundaries are sampled, so checkpoint the chunks to keep them stable across both reads.
        chunked_df = checkpoint_to_disk(
            partitioned_df.withColumn("_chunk", F.spark_partition_id())
        )
        return cls(keys, order_by, df.where(~is_hot_key(keys, hot_keys)), chunked_df)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.chunked is None
            else self.ordinary.unionByName(self.chunked.drop("_chunk"))
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows, preserving their chunk assignments."""
        chunked_df = None if self.chunked is None else self.chunked.where(condition)
        return replace(
            self, ordinary=self.ordinary.where(condition), chunked=chunked_df
        )

    def with_columns(self, **window_fns: ChunkedWindowFunction) -> "OrderedGroups":
        """Add a column for each window function, evaluated over each entire group."""
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unchunked_df = self.ordinary.withColumns(
            {name: fn.within_chunk(group_window) for name, fn in window_fns.items()}
        )
        return replace(
            self,
            ordinary=unchunked_df,
            chunked=None if self.chunked is None else self._by_chunk(window_fns),
        )

    def _by_chunk(self, window_fns: dict[str, ChunkedWindowFunction]) -> DataFrame:
        chunk_key = F.struct(*self.keys, "_chunk")
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy("_chunk")
        carry_df = (
            self.chunked.groupBy(*self.keys, "_chunk")
            .agg(*[fn.summary(sort_key).alias(name) for name, fn in window_fns.items()])
            .withColumns(
                {
                    name: fn.across_chunks(F.col(name), summary_window)
                    for name, fn in window_fns.items()
                }
            )
            .select(
                chunk_key.alias("_piece"), F.struct(*window_fns).alias("_inherited")
            )
        )
        chunk_window = Window.partitionBy(*self.keys, "_chunk").orderBy(*self.order)
        result_columns = {
            name: fn.combine(fn.within_chunk(chunk_window), F.col("_inherited")[name])
            for name, fn in window_fns.items()
        }
        # Safe to broadcast: hot groups and chunks are each bounded by the shuffle partition count,
        # and (group, chunk) pairs by their sum.
        joined_df = self.chunked.join(
            F.broadcast(carry_df), chunk_key == F.col("_piece")
        )
        return joined_df.withColumns(result_columns).drop("_piece", "_inherited")


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in ascending `order_by`, using one range shuffle and no single-task window."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    indexed_df = checkpoint_to_disk(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    row_counts = [0] * num_partitions
    min_ids = [0] * num_partitions
    for partition_id, row_count, min_id in partition_stats:
        row_counts[partition_id], min_ids[partition_id] = row_count, min_id
    offsets = [
        rows_before + 1 - min_id
        for rows_before, min_id in zip(accumulate(row_counts, initial=0), min_ids)
    ]
    return indexed_df.withColumn(
        output_column, F.col("_serial") + F.get(F.lit(offsets), "_range")
    ).drop("_range", "_serial")


def _build_offset_function(
    row: Column, offset_fn: Callable, boundary_fn: Callable
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        within_chunk=lambda window: offset_fn(row).over(window),
        summary=lambda sort_key: boundary_fn(row, sort_key),
        across_chunks=lambda summary, window: offset_fn(summary).over(window),
        combine=F.coalesce,
    )


def _build_running_aggregate(
    value: Column, agg_fn: Callable, combine: Callable[[Column, Column], Column]
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        within_chunk=lambda window: agg_fn(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: agg_fn(value),
        across_chunks=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )
