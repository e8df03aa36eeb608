"""Point-in-interval matching without a range join.

A range join emits a row for every point and enclosing interval, which is quadratic when many intervals
overlap. Instead, a sweep line processes each key's points and intervals once in time order. Intervals that
start after all earlier ones have ended are disjoint, so only the latest of them can enclose a point.

Each remaining interval is assigned to a grid whose cells are no longer than the interval, so it always
touches a cell boundary: it covers either a suffix or a prefix of each cell it intersects. A running
aggregate within the cell, forward for suffixes and backward for prefixes, then gives the result for the
enclosed points. The work is linear in the number of points plus intervals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.ordered import (
    OrderedGroups,
    preceding_max,
    running_min,
    running_sum,
)
from tallyhouse.operators.skew import KeySet
from tallyhouse.sources.scratch import checkpoint_to_disk, checkpoint_with_metrics

# Cell lengths, in microseconds, are the powers of 2 ** GRID_BITS.
GRID_BITS = 4


def enclosing_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_column: str,
    start: str,
    end: str,
    rank: Column,
) -> DataFrame:
    """Add `enclosing` and `best` columns to `points`, which must be distinct.

    `enclosing` counts the intervals with the same key that contain the point, and `best` is their minimum
    `rank`. Interval bounds are inclusive. A null key or timestamp never matches.
    """
    points = checkpoint_to_disk(points)
    start_us, end_us = F.col("_first"), F.col("_last")
    valid_intervals_df = checkpoint_to_disk(
        _prefilter_intervals(intervals, KeySet.of(points, keys))
        .dropna(subset=list(keys))
        .where(F.col(start) <= F.col(end))
        .withColumns(
            {"_first": epoch_micros(F.col(start)), "_last": epoch_micros(F.col(end))}
        )
        .select(*keys, start_us, end_us, rank.alias("_rank"))
    )
    log2_length = F.length(F.bin(end_us - start_us + 1)) - 1
    swept_df, metrics = checkpoint_with_metrics(
        _sweep(points, valid_intervals_df, keys, time_column).withColumn(
            "_grid", log2_length - log2_length % GRID_BITS
        ),
        grids=F.collect_set("_grid"),
    )
    swept_points_df = swept_df.where("_is_point").select(
        *points.columns, "_apart", "_in_overlap"
    )
    result_df = swept_points_df.where("NOT _in_overlap").withColumns(
        {"enclosing": F.lit(0).cast("bigint"), "best": F.lit(None)}
    )
    if grids := sorted(metrics["grids"]):
        overlapping_df = swept_df.where("NOT _is_point").select(
            *valid_intervals_df.columns, "_grid"
        )
        result_df = result_df.unionByName(
            _match_on_grid(
                swept_points_df.where("_in_overlap"),
                overlapping_df,
                keys,
                time_column,
                grids,
            )
        )
    return result_df.select(
        *keys,
        *points.drop(*keys).columns,
        (F.col("enclosing") + F.isnotnull("_apart").cast("int")).alias("enclosing"),
        F.least("best", "_apart._rank").alias("best"),
    )


def _prefilter_intervals(intervals: DataFrame, point_keys: KeySet) -> DataFrame:
    """Prefilter the intervals by each key column, then by the full key.

    A single column has fewer distinct values, and Spark can push its filter below a join.
    """
    if len(keys := point_keys.rows.columns) > 1:
        for key in keys:
            intervals = KeySet.of(point_keys.rows, [key]).narrow(intervals)
    return point_keys.narrow(intervals)


def _sweep(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return all points, plus the intervals that overlap an earlier interval.

    For each point, `_in_overlap` is true if one of those intervals encloses it, and `_apart` holds the
    disjoint interval that encloses it, if any.
    """
    start_us, end_us = F.col("_first"), F.col("_last")
    point_events_df = points.withColumns(
        {"_first": epoch_micros(F.col(time_column)), "_is_point": F.lit(True)}
    )
    events_df = intervals.withColumn("_is_point", F.lit(False)).unionByName(
        point_events_df, allowMissingColumns=True
    )
    overlaps = F.coalesce(start_us <= F.col("_reach"), F.lit(False))
    swept_groups = (
        # Both passes must see intervals with the same start time in the same order.
        OrderedGroups.of(events_df, keys, ["_first", "_is_point", "_last", "_rank"])
        .with_columns(_reach=preceding_max(end_us))
        .with_columns(
            _apart=preceding_max(F.when(~overlaps, F.struct(end_us, "_rank"))),
            _overlap_reach=preceding_max(F.when(overlaps, end_us)),
        )
    )
    return swept_groups.rows.where(F.col("_is_point") | overlaps).select(
        *events_df.columns,
        F.when(start_us <= F.col("_apart._last"), F.col("_apart")).alias("_apart"),
        F.coalesce(start_us <= F.col("_overlap_reach"), F.lit(False)).alias(
            "_in_overlap"
        ),
    )


def _match_on_grid(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_column: str,
    grids: list[int],
) -> DataFrame:
    """Compute `enclosing` and `best` for each point against arbitrarily overlapping intervals."""
    probes_df = _build_grid_probes(points, keys, time_column, grids)
    events_df = _split_intervals_by_cell(intervals, keys).unionByName(
        probes_df, allowMissingColumns=True
    )
    # Spark sorts fastest when the highest-cardinality column comes first.
    cell_groups = OrderedGroups.of(
        events_df, ["_cell", "_grid", "_forward", *keys], ["_position", "_is_point"]
    )
    swept_groups = cell_groups.with_columns(
        _count=running_sum(F.when(~F.col("_is_point"), 1)),
        _best=running_min(F.col("_rank")),
    )
    return (
        swept_groups.rows.where("_is_point")
        .groupBy(*keys, "_point")
        .agg(total("_count").alias("enclosing"), F.min("_best").alias("best"))
        .select(*keys, "_point.*", "enclosing", "best")
    )


def _split_intervals_by_cell(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each interval into one row per cell it intersects, positioned where it begins in the sweep direction."""
    start_us, end_us = F.col("_first"), F.col("_last")
    reaches_cell_end = F.col("_cell") < _grid_cell_index(end_us + 1)
    return intervals.withColumn(
        "_cell",
        F.explode(F.sequence(_grid_cell_index(start_us), _grid_cell_index(end_us))),
    ).select(
        *keys,
        "_grid",
        "_cell",
        reaches_cell_end.alias("_forward"),
        F.when(reaches_cell_end, start_us).otherwise(-end_us).alias("_position"),
        F.lit(False).alias("_is_point"),
        "_rank",
    )


def _build_grid_probes(
    points: DataFrame, keys: Sequence[str], time_column: str, grids: list[int]
) -> DataFrame:
    """Explode each point into one row per grid and sweep direction, with its cell index."""
    time_us = F.col("_time")
    position = F.when(F.col("_forward"), time_us).otherwise(-time_us)
    return (
        points.select(*keys, F.struct(*points.drop(*keys).columns).alias("_point"))
        .withColumn("_time", epoch_micros(F.col("_point")[time_column]))
        .withColumn("_grid", F.explode(F.lit(grids)))
        .withColumn("_forward", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "_cell": _grid_cell_index(time_us),
                "_position": position,
                "_is_point": F.lit(True),
            }
        )
        .drop("_time")
    )


def _grid_cell_index(time_us: Column) -> Column:
    return F.call_function("shiftright", time_us, F.col("_grid"))
