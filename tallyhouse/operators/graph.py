"""Traversal of graphs that may contain cycles and high-degree nodes (hubs).

Each operator runs iterative joins until convergence, with no depth limit. Every pass ends in a
checkpoint, whose write also collects metrics on the remaining work.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    estimate_size_bytes,
    skew_join,
)
from tallyhouse.session import union_all
from tallyhouse.sources.scratch import checkpoint_to_disk, checkpoint_with_metrics

HOPS_PER_PASS = 4


class FrontierExpander:
    """Advances a frontier by one hop along the edges from `node` to `next_node`.

    The edges are checkpointed, and broadcast if their estimated size allows. Otherwise, hot keys in the edges and in
    the frontier are spread across all tasks to avoid skew.
    """

    def __init__(self, links: DataFrame, keys: Sequence[str]):
        links, metrics = checkpoint_with_metrics(
            drop_nulls(links), size=estimate_size_bytes(links.columns)
        )
        self.keys = keys
        self.is_empty = not metrics["size"]
        self.is_broadcast = fits_broadcast(links.sparkSession, metrics["size"])
        self.links = (
            F.broadcast(drop_nulls(links)) if self.is_broadcast else drop_nulls(links)
        )
        self.hubs = [] if self.is_broadcast else find_hot_keys(links, keys)

    def __call__(self, frontier: DataFrame, hot_keys: Sequence[int] = ()) -> DataFrame:
        expanded = skew_join(
            self.links, frontier, self.keys, hot=self.hubs, hot_right=hot_keys
        )
        return expanded.drop("node").withColumnRenamed("next_node", "node")


def drop_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with nulls ahead of a join's implicit null filter, so all consumers of a hop reuse one shuffle."""
    return df.where(reduce(and_, map(F.isnotnull, df.columns)))


def nearest_marked_ancestor(nodes: DataFrame) -> DataFrame:
    """Return each node that has a parent, with its nearest marked `ancestor` and the distance to it in `steps`.

    `nodes` has a unique `node`, its `parent` and `marked`. Both results are null if the path hits a root, a missing
    node or a cycle first. Uses pointer jumping: each pass advances a node's pointer to its current ancestor's pointer,
    so a path of n edges takes about log2(n) passes.
    """
    parents = nodes.select(
        F.col("node").alias("ancestor"), F.col("marked").alias("found")
    )
    children = nodes.where(F.isnotnull("parent")).withColumns(
        {"ancestor": F.col("parent"), "steps": F.lit(1)}
    )
    pointers = skew_join(children, parents, ["ancestor"], "left")
    found, jump = F.col("found"), F.col("onward")
    is_pending = found.eqNullSafe(False)
    resolved, prev_pending_count = [], None
    while True:
        pointers, metrics = checkpoint_with_metrics(
            pointers, searching=F.count_if(is_pending)
        )
        all_pointers = union_all([*resolved, pointers])
        # Each pass resolves at least the topmost pending node of an acyclic path, so no progress means a cycle.
        if metrics["searching"] in (0, prev_pending_count):
            result_columns = {
                name: F.when(found, F.col(name)) for name in ("ancestor", "steps")
            }
            return all_pointers.withColumns(result_columns).drop("found")
        prev_pending_count = metrics["searching"]
        resolved.append(pointers.where(~is_pending))
        jumps = all_pointers.select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "steps", "found").alias("onward"),
        )
        updates = {
            "ancestor": jump["ancestor"],
            "steps": F.col("steps") + jump["steps"],
            "found": jump["found"],
        }
        pointers = (
            skew_join(pointers.where(is_pending), jumps, ["ancestor"], "left")
            .withColumns(updates)
            .drop("onward")
        )


def find_reachable_nodes(
    sources: DataFrame, links: DataFrame, node_attributes: DataFrame | None = None
) -> DataFrame:
    """Return all nodes reachable from each source, including the source itself, with the shortest `distance`.

    `links` holds edges from `node` to `next_node`. `sources` has `node` and columns that identify the source. Any
    extra edge column, such as a run, must be one of those and scopes the traversal. Edges with nulls are ignored.
    `node_attributes` is left-joined to the reachable nodes.

    Sources are traversed in batches of 64, encoded as a bitmask, so those that pass through a hub share its rows and
    each pass stores only newly set bits. Source-node pairs are expanded last and never materialized, so summing over
    them does not shuffle individual pairs.
    """
    keys = [name for name in links.columns if name != "next_node"]
    seeds = sources.select(
        F.struct(*sources.drop("node").columns).alias("_start"), *keys
    )
    source_id = F.monotonically_increasing_id().alias("_number")
    masks = checkpoint_to_disk(
        seeds.select("_start")
        .distinct()
        .sortWithinPartitions("_start")
        .select("_start", source_id)
    )
    masks = masks.selectExpr(
        "_start",
        "_number div 64 AS _party",
        "shiftleft(1L, int(_number % 64)) AS _bits",
    )

    reachable = _breadth_first_search(
        skew_join(seeds, masks, ["_start"]), FrontierExpander(links, keys)
    )
    if node_attributes is not None:
        reachable = skew_join(reachable, node_attributes, keys, "left")
    batches = checkpoint_to_disk(
        masks.groupBy("_party").agg(
            F.collect_list(F.struct("_bits", "_start")).alias("_seats")
        )
    )
    candidate_pairs = skew_join(reachable, batches, ["_party"]).withColumn(
        "_seat", F.explode("_seats")
    )
    return candidate_pairs.where("_bits & _seat._bits != 0").select(
        *[
            F.col(name if name == "node" else f"_seat._start.{name}")
            for name in sources.columns
        ],
        *reachable.drop("_party", "_bits", *keys).columns,
    )


def _breadth_first_search(frontier: DataFrame, expander: FrontierExpander) -> DataFrame:
    """Return, per batch, node and `distance`, the bitmask (`_bits`) of the sources with that shortest distance.

    A pass takes several hops if the edges are broadcast. Otherwise it finds the frontier's hot keys and takes one hop.
    """
    group_keys = ["_party", *expander.keys]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("distance")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_bits = F.col("_bits").bitwiseAND(
        F.bitwise_not(F.coalesce(F.bit_or("_bits").over(preceding_window), F.lit(0)))
    )

    def merge_bitmasks(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(F.bit_or("_bits").alias("_bits"))

    frontier = checkpoint_to_disk(merge_bitmasks(frontier))
    visited = [frontier.withColumn("distance", F.lit(0))]
    distance = 0
    while not expander.is_empty:
        hot_keys = (
            [] if expander.is_broadcast else find_hot_keys(frontier, expander.keys)
        )
        levels = []
        frontier = drop_nulls(frontier)
        is_new = F.col("distance") > distance
        for _ in range(HOPS_PER_PASS if expander.is_broadcast else 1):
            frontier = merge_bitmasks(expander(frontier, hot_keys))
            distance = distance + 1
            levels.append(frontier.withColumn("distance", F.lit(distance)))
        first_visits = (
            union_all(visited + levels)
            .withColumn("_bits", new_bits)
            .where(is_new & (F.col("_bits") != 0))
        )
        newly_visited, metrics = checkpoint_with_metrics(
            first_visits, farthest=F.max("distance")
        )
        visited.append(newly_visited)
        if metrics["farthest"] != distance:
            break
        frontier = newly_visited.where(F.col("distance") == distance).drop("distance")
    return union_all(visited)
