"""Weighted and unweighted longest paths in many independent graphs, such as the runs of a project.

Most graphs are small. Those are shuffled once into hash buckets, and each bucket is solved with vectorized
operations. A graph too large for one task is solved with iterative joins instead, with the same result.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide, total
from tallyhouse.operators.graph import HOPS_PER_PASS, FrontierExpander, drop_nulls
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import get_shuffle_partitions, union_all
from tallyhouse.sources.scratch import checkpoint_to_disk, checkpoint_with_metrics

# Average number of nodes plus edges per bundle (a hash bucket of graphs), and the maximum for any graph in one.
BUNDLE_SIZE = 200_000


def longest_paths(nodes: DataFrame, bundle_size: int = BUNDLE_SIZE) -> DataFrame:
    """Return each `graph`'s node count (`nodes`), `total` weight, `heaviest` path weight and `longest` path length.

    The input has one row per `graph` and `node`, with a non-negative integer `weight` and an array of `parents`.
    Parents missing from the graph are ignored. Path length is counted in nodes. `heaviest` and `longest` are null
    for a graph with a cycle.
    """
    nodes = checkpoint_to_disk(
        nodes.withColumn("parents", F.array_compact(F.coalesce("parents", F.array())))
    )
    too_large = F.col("size") > bundle_size
    graph_stats, metrics = checkpoint_with_metrics(
        nodes.groupBy("graph").agg(
            F.count("*").alias("nodes"),
            F.sum("weight").alias("total"),
            F.sum(F.size("parents") + 1).alias("size"),
        ),
        bundles=F.ceil(safe_divide(total("size", ~too_large), F.lit(bundle_size))),
        large_graphs=F.count_if(too_large),
    )
    results = []
    if metrics["large_graphs"]:
        large_graphs = graph_stats.where(too_large).select("graph")
        results.append(
            _solve_by_joins(skew_join(nodes, large_graphs, ["graph"], "left_semi"))
        )
        nodes = skew_join(nodes, large_graphs, ["graph"], "left_anti")
    results.append(
        _solve_in_bundles(
            nodes,
            max(metrics["bundles"] or 0, get_shuffle_partitions(nodes.sparkSession)),
        )
    )
    path_columns = [
        F.when(~F.col("cyclic"), F.col(name)).alias(name)
        for name in ("heaviest", "longest")
    ]
    return (
        union_all(results)
        .join(graph_stats, "graph")
        .select("graph", "nodes", "total", *path_columns)
    )


def _solve_in_bundles(nodes: DataFrame, num_bundles: int) -> DataFrame:
    """Relax and remove each bundle's edges in topological order. Any remaining edges indicate a cycle."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_bundle(bundle: pd.DataFrame) -> pd.DataFrame:
        edges = bundle[["graph", "parents"]].explode("parents").dropna()
        source = pd.MultiIndex.from_frame(bundle[["graph", "node"]]).get_indexer(
            pd.MultiIndex.from_frame(edges)
        )
        source, target = source[source >= 0], edges.index.to_numpy()[source >= 0]
        weight = bundle["weight"].to_numpy()
        max_weight = weight.copy()
        max_length = np.ones(len(bundle), dtype=np.int32)
        while True:
            has_incoming = np.bincount(target, minlength=len(bundle)) > 0
            ready = ~has_incoming[source]
            if not ready.any():
                break
            np.maximum.at(
                max_weight,
                target[ready],
                max_weight[source[ready]] + weight[target[ready]],
            )
            np.maximum.at(max_length, target[ready], max_length[source[ready]] + 1)
            source, target = source[~ready], target[~ready]
        paths = bundle[["graph"]].assign(
            heaviest=max_weight, longest=max_length, cyclic=has_incoming
        )
        return paths.groupby("graph", as_index=False).max()

    schema = f"graph {dict(nodes.dtypes)['graph']}, heaviest bigint, longest int, cyclic boolean"
    bundled = nodes.withColumn(
        "bundle", F.pmod(F.xxhash64("graph"), F.lit(num_bundles))
    )
    return bundled.groupBy("bundle").applyInPandas(solve_bundle, schema)


def _solve_by_joins(nodes: DataFrame) -> DataFrame:
    """Extend all paths one hop at a time, keeping the maximum weight per end node and path length."""
    keys = ["graph", "node"]
    nodes = checkpoint_to_disk(nodes)
    edges = nodes.select("graph", "node", "weight", F.explode("parents")).toDF(
        "graph", "next_node", "gain", "node"
    )
    expand = FrontierExpander(edges, keys)
    max_aggs = [F.max("heaviest").alias("heaviest"), F.max("longest").alias("longest")]
    frontier = nodes.select(*keys, F.col("weight").alias("heaviest"))
    paths = frontier.withColumn("longest", F.lit(1))
    length = 1
    prev_active_count = None
    while True:
        levels, frontier = [paths], drop_nulls(frontier)
        for _ in range(HOPS_PER_PASS):
            frontier = (
                expand(frontier)
                .groupBy(*keys)
                .agg(F.max(F.col("heaviest") + F.col("gain")).alias("heaviest"))
            )
            length += 1
            levels.append(frontier.withColumn("longest", F.lit(length)))
        active = F.col("longest") == length
        paths, metrics = checkpoint_with_metrics(
            union_all(levels).groupBy(*keys).agg(*max_aggs), growing=F.count_if(active)
        )
        # The frontier shrinks with every hop until only nodes reachable from a cycle remain.
        if metrics["growing"] in (0, prev_active_count):
            return paths.groupBy("graph").agg(*max_aggs, F.max(active).alias("cyclic"))
        frontier = paths.where(active).drop("longest")
        prev_active_count = metrics["growing"]
