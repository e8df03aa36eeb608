"""Connected components: distributed for graphs of any size, and in memory for small graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import materialize_rows
from tallyhouse.operators.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `root`), map each node to the smallest node in its component. Roots get no row.

    The large-star/small-star algorithm (Kiveris et al., 2014) converges in a polylogarithmic number of rounds, even
    on a path graph. No adjacency lists are collected, and the edges of high-degree nodes are spread across tasks.
    """
    edges = materialize_rows(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        large_star = _with_smallest_neighbour(symmetric_edges).where("root > node")
        edges = materialize_rows(
            large_star.select(
                F.col("root").alias("node"), F.least("node", "smallest").alias("root")
            ).distinct()
        )
        small_star = _with_smallest_neighbour(edges)
        source_node = F.when(
            F.col("root") == F.col("smallest"), F.col("node")
        ).otherwise(F.col("root"))
        edges = materialize_rows(
            _canonicalize_edges(
                small_star.select(
                    source_node.alias("node"), F.col("smallest").alias("root")
                )
            )
        )
    return edges


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component. Node ids are zero-based."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.where("node != root").select(*endpoints).distinct()


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return skew_join(
        edges,
        materialize_rows(edges.groupBy("node").agg(F.min("root").alias("smallest"))),
        ["node"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("points") & (F.count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )
