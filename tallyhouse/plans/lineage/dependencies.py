"""Upstream and downstream dependency analysis for the manifest and for individual runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.chains import longest_paths
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.jobs import deduplicate_jobs, labels
from tallyhouse.staging.nodes import requires_full_refresh, get_dependency_edges
from tallyhouse.staging.runs import FAILED_STATUSES, duration_ms, deduplicate_results

# Column mappings that orient dependency edges for upstream or downstream traversal.
UPSTREAM_EDGE_COLUMNS = {"node_id": "node", "parent_id": "next_node"}
DOWNSTREAM_EDGE_COLUMNS = {"parent_id": "node", "node_id": "next_node"}


def lineage_upstream_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's own bytes billed and the total across its distinct ancestors.

    Nodes with the same parents, such as the children of one hub node, form a `family` and share a single traversal.
    """
    nodes = read_input(spark, data_dir, "project_nodes")
    node_keys = ["project", "resource_type", "model_name"]
    billed_totals = (
        deduplicate_jobs(
            read_input(spark, data_dir, "job_log"), *labels(*node_keys), "bytes_billed"
        )
        .groupBy(*node_keys)
        .agg(F.sum("bytes_billed").alias("own_bytes"))
    )
    parents_hash = F.unhex(
        F.sha2(F.to_json(F.sort_array(F.array_distinct("depends_on"))), 256)
    ).alias("family")
    node_costs = checkpoint_to_disk(
        skew_join(
            nodes.select(F.col("node_id").alias("node"), parents_hash, *node_keys),
            billed_totals,
            node_keys,
            "left",
        )
        .drop(*node_keys)
        .fillna(0)
    )
    parents = nodes.select(parents_hash, "depends_on").select(
        "family", F.explode("depends_on").alias("node")
    )
    upstream_edges = get_dependency_edges(nodes).withColumnsRenamed(
        UPSTREAM_EDGE_COLUMNS
    )
    ancestors = find_reachable_nodes(
        parents, upstream_edges, node_costs.withColumnRenamed("family", "own_family")
    ).dropna(subset="own_bytes")
    upstream_totals = ancestors.groupBy("family").agg(
        F.count("*").alias("ancestors"), F.sum("own_bytes").alias("upstream_bytes")
    )
    # A node reached by its own family's traversal is on a cycle and must not count as its own ancestor.
    self_count = F.isnotnull("distance").cast("int")
    return (
        skew_join(node_costs, upstream_totals, ["family"], "left")
        .join(
            ancestors.where("family = own_family").select("node", "distance"),
            "node",
            "left",
        )
        .fillna(0, ["ancestors", "upstream_bytes"])
        .select(
            F.col("node").alias("node_id"),
            "own_bytes",
            (F.col("ancestors") - self_count).alias("ancestors"),
            (F.col("upstream_bytes") - self_count * F.col("own_bytes")).alias(
                "upstream_bytes"
            ),
        )
    )


def full_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table that needs a full refresh after a collation change, return it and all its downstream nodes."""
    nodes = read_input(spark, data_dir, "project_nodes")
    pending_nodes = (
        nodes.where(requires_full_refresh())
        .select("node_id", "node_id")
        .toDF("pending_node_id", "node")
    )
    downstream_edges = get_dependency_edges(nodes).withColumnsRenamed(
        DOWNSTREAM_EDGE_COLUMNS
    )
    affected_nodes = find_reachable_nodes(
        pending_nodes,
        downstream_edges,
        nodes.select(F.col("node_id").alias("node"), "resource_type"),
    )
    return affected_nodes.select(
        "pending_node_id", F.col("node").alias("node_id"), "resource_type", "distance"
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's total node duration and its critical path, the lower bound on runtime at any parallelism.

    `critical_ms` and `depth` are null if the run's dependency graph contains a cycle.
    """
    weight = F.greatest(duration_ms(), F.lit(0)).alias("weight")
    results = read_input(spark, data_dir, "run_results")
    edges = get_dependency_edges(read_input(spark, data_dir, "project_nodes"))
    parents = edges.groupBy("node_id").agg(F.collect_list("parent_id").alias("parents"))
    weighted_nodes = skew_join(
        deduplicate_results(results, weight), parents, ["node_id"], "left", like=results
    )
    critical_paths = longest_paths(
        weighted_nodes.withColumnsRenamed({"run_id": "graph", "node_id": "node"})
    )
    return critical_paths.toDF("run_id", "nodes", "work_ms", "critical_ms", "depth")


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed node in a run, count the downstream nodes that were skipped as a result and must be rerun."""
    results = read_input(spark, data_dir, "run_results")
    status = F.col("status")
    node = F.col("node_id").alias("node")
    failures = results.where(status.isin(*FAILED_STATUSES)).select(
        "run_id", "node_id", node
    )
    skipped = results.where(status == "skipped")
    parents = get_dependency_edges(read_input(spark, data_dir, "project_nodes"))
    edges = skew_join(
        deduplicate_results(skipped), parents, ["node_id"], like=skipped
    ).withColumnsRenamed(DOWNSTREAM_EDGE_COLUMNS)
    resource_types = skipped.select("run_id", node, "resource_type").distinct()
    return (
        find_reachable_nodes(failures, edges, resource_types)
        .groupBy("run_id", "node_id")
        .agg(
            F.count_if(F.col("distance") > 0).alias("blocked"),
            F.count_if(F.col("resource_type") == "test").alias("blocked_tests"),
            F.max("distance").alias("depth"),
        )
    )
