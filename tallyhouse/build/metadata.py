"""Run metadata for a dataset: log tables, manifest tables and reporting views."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.build.run_log import LOG_TABLES, create_log_tables
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.staging.nodes import pair_declared_and_built_columns
from tallyhouse.staging.runs import FAILED_STATUSES

NODE_KINDS = ("seed", "model", "snapshot", "test")

MANIFEST_TABLES = {
    "meta_nodes": """
        node_id string, project string, model_name string, resource_type string, strategy string,
        table_name string, contract_enforced boolean""",
    "meta_source_tables": "node_id string, project string, source_name string, table_name string",
    "meta_dependencies": "node_id string, parent_id string, resource_type string",
    "meta_columns": """
        node_id string, column_name string, is_declared boolean, declared_type string, declared_collation string,
        is_built boolean, built_type string, built_collation string""",
}

METADATA_TABLES = (*LOG_TABLES, *MANIFEST_TABLES)

_RESULT_AGGREGATES_SQL = f"""
    count(*) AS results, count_if(status IN {FAILED_STATUSES}) AS failed_results,
    coalesce(sum(rows_inserted), 0) AS rows_inserted, coalesce(sum(rows_updated), 0) AS rows_updated,
    coalesce(sum(duration_ms), 0) AS duration_ms"""

# Views must be listed in dependency order.
METADATA_VIEWS = {
    "meta_results": "SELECT * FROM {dataset}.meta_node_results UNION ALL SELECT * FROM {dataset}.meta_test_results",
    "meta_failures": f"SELECT * FROM {{dataset}}.meta_results WHERE status IN {FAILED_STATUSES}",
    "meta_daily_work": f"SELECT run_date, project, env, {_RESULT_AGGREGATES_SQL} FROM {{dataset}}.meta_results GROUP BY ALL",
    "meta_run_summaries": f"""
        SELECT * FROM {{dataset}}.meta_invocations
        LEFT JOIN (SELECT run_id, {_RESULT_AGGREGATES_SQL} FROM {{dataset}}.meta_results GROUP BY run_id) USING (run_id)""",
    "meta_current_nodes": """
        SELECT nodes.*, newest.* FROM {dataset}.meta_nodes AS nodes LEFT JOIN (
            SELECT node_id, max(struct(run_date, started_at, run_id, status)) AS newest
            FROM {dataset}.meta_results GROUP BY node_id
        ) USING (node_id)""",
    "meta_sources": "SELECT *, 'source' AS resource_type FROM {dataset}.meta_source_tables",
    "meta_catalogue": """
        WITH nodes AS (
            SELECT node_id, project, resource_type, table_name FROM {dataset}.meta_nodes
            UNION ALL SELECT node_id, project, resource_type, table_name FROM {dataset}.meta_sources
        ), upward AS (
            SELECT node_id, count(*) AS parents FROM {dataset}.meta_dependencies GROUP BY node_id
        ), downward AS (
            SELECT parent_id AS node_id, count(*) AS children, count_if(resource_type = 'test') AS tests
            FROM {dataset}.meta_dependencies GROUP BY parent_id
        ), declared AS (
            SELECT node_id, count_if(is_declared) AS column_count FROM {dataset}.meta_columns GROUP BY node_id
        )
        SELECT nodes.*, coalesce(parents, 0) AS parents, coalesce(children, 0) AS children, coalesce(tests, 0) AS tests,
            int(coalesce(column_count, 0)) AS column_count
        FROM nodes
        LEFT JOIN upward USING (node_id) LEFT JOIN downward USING (node_id) LEFT JOIN declared USING (node_id)""",
    **{
        name: f"SELECT * FROM {{dataset}}.{source} WHERE resource_type = '{kind}'"
        for kind in NODE_KINDS
        for name, source in (
            (f"meta_{kind}s", "meta_nodes"),
            (f"meta_{kind}_executions", "meta_results"),
        )
    },
}


def create_metadata(dataset: Dataset) -> None:
    """Create any missing metadata tables, empty and with their declared schemas, and their persistent views."""
    create_log_tables(dataset)
    for name, schema in MANIFEST_TABLES.items():
        dataset.table(name).create_if_missing(schema)
    for name, query in METADATA_VIEWS.items():
        dataset.create_view(name, query)


def capture_manifest(dataset: Dataset, nodes: DataFrame, sources: DataFrame) -> None:
    """Overwrite the manifest tables with the current manifest.

    Sources whose id matches a node are ignored. Dependencies are deduplicated and kept only between known nodes.
    """
    sources = sources.join(nodes, "node_id", "left_anti").withColumn(
        "resource_type", F.lit("source")
    )
    known_nodes = nodes.select("node_id", "resource_type").union(
        sources.select("node_id", "resource_type")
    )
    raw_edges = nodes.select("node_id", F.explode("depends_on")).union(
        sources.select(F.explode("used_by"), "node_id")
    )
    raw_edges = raw_edges.toDF("node_id", "parent_id")
    edges = skew_join(
        raw_edges.distinct(),
        known_nodes.select("node_id").toDF("parent_id"),
        ["parent_id"],
        like=raw_edges,
    )
    definition_cols = [
        column
        for side in ("declared", "built")
        for column in (
            F.isnotnull(side).alias(f"is_{side}"),
            F.col(f"{side}.data_type").alias(f"{side}_type"),
            F.col(f"{side}.collation_name").alias(f"{side}_collation"),
        )
    ]
    columns_df = nodes.select(
        "node_id", F.inline(pair_declared_and_built_columns())
    ).withColumnRenamed("name", "column_name")
    dfs_by_table = {
        "meta_nodes": nodes,
        "meta_source_tables": sources,
        "meta_dependencies": skew_join(edges, known_nodes, ["node_id"], like=raw_edges),
        "meta_columns": columns_df.select("node_id", "column_name", *definition_cols),
    }

    def overwrite_table(name: str) -> None:
        table = dataset.table(name)
        table.create_if_missing(MANIFEST_TABLES[name])
        table.overwrite(dfs_by_table[name].select(*table.schema.names))

    run_concurrently(
        dataset.spark, *[partial(overwrite_table, name) for name in dfs_by_table]
    )
