"""Staging transformations for node dependencies and column definitions from the manifest of all projects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import concat_lists, find_first_entry
from tallyhouse.operators.skew import skew_join


def get_dependency_edges(nodes: DataFrame) -> DataFrame:
    """Return the distinct (`node_id`, `parent_id`) edges whose parent exists in `nodes`."""
    edges = nodes.select(
        "node_id", F.explode(F.array_distinct("depends_on")).alias("parent_id")
    )
    return skew_join(
        edges,
        nodes.select(F.col("node_id").alias("parent_id")),
        ["parent_id"],
        "left_semi",
    )


def get_parent_tables(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each child's `node_id` with the `table_name` of each parent, skipping parents without a table."""
    edges = children.select(
        "node_id", F.explode(F.array_distinct("depends_on")).alias("parent_id")
    )
    tables = (
        nodes.select("node_id", "table_name").dropna().toDF("parent_id", "table_name")
    )
    return skew_join(edges, tables, ["parent_id"]).select("node_id", "table_name")


def pair_declared_and_built_columns() -> Column:
    """Return a node's columns as an array of (`name`, `declared`, `built`), using the first entry for duplicate names."""
    declared = F.col("declared_columns")
    built = F.col("built_columns")
    names = F.array_distinct(
        F.array_compact(concat_lists(declared["name"], built["name"]))
    )
    return F.transform(
        names,
        lambda name: F.struct(
            name.alias("name"),
            find_first_entry(declared, "name", name).alias("declared"),
            find_first_entry(built, "name", name).alias("built"),
        ),
    )


def requires_full_refresh() -> Column:
    """Return whether any column's declared collation differs from the one the node's table was built with."""

    def has_collation_changed(column: Column) -> Column:
        declared = column["declared"]
        built = column["built"]
        in_both = declared.isNotNull() & built.isNotNull()
        return in_both & ~declared["collation_name"].eqNullSafe(built["collation_name"])

    return F.exists(pair_declared_and_built_columns(), has_collation_changed)
