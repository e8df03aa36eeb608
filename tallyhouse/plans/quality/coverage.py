"""Find gaps in data test coverage: untested models and days with no data from a source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import millis_between
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.session import create_small_df, union_all
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_with_metrics
from tallyhouse.staging.nodes import get_dependency_edges

# The (event time, arrival time) columns of each source table.
SOURCE_TIMESTAMP_COLUMNS = {
    "crm_accounts": ("extracted_at", "extracted_at"),
    "billing_changes": ("changed_at", "received_at"),
    "job_log": ("created_at", "exported_at"),
}


def untested_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return models that have no tests, with their contract enforcement flag and number of dependents.

    `dependents` counts direct and transitive downstream nodes, excluding the model itself.
    """
    nodes = read_input(spark, data_dir, "project_nodes")
    tested_ids = (
        nodes.where(F.col("resource_type") == "test")
        .select(F.explode("depends_on").alias("node_id"))
        .distinct()
    )
    models = (
        nodes.where(F.col("resource_type") == "model")
        .select(
            "node_id",
            "project",
            F.col("contract_enforced").eqNullSafe(True).alias("has_contract"),
        )
        .join(tested_ids, "node_id", "left_anti")
    )
    downstream_edges = (
        get_dependency_edges(nodes)
        .select("parent_id", "node_id")
        .toDF("node", "next_node")
    )
    downstream_nodes = find_reachable_nodes(
        models.withColumn("node", F.col("node_id")), downstream_edges
    )
    return downstream_nodes.groupBy(*models.columns).agg(
        F.count_if(F.col("distance") > 0).alias("dependents")
    )


def source_freshness(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Return the daily row count and maximum arrival delay of each source, starting from its first arrival.

    Days without data have a row count of zero, which exposes missed extracts and stalled sources. Every series ends
    at `end_date`, which defaults to the latest arrival across all sources. A source with no data at all starts at
    the earliest arrival across all sources.
    """

    def read_arrivals(source: str) -> DataFrame:
        event_time, arrival_time = map(F.col, SOURCE_TIMESTAMP_COLUMNS[source])
        return read_input(spark, data_dir, source).select(
            F.lit(source).alias("source"),
            F.to_date(arrival_time).alias("arrived_on"),
            millis_between(event_time, arrival_time).alias("delay_ms"),
        )

    key_columns = ["source", "arrived_on"]
    daily_arrivals, date_bounds = checkpoint_with_metrics(
        union_all(map(read_arrivals, SOURCE_TIMESTAMP_COLUMNS))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"), F.max("delay_ms").alias("max_delay_ms")),
        first=F.min("arrived_on"),
        last=F.max("arrived_on"),
    )
    sources = create_small_df(
        spark,
        [{"source": source} for source in SOURCE_TIMESTAMP_COLUMNS],
        "source string",
    )
    last_date = F.lit(end_date or date_bounds["last"]).cast("date")
    first_date = F.coalesce(
        F.min("arrived_on"), F.lit(date_bounds["first"]), last_date
    ).alias("first")
    start_dates = (
        sources.join(daily_arrivals, "source", "left")
        .groupBy("source")
        .agg(first_date)
        .where(F.col("first") <= last_date)
    )
    date_spine = start_dates.select(
        "source", F.explode(F.sequence("first", last_date)).alias("arrived_on")
    )
    return date_spine.join(daily_arrivals, key_columns, "left").fillna(0, ["row_count"])
