"""Roll up costs to the main jobs referenced by run results. Scripts run child statements, which may be nested scripts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph import nearest_marked_ancestor, find_reachable_nodes
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import checkpoint_to_disk, checkpoint_with_metrics
from tallyhouse.staging.jobs import deduplicate_jobs
from tallyhouse.staging.runs import get_main_job_ids


@dataclass(frozen=True)
class ScriptCosts:
    """Cost totals for each main job and its descendants, counting each job once per total.

    `sums` has one row per main job (`node`) with the job count (`jobs`) and summed measures. A measure is null if none
    of the jobs has a value for it. If main jobs are nested, `above` pairs each nested `node` with every main job that
    is its ancestor (`outer`).
    """

    sums: DataFrame
    above: DataFrame | None

    @classmethod
    def of(
        cls, job_log: DataFrame, run_results: DataFrame, measures: Sequence[str]
    ) -> "ScriptCosts":
        """Aggregate statements to their nearest main job first, so ancestor pairs are only built for main jobs."""
        sum_columns = ["jobs", *measures]

        def sum_by_node(costs: DataFrame) -> DataFrame:
            return checkpoint_to_disk(
                costs.groupBy("node").agg(
                    *[F.sum(name).alias(name) for name in sum_columns]
                )
            )

        jobs = checkpoint_to_disk(
            deduplicate_jobs(job_log, "parent_job_id", *measures)
            .join(
                get_main_job_ids(run_results).withColumn("marked", F.lit(True)),
                "job_id",
                "left",
            )
            .withColumns({"marked": F.isnotnull("marked"), "jobs": F.lit(1)})
            .withColumnsRenamed({"job_id": "node", "parent_job_id": "parent"})
        )
        descendants = nearest_marked_ancestor(jobs).where(F.isnotnull("ancestor"))
        statements = descendants.where(~F.col("marked")).select(
            "ancestor", *sum_columns
        )
        sums = sum_by_node(
            jobs.where("marked").select("node", *sum_columns).union(statements)
        )
        edges, metrics = checkpoint_with_metrics(
            descendants.where("marked").select("node", "ancestor"), links=F.count("*")
        )
        if not metrics["links"]:
            return cls(sums, None)
        reachable = find_reachable_nodes(
            edges.toDF("inner", "node"), edges.toDF("node", "next_node")
        )
        ancestor_pairs = reachable.select("inner", "node").toDF("node", "outer")
        nested_costs = skew_join(
            ancestor_pairs.where("node != outer"), sums, ["node"]
        ).select("outer", *sum_columns)
        return cls(sum_by_node(sums.union(nested_costs)), ancestor_pairs)
