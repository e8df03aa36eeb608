"""Refresh the feed tables used by the cost report."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import totals
from tallyhouse.plans.cost.loads import build_cost_feed, update_cost_feed
from tallyhouse.plans.runs.feeds import checks_feed, runs_feed, aggregate_run_metrics
from tallyhouse.session import run_concurrently, union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk, temporary

DAILY_METRICS = (
    "jobs",
    "bytes_billed",
    "slot_ms",
    "runs",
    "rows_written",
    "checks",
    "failed_checks",
)


def report_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    compare_with: date = date(2025, 3, 27),
) -> DataFrame:
    """Publish the three feeds as of the start of `compare_with`, then again with all current data.

    Returns a snapshot of the daily totals after each `refresh`, showing how late-arriving exports changed days
    that were already reported.
    """
    dataset = Dataset(spark, warehouse)
    read_table = partial(read_input, spark, data_dir)
    jobs = read_table("job_log")
    runs = read_table("build_runs")
    cutoff = F.lit(compare_with).cast("timestamp_ntz")
    inputs_before_cutoff = jobs.where(F.col("exported_at") < cutoff), runs.where(
        F.col("started_at") < cutoff
    )
    run_metrics = aggregate_run_metrics(read_table("run_results"))
    snapshots = []
    for refresh_number, inputs in enumerate([inputs_before_cutoff, (jobs, runs)], 1):
        publish_feeds(
            dataset,
            *inputs,
            read_table("run_results"),
            run_metrics,
            published_until=cutoff if snapshots else None
        )
        snapshots.append(
            checkpoint_to_disk(aggregate_daily_totals(dataset)).select(
                F.lit(refresh_number).alias("refresh"), "*"
            )
        )
    return union_all(snapshots)


def publish_feeds(
    dataset: Dataset,
    job_log: DataFrame,
    build_runs: DataFrame,
    run_results: DataFrame,
    run_metrics: DataFrame | None = None,
    published_until: Column | None = None,
) -> None:
    """Overwrite the `feed_cost`, `feed_runs` and `feed_checks` tables. A failed write leaves that table unchanged.

    Two optional arguments avoid recomputing aggregates. `run_metrics` is a precomputed
    `aggregate_run_metrics(run_results)`. `published_until` is a watermark for updating `feed_cost` incrementally:
    the stored table must have been built from exactly the jobs exported before that time.
    """

    def compute_cost_feed() -> DataFrame:
        if published_until is None:
            return build_cost_feed(job_log)
        return update_cost_feed(
            dataset.table("feed_cost").read(), job_log, published_until
        )

    def publish(name: str, build_feed: Callable[[], DataFrame]) -> None:
        with temporary():
            dataset.save(name, build_feed())

    run_concurrently(
        dataset.spark,
        lambda: publish("feed_cost", compute_cost_feed),
        lambda: publish(
            "feed_runs", partial(runs_feed, build_runs, run_results, run_metrics)
        ),
        lambda: publish("feed_checks", partial(checks_feed, build_runs, run_results)),
    )


def aggregate_daily_totals(dataset: Dataset) -> DataFrame:
    """Aggregate the feeds by `report_date`, reading them through the catalog as a report would."""

    def read_feed(name: str, *exprs: str) -> DataFrame:
        return dataset.spark.table(dataset.sql_name(name)).selectExpr(*exprs)

    cost = read_feed(
        "feed_cost", "job_date AS report_date", "jobs", "bytes_billed", "slot_ms"
    )
    runs = read_feed(
        "feed_runs", "date(started_at) AS report_date", "1 AS runs", "rows_written"
    )
    checks = read_feed(
        "feed_checks",
        "run_date AS report_date",
        "results AS checks",
        "failed AS failed_checks",
    )
    combined = cost.unionByName(runs, allowMissingColumns=True).unionByName(
        checks, allowMissingColumns=True
    )
    return combined.groupBy("report_date").agg(*totals(*DAILY_METRICS))
