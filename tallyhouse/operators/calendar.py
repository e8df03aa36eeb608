"""Run calendar: when full extracts were taken, and which run was effective at a given time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedGroups, next_row
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import checkpoint_with_metrics


@dataclass(frozen=True)
class RunCalendar:
    """An ordered set of runs. `runs` holds each run in `column` and its successor in `next_run`.

    `sizes` holds the row count per run. `first` and `last` are the earliest and latest runs, cast to strings.
    """

    runs: DataFrame
    sizes: DataFrame
    column: str
    first: str | None
    last: str | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "RunCalendar":
        """Build a calendar from the distinct values of `column`."""
        runs, metrics = checkpoint_with_metrics(
            df.groupBy(column).agg(F.count("*").alias("_size")),
            first=F.min(column).cast("string"),
            last=F.max(column).cast("string"),
        )
        ordered = OrderedGroups.of(runs, [], [column]).with_columns(
            _next=next_row(column)
        )
        return cls(
            ordered.rows.select(column, F.col("_next")[column].alias("next_run")),
            runs,
            column,
            **metrics
        )


def with_effective_run(
    df: DataFrame, time_column: str, calendar: RunCalendar
) -> DataFrame:
    """Add the calendar's run column: the latest run at or before `time_column`, or null if there is none.

    Runs are bucketed by day, so this as-of lookup is an equi-join that compares each row with only one day's runs.
    """
    run_column = calendar.column
    days = F.sequence(
        F.to_date(run_column), F.to_date(F.coalesce("next_run", run_column))
    )
    runs_by_day = (
        calendar.runs.select(run_column, F.explode(days).alias("_day"))
        .groupBy("_day")
        .agg(F.collect_list(run_column).alias("_runs"))
    )
    with_day = df.withColumn(
        "_day", F.least(F.to_date(time_column), F.lit(calendar.last).cast("date"))
    )
    effective_run = F.array_max(
        F.filter("_runs", lambda run_time: run_time <= F.col(time_column))
    )
    return skew_join(with_day, runs_by_day, ["_day"], "left").select(
        *df.columns, effective_run.alias(run_column)
    )
