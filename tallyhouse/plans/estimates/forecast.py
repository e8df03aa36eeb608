"""Forecast each project's cost by extrapolating its linear trend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.sources.inputs import read_input
from tallyhouse.staging.jobs import deduplicate_jobs, job_date, get_label


def learn_cost_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = 7
) -> DataFrame:
    """Fit a least squares line to each project's daily bytes billed and forecast the next `horizon_days` days.

    Days without jobs count as 0. They contribute nothing to the two regression sums, so no rows are generated
    for them. Negative forecasts are clipped to 0.
    """
    job_log = read_input(spark, data_dir, "job_log")
    first_day, last_day = job_log.agg(F.min(job_date()), F.max(job_date())).first()
    num_days = (last_day - first_day).days + 1 if first_day else 1
    end_date = F.lit(last_day).cast("date")

    def get_doubled_offset(date_col: str) -> Column:
        """Return twice a date's offset from the midpoint of the history.

        Doubling makes the offset an integer, so the arithmetic stays exact until the final division.
        """
        return 2 * F.datediff(date_col, end_date) + (num_days - 1)

    cost = F.col("bytes_billed").cast("decimal(19, 0)")
    regression_sums = (
        deduplicate_jobs(job_log, get_label("project"), job_date(), "bytes_billed")
        .where(F.isnotnull("project"))
        .groupBy("project")
        .agg(
            total(cost).alias("level"),
            total(cost * get_doubled_offset("job_date")).alias("tilt"),
        )
    )
    scaled_variance = max(num_days**2 - 1, 1)
    numerator = (
        F.col("level") * scaled_variance
        + F.col("tilt") * 3 * get_doubled_offset("forecast_date")
    ).cast("double")
    forecast_dates = F.sequence(
        F.date_add(end_date, 1), F.date_add(end_date, horizon_days)
    )
    return regression_sums.withColumn(
        "forecast_date", F.explode(forecast_dates)
    ).select(
        "project",
        "forecast_date",
        F.greatest(numerator / (num_days * scaled_variance), F.lit(0.0)).alias(
            "forecast_bytes"
        ),
    )
