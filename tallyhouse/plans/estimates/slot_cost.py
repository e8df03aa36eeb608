"""Predict a job's slot time from its bytes processed and statement type."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk, checkpoint_with_metrics
from tallyhouse.staging.jobs import deduplicate_jobs, job_date

log = logging.getLogger(__name__)

# Log bytes are binned at this width and range from 0 to the log of the largest bigint.
SIZE_BIN_WIDTH = 0.05
MAX_LOG_VALUE = 43.7
# Knots of the piecewise linear curve, in log bytes: from about 20 kB to about 200 GB.
KNOTS = (10, 13, 15, 17, 19, 22, 26)
RIDGE_PENALTY = 0.1
FIT_ITERATIONS = 2


@dataclass(frozen=True)
class SlotCostModel:
    """Regression of ln(1 + slot_ms) on ln(1 + bytes_processed): a global curve plus per-statement-type adjustments.

    The curve is piecewise linear, with `weights` as the coefficients of `_curve_features`. `lines` holds the
    intercept (`level`) and `slope` for any number of statement types (`kind`). Unseen types use only the curve.
    """

    weights: Sequence[float]
    lines: DataFrame

    @classmethod
    def fit(cls, jobs: DataFrame) -> "SlotCostModel":
        """Aggregate jobs by feature values, then alternately fit the curve and adjustments to each other's residuals.

        Sums use decimal arithmetic, so the model does not depend on task completion order.
        """
        log_slot_sum = _exact_sum(F.log1p("slot_ms")).alias("logs")
        bins = checkpoint_to_disk(
            jobs.groupBy(*_input_features()).agg(
                F.count("*").alias("jobs"), log_slot_sum
            )
        )
        bins_with_adjustments = bins.withColumns(
            {"level": F.lit(0.0), "slope": F.lit(0.0)}
        )
        for _ in range(FIT_ITERATIONS):
            weights = _fit_global_curve(
                bins_with_adjustments,
                F.col("logs") - F.col("jobs") * _predict_group_adjustment(),
            )
            adjustments = checkpoint_to_disk(
                _fit_group_adjustments(
                    bins, F.col("logs") - F.col("jobs") * _predict_global_curve(weights)
                )
            )
            bins_with_adjustments = skew_join(bins, adjustments, ["kind"], "left")
        return cls(weights, adjustments)

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add a finite, non-negative `predicted_slot_ms` column."""
        log_prediction = F.least(
            F.greatest(
                _predict_global_curve(self.weights) + _predict_group_adjustment(),
                F.lit(0.0),
            ),
            F.lit(MAX_LOG_VALUE),
        )
        jobs_with_adjustments = skew_join(
            jobs.select("*", *_input_features()), self.lines, ["kind"], "left"
        )
        return jobs_with_adjustments.select(
            *jobs.columns, F.expm1(log_prediction).alias("predicted_slot_ms")
        )


def learn_slot_cost(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    train_before: date = date(2025, 3, 24),
) -> DataFrame:
    """Train on jobs before `train_before` and predict slot time for jobs on or after that date.

    The mean absolute error in ln(1 + slot_ms) is saved to `slot_cost_errors`, along with a mean-prediction baseline.
    """
    valid_jobs = read_input(spark, data_dir, "job_log").where(
        (F.col("slot_ms") >= 0) & (F.col("bytes_processed") >= 0)
    )
    is_training = (job_date() < train_before).alias("trains")
    jobs, metrics = checkpoint_with_metrics(
        deduplicate_jobs(
            valid_jobs,
            is_training,
            "statement_type",
            "cache_hit",
            "bytes_processed",
            "slot_ms",
        ),
        mean=F.avg(F.when(F.col("trains"), F.log1p("slot_ms"))),
    )
    model = SlotCostModel.fit(jobs.where("trains"))
    predictions = model.predict(jobs.where(~F.col("trains"))).select(
        "job_id", "slot_ms", "predicted_slot_ms"
    )
    errors = predictions.agg(
        F.count("*").alias("jobs"),
        F.avg(F.abs(F.log1p("slot_ms") - F.log1p("predicted_slot_ms"))).alias("error"),
        F.avg(F.abs(F.log1p("slot_ms") - metrics["mean"])).alias("baseline_error"),
    )
    log.info(
        "slot time of later jobs: %s",
        Dataset(spark, warehouse).save("slot_cost_errors", errors).first(),
    )
    return predictions


def _input_features() -> list[Column]:
    """Return the model's input feature columns."""
    return [
        F.col("statement_type").alias("kind"),
        F.col("cache_hit").eqNullSafe(True).alias("cached"),
        (F.rint(F.log1p("bytes_processed") / SIZE_BIN_WIDTH) * SIZE_BIN_WIDTH).alias(
            "size"
        ),
    ]


def _curve_features() -> list[Column]:
    """Return the global curve's basis terms, including a separate intercept and slope for cache hits."""
    size = F.col("size")
    cached = F.col("cached").cast("double")
    return [
        F.lit(1.0),
        size,
        cached,
        cached * size,
        *[F.greatest(size - knot, F.lit(0.0)) for knot in KNOTS],
    ]


def _predict_global_curve(weights: Sequence[float]) -> Column:
    return sum(
        (weight * feature for weight, feature in zip(weights, _curve_features())),
        F.lit(0.0),
    )


def _predict_group_adjustment() -> Column:
    return F.coalesce(F.col("level") + F.col("slope") * F.col("size"), F.lit(0.0))


def _fit_global_curve(bins: DataFrame, residual: Column) -> list[float]:
    """Fit a ridge regression on the driver, using sums per size bin and cache status (fewer than 2,000 rows)."""
    sums = bins.groupBy("cached", "size").agg(
        F.sum("jobs").alias("jobs"), _exact_sum(residual).alias("residual")
    )
    rows = sorted(
        sums.select(F.array(*_curve_features()), "jobs", "residual").collect()
    )
    if not rows:
        return []
    features, counts, residuals = map(np.array, zip(*rows))
    gram = (features.T * counts) @ features + RIDGE_PENALTY * np.eye(features.shape[1])
    return np.linalg.solve(gram, features.T @ residuals).tolist()


def _fit_group_adjustments(bins: DataFrame, residual: Column) -> DataFrame:
    """Fit a ridge regression per statement type, solved in closed form from five sums."""
    job_count, size = F.col("jobs"), F.col("size")
    n = _exact_sum(job_count) + RIDGE_PENALTY
    x = _exact_sum(job_count * size)
    xx = _exact_sum(job_count * size * size) + RIDGE_PENALTY
    y = _exact_sum(residual)
    xy = _exact_sum(residual * size)
    intercept = (xx * y - x * xy) / (n * xx - x * x)
    slope = (n * xy - x * y) / (n * xx - x * x)
    return bins.groupBy("kind").agg(intercept.alias("level"), slope.alias("slope"))


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(28, 6)")).cast("double")
