"""Staging transformations for warehouse jobs and their labels from the job export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import find_first_entry
from tallyhouse.labels import UNLABELLED


def get_label(key: str) -> Column:
    """Return the value of the first job label that matches `key` exactly, or null if there is none."""
    return find_first_entry(F.col("labels"), "key", key)["value"].alias(key)


def labels(*keys: str) -> list[Column]:
    """Return one label column per key, aliased to that key."""
    return [get_label(key) for key in keys]


def get_display_labels(*keys: str) -> list[Column]:
    """Return label columns with nulls replaced by `UNLABELLED`, so reports show the cost of unlabelled jobs."""
    return [F.coalesce(get_label(key), F.lit(UNLABELLED)).alias(key) for key in keys]


def job_date() -> Column:
    """Return the job's creation date, regardless of when it was exported."""
    return F.to_date("created_at").alias("job_date")


def is_failed_job() -> Column:
    """Return whether a job ended in an error. Failed jobs are still billed."""
    return F.isnotnull("error_reason").alias("failed")


def deduplicate_jobs(job_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per job with `job_id` and the given columns.

    Re-exported rows are exact duplicates, so deduplication can run after the projection. This keeps query text
    and label arrays out of the shuffle.
    """
    return job_log.select("job_id", *columns).distinct()
