"""Cost attribution labels that link each Spark job to the table, test or hook that triggered it."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class JobLabels:
    """Attribution labels for a job. `resource_type` is model, test, snapshot, seed, post_hook or operation."""

    app: str
    project: str
    env: str
    resource_type: str
    model_name: str

    @classmethod
    def of_operation(cls, name: str) -> "JobLabels":
        """Create labels for an internal operation that is not tied to a project's table, test or hook."""
        return cls("tallyhouse", "tallyhouse", "shared", "operation", name)


@dataclass(frozen=True)
class Usage:
    """Spark job and task counts for one unit of work."""

    jobs: int
    tasks: int


LABELS = tuple(field.name for field in fields(JobLabels))
LABEL_PREFIX = "cost."
UNLABELLED = "(unlabelled)"

_TAG_PROPERTY = f"{LABEL_PREFIX}tag"
_STATUS_WAIT_SECONDS = 30


@contextmanager
def labelled(spark: SparkSession, labels: JobLabels) -> Iterator[str]:
    """Label the jobs this thread submits within the context, and yield a job tag for looking them up.

    The labels appear in the event log as the job properties `cost.app`, `cost.project` and so on. The previous
    labels are restored on exit, even on failure. A nested context overrides the outer labels while it is active,
    so no job is attributed twice.
    """
    sc = spark.sparkContext
    properties = {
        f"{LABEL_PREFIX}{name}": value for name, value in asdict(labels).items()
    }
    properties[_TAG_PROPERTY] = f"cost-{uuid4().hex}"
    previous_properties = {name: sc.getLocalProperty(name) for name in properties}
    _switch_job_labels(sc, previous_properties, properties)
    try:
        yield properties[_TAG_PROPERTY]
    finally:
        _switch_job_labels(sc, properties, previous_properties)


def run_marker_job(spark: SparkSession) -> str:
    """Run a trivial job to mark the current point in Spark's job history, and return its tag."""
    with labelled(spark, JobLabels.of_operation("usage_marker")) as tag:
        spark.range(1, numPartitions=1).collect()
    return tag


def usage_by_tag(
    spark: SparkSession, tags: Sequence[str], since: str
) -> dict[str, Usage]:
    """Count jobs and tasks per tag in the running application. `since` is the tag of an earlier `run_marker_job`.

    Spark evicts its oldest jobs and stages first. Raises `LookupError` if the marker has been evicted, since the
    counts could then be incomplete. The event log retains all jobs and their cost.
    """
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    _await_job_status(spark)
    usage = {}
    for tag in [*tags, since]:
        jobs = [
            job for job in map(tracker.getJobInfo, _get_job_ids_for_tag(sc, tag)) if job
        ]
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        usage[tag] = Usage(
            len(jobs), sum(s.numCompletedTasks + s.numFailedTasks for s in stages if s)
        )
    if not usage.pop(since).tasks:
        raise LookupError(
            "Spark has forgotten jobs of this work; raise spark.ui.retainedJobs and retainedStages"
        )
    return usage


def _switch_job_labels(
    sc: SparkContext, old: dict[str, str | None], new: dict[str, str | None]
) -> None:
    for name, value in new.items():
        sc.setLocalProperty(name, value)
    if old[_TAG_PROPERTY]:
        sc.removeJobTag(old[_TAG_PROPERTY])
    if new[_TAG_PROPERTY]:
        sc.addJobTag(new[_TAG_PROPERTY])


def _get_job_ids_for_tag(sc: SparkContext, tag: str) -> list[int]:
    return list(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


def _await_job_status(spark: SparkSession) -> None:
    """Wait for the status tracker to report a new marker job. Updates are ordered, so earlier jobs appear first."""
    tag = run_marker_job(spark)
    deadline = time.monotonic() + _STATUS_WAIT_SECONDS
    while not _get_job_ids_for_tag(spark.sparkContext, tag):
        if time.monotonic() > deadline:
            raise TimeoutError("Spark's job status did not catch up")
        time.sleep(0.01)
