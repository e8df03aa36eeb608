"""A single project run, which labels each step's Spark jobs and logs the results on exit."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyhouse.build.model import Model, materialize
from tallyhouse.build.run_log import capture_runs, create_log_tables, get_run_start_time
from tallyhouse.labels import JobLabels, labelled
from tallyhouse.operators.changes import WriteReport
from tallyhouse.operators.checks import Check, TableReader, count_failures
from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.table import TableMarkers, Table

log = logging.getLogger(__name__)


@dataclass
class NodeResult:
    """The execution result of one seed, model, snapshot or test."""

    run_id: str
    node_id: str
    resource_type: str
    model_name: str
    strategy: str
    started_at: datetime
    ended_at: datetime | None = None
    status: str = "error"
    rows_inserted: int | None = None
    rows_updated: int | None = None
    failures: int | None = None
    message: str | None = None


class BuildRun:
    """Context manager for building and testing models.

    On exit, even after a failure, results are written to the dataset's log tables unless `capture`
    is False. Post-hooks are not nodes: they produce no result and appear only in the job labels.

    Reusing a logged `run_id` makes the run a retry. It keeps the original start time, and the log shows
    the result of each node's latest attempt.
    """

    def __init__(
        self,
        dataset: Dataset,
        project: str,
        *,
        app: str = "builder",
        env: str = "prod",
        command: str = "build",
        run_id: str | None = None,
        full_refresh: bool = False,
        capture: bool = True,
    ):
        self.dataset = dataset
        self.spark = dataset.spark
        self.app = app
        self.project = project
        self.env = env
        self.command = command
        self.run_id = run_id or str(uuid4())
        self.full_refresh = full_refresh
        self.capture = capture
        self.started_at = _utc_now()
        self.results: list[NodeResult] = []
        self.labels_by_tag: dict[str, JobLabels] = {}
        self._own_labels = ExitStack()
        self._may_be_retry = run_id is not None

    def __enter__(self) -> "BuildRun":
        create_log_tables(self.dataset)
        # Spark jobs outside any node, such as listing a large table's files, get run-level labels.
        self._own_labels.enter_context(self.working_on("operation", self.command))
        return self

    def __exit__(self, *exc_info) -> None:
        self._own_labels.close()
        if not self.capture:
            return
        attr_names = ("run_id", "project", "env", "command", "full_refresh", "capture")
        with self.working_on("operation", "capture_run"):
            original_start = (
                get_run_start_time(self.dataset, self.run_id)
                if self._may_be_retry
                else None
            )
            timestamps = {
                "started_at": original_start or self.started_at,
                "ended_at": _utc_now(),
            }
            run_record = {name: getattr(self, name) for name in attr_names} | timestamps
            capture_runs(
                self.dataset,
                create_small_df(self.spark, [run_record], SCHEMAS["build_runs"]),
                create_small_df(
                    self.spark,
                    [asdict(result) for result in self.results],
                    SCHEMAS["run_results"],
                ),
                retried=original_start is not None,
            )

    @contextmanager
    def working_on(self, resource_type: str, name: str) -> Iterator[None]:
        """Label the Spark jobs started within this context."""
        labels = JobLabels(self.app, self.project, self.env, resource_type, name)
        with labelled(self.spark, labels) as tag:
            self.labels_by_tag[tag] = labels
            yield

    def table(self, model: Model) -> Table:
        """Return the model's table, which is treated as nonexistent during a full refresh."""
        return self.dataset.table(model.name, model.layout, self.full_refresh)

    def build(
        self, model: Model, query: DataFrame | str, markers: TableMarkers | None = None
    ) -> WriteReport:
        """Materialize a model, then run its post-hooks."""
        with self._node(model.resource_type, model.name, model.strategy.name) as result:
            report = materialize(self.dataset, model, query, self.full_refresh, markers)
            result.status, result.rows_inserted, result.rows_updated = (
                "success",
                report.inserted,
                report.updated,
            )
            if report.awaiting_full_refresh:
                result.message = f"awaiting a full refresh: {', '.join(report.awaiting_full_refresh)}"
        for hook in model.post_hooks:
            with self.working_on("post_hook", model.name):
                hook(self, model)
        return report

    def test_models(self, *models: Model) -> list[NodeResult]:
        """Run the tests declared on the given models. All tables they need must already be built."""
        suites = [
            partial(self.test, self.dataset.read(model.name), model.checks)
            for model in models
        ]
        return [
            result
            for results in run_concurrently(self.spark, *suites)
            for result in results
        ]

    def test(
        self,
        df: DataFrame,
        checks: Sequence[Check],
        table_reader: TableReader | None = None,
    ) -> list[NodeResult]:
        """Run tests concurrently, each with its own job labels. A failure or error in one does not stop the others."""
        tasks = [
            partial(self._test, df, check, table_reader or self.dataset.read)
            for check in checks
        ]
        return run_concurrently(self.spark, *tasks)

    def _test(
        self, df: DataFrame, check: Check, table_reader: TableReader
    ) -> NodeResult:
        try:
            with self._node("test", check.name, check.kind) as result:
                [(_, result.failures)] = count_failures(
                    df, [check], table_reader
                ).collect()
                result.status = "fail" if result.failures else "pass"
        except (PySparkException, Py4JJavaError, FileNotFoundError):
            log.error("test %s could not run: %s", check.name, result.message)
        if result.failures:
            log.warning("test %s found %d failures", check.name, result.failures)
        return result

    @contextmanager
    def _node(
        self, resource_type: str, name: str, strategy: str
    ) -> Iterator[NodeResult]:
        node_id = f"{resource_type}.{self.project}.{name}"
        result = NodeResult(
            self.run_id, node_id, resource_type, name, strategy, _utc_now()
        )
        try:
            with self.working_on(resource_type, name):
                yield result
        except Exception as error:
            result.message = str(error)
            raise
        finally:
            result.ended_at = _utc_now()
            self.results.append(result)
            log.info("%s: %s", node_id, result.status)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
