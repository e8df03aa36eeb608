"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet, so they survive executor loss, downstream steps benefit from column
pruning, and Spark has accurate size statistics when it chooses a join strategy.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.files import locate, parquet_writer

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory under the checkpoint directory.

    It is deleted when the enclosing `temporary()` block exits, or at application exit if there is no such block.
    """
    path = f"{get_checkpoint_dir(spark)}/tallyhouse-{purpose}-{uuid4().hex}"
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)
    cleanup = _cleanup_stack.get()
    if cleanup is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup.callback(fs.delete, hadoop_path, True)
    return path


def checkpoint_to_disk(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a new scratch directory and read them back to truncate their lineage."""
    path = create_scratch_dir(rows.sparkSession, "checkpoint")
    parquet_writer(rows).save(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `checkpoint_to_disk` and compute aggregate `metrics` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return checkpoint_to_disk(observed_df), observation.get


@contextmanager
def temporary() -> Iterator[None]:
    """Delete checkpoints created inside the block on exit, so that they don't accumulate in long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield
