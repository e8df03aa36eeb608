"""Helpers for processing all available streaming input and persisting state between micro-batches.

Late rows must never be dropped, so a watermark cannot be used to evict entries from Spark's state store. Jobs
keep their state in a narrow table instead, partitioned by date where the rows have one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.increments import append_missing
from tallyhouse.session import create_empty_df
from tallyhouse.sources import scratch
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.layout import collect_partition_names
from tallyhouse.sources.table import Table


def process_available_batches(
    dataset: Dataset,
    table_name: str,
    stream_df: DataFrame,
    update_fn: Callable[[Dataset, DataFrame], object],
) -> DataFrame:
    """Resume a stream from its checkpoint, call `update_fn` on each available micro-batch and return the table.

    A batch may be replayed after an interruption, so `update_fn` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch.temporary():
            update_fn(dataset, batch_df)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.start(
        checkpointLocation=f"{dataset.path}/_checkpoints/{table_name}"
    ).awaitTermination()
    if not dataset.table(table_name).exists:
        process_batch(create_empty_df(dataset.spark, stream_df.schema), 0)
    return dataset.read(table_name)


def insert_new_records(
    state_table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Insert rows missing from the state table. The batch must be unique by key.

    Return the checkpointed batch and the names of its partitions.
    """
    batch_df, metrics = scratch.checkpoint_with_metrics(
        batch_df, partitions=collect_partition_names(state_table.layout.partition())
    )
    append_missing(state_table, batch_df, [*keys, *state_table.layout.sources])
    return batch_df, metrics["partitions"]
