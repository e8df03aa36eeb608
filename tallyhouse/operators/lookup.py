"""Partition pruning and key filtering for batch lookups against a large table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.collation import case_insensitive_columns
from tallyhouse.operators.skew import KeySet, is_broadcastable
from tallyhouse.sources.layout import collect_partition_names
from tallyhouse.sources.table import Table


def read_candidate_rows(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Return a superset of the table rows whose key appears in `batch`.

    Partitions are pruned if the keys determine the partition, or if the caller passes the `partitions` that contain
    the matching rows. The key filter is applied at scan time to avoid shuffling the whole table for a few keys.
    """
    can_prune = partitions is None and table.layout.follows(
        set(keys) - case_insensitive_columns(table.schema)
    )
    if can_prune and len(table.partitions()) > 1:
        partitions = batch.agg(
            collect_partition_names(table.layout.partition())
        ).first()[0]
    candidates_df = table.read(partitions)
    return (
        candidates_df
        if is_broadcastable(candidates_df)
        else KeySet.of(batch, keys).narrow(candidates_df)
    )
