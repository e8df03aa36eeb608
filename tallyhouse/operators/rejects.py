"""Identify source rows that a merge would reject."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.compare import to_comparable_struct
from tallyhouse.operators.skew import skew_join


def find_rejected_rows(
    source: DataFrame, keys: Sequence[str], row_id: str, compare: Sequence[str]
) -> DataFrame:
    """Return rows with null or duplicate keys. The row with the highest `row_id` is treated as the latest for its key.

    `reason` is `null_key` for a null key; `conflict` or `repeat` for a superseded row that differs from or matches the
    latest row in the `compare` columns; or `redelivered` if the latest row was delivered more than once. `copies`
    counts the rows with that ID, and `winner_row_id` identifies the latest row.
    """
    compared_values = to_comparable_struct(
        F.struct(*compare), [source.schema[name] for name in compare]
    )
    has_null_key = F.greatest(F.lit(False), *[F.isnull(key) for key in keys])
    row_counts_df = source.groupBy(row_id, *keys, compared_values.alias("_state")).agg(
        F.count("*").alias("copies")
    )
    duplicate_keys_df = (
        source.where(~has_null_key)
        .groupBy(*keys)
        .agg(
            F.max(row_id).alias("winner_row_id"),
            F.max_by(compared_values, row_id).alias("_winning_state"),
            F.count("*").alias("_rows"),
        )
        .where(F.col("_rows") > 1)
    )
    is_superseded = F.col(row_id) != F.col("winner_row_id")
    reason = (
        F.when(has_null_key, "null_key")
        .when(
            is_superseded & ~F.col("_state").eqNullSafe(F.col("_winning_state")),
            "conflict",
        )
        .when(is_superseded, "repeat")
        .when(F.col("copies") > 1, "redelivered")
    )
    return (
        skew_join(row_counts_df, duplicate_keys_df, keys, "left", like=source)
        .select(row_id, *keys, reason.alias("reason"), "copies", "winner_row_id")
        .where(F.isnotnull("reason"))
    )
