"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.collation import case_insensitive_columns

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampNTZType, TimestampType)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Tied rows must be exact duplicates.

    Uses an aggregate instead of a window, so partial aggregation reduces hot keys before the shuffle.
    Case-insensitive keys keep the casing of the selected row.
    """
    case_insensitive = case_insensitive_columns(df.schema)
    grouped = df.groupBy(
        *[
            F.col(key).alias(f"_{key}") if key in case_insensitive else key
            for key in keys
        ]
    )
    value_columns = [
        name for name in df.columns if name not in keys or name in case_insensitive
    ]
    if len(order_by) == 1 and all(
        isinstance(df.schema[name].dataType, _FIXED_WIDTH) for name in value_columns
    ):
        # Fixed-width types use hash aggregation. Other types force sort aggregation, where a single struct is faster.
        return grouped.agg(
            *[F.max_by(name, order_by[0]).alias(name) for name in value_columns]
        ).select(*df.columns)
    latest_df = grouped.agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_winner")
    )
    return latest_df.select(
        *[
            F.col("_winner")[name].alias(name) if name in value_columns else name
            for name in df.columns
        ]
    )
