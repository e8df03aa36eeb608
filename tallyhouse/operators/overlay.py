"""Layered settings, where later entries override earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_overrides(
    entries: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return each key's last entry by `order_by`, with the number of entries it overrides as `overridden`.

    The last entry takes precedence even if its values are null. Entries with a null key are ignored.
    """
    value_columns = [name for name in entries.columns if name not in (*keys, order_by)]
    return (
        entries.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *[F.max_by(name, order_by).alias(name) for name in value_columns],
            (F.count("*") - 1).alias("overridden")
        )
    )
