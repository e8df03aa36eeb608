"""Sum and ratio helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value`, optionally only over rows matching `condition`. Nulls are ignored and an empty sum is 0."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def totals(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to the column's name."""
    return [total(column).alias(column) for column in columns]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return F.try_divide(numerator, denominator)
