"""Case-insensitive string comparison using collations instead of function calls.

Spark's `UNICODE_CI` is the case-insensitive Unicode root collation: É = é, but É ≠ e and ß ≠ ss, and
whitespace is significant. It applies to filters, joins, grouping and sorting, and leaves the values unchanged.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

CASE_INSENSITIVE = StringType("UNICODE_CI")


def collate_case_insensitive(text: Column) -> Column:
    """Cast a string column to the case-insensitive collation."""
    return text.cast(CASE_INSENSITIVE)


def collate_binary(text: Column) -> Column:
    """Cast a string column to the binary collation, which compares by code point."""
    return text.cast("string")


def collate_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Apply the case-insensitive collation to the given string columns, leaving the others unchanged."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    errors = [
        f"{name} is not text" if name in df.columns else f"{name} is unknown"
        for name in columns
        if name not in string_columns
    ]
    if errors:
        raise ValueError(f"cannot ignore case: {'; '.join(errors)}")
    return (
        df.withColumns(
            {name: collate_case_insensitive(F.col(name)) for name in columns}
        )
        if columns
        else df
    )


def case_insensitive_columns(schema: StructType) -> set[str]:
    """Return the names of columns that use the case-insensitive collation."""
    return {field.name for field in schema if field.dataType == CASE_INSENSITIVE}


def type_name_without_collation(data_type: DataType) -> str:
    """Return the type name with collations removed, including those of nested types."""
    return re.sub(r" collate \w+", "", data_type.simpleString())
