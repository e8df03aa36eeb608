"""Exact comparison of values of any type, used for row change detection.

Case, whitespace and array order are significant, even in case-insensitive columns. Null equals null, NaN
equals NaN and -0.0 equals 0.0. Key order in maps and JSON objects is ignored.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Normalize `value` so that `<=>` performs an exact comparison."""
    if _supports_exact_comparison(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = StructType(
            [
                StructField("key", data_type.keyType),
                StructField("value", data_type.valueType),
            ]
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, StructType):
        return to_comparable_struct(value, data_type.fields)
    return (
        F.to_json(value) if isinstance(data_type, VariantType) else value.cast("string")
    )


def to_comparable_struct(row: Column, fields: Iterable[StructField]) -> Column:
    """Return a struct of the given fields normalized for exact comparison, or null if `row` is null."""
    values = [
        to_comparable(row[field.name], field.dataType).alias(field.name)
        for field in fields
    ]
    return F.when(row.isNotNull(), F.struct(*values))


def differs(old: Column, new: Column, field: StructField) -> Column:
    """Return whether two structs differ in the given field."""
    return ~to_comparable(old[field.name], field.dataType).eqNullSafe(
        to_comparable(new[field.name], field.dataType)
    )


def differing_fields(old: Column, new: Column, fields: Iterable[StructField]) -> Column:
    """Return the names of the fields that differ between two structs, in the order given."""
    return F.array_compact(
        F.array(*[F.when(differs(old, new, field), field.name) for field in fields])
    )


def _supports_exact_comparison(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _supports_exact_comparison(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_supports_exact_comparison(field.dataType) for field in data_type)
    if isinstance(data_type, StringType):
        return data_type.isUTF8BinaryCollation()
    return not isinstance(data_type, (MapType, VariantType))
