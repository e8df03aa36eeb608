"""Strict parsing of single-line RFC 4180 records.

Spark's CSV reader repairs stray quotes and accepts `+5` or `2025-3-1`. Seeds containing these must be
rejected, so records are validated against the grammar and fields against the pattern for their type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'

_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "integer": _INTEGER,
    "long": _INTEGER,
    "double": _DECIMAL,
    "decimal": _DECIMAL,
    "boolean": "true|false",
    "date": _DATE,
}


def split_record(line: Column, num_fields: int) -> Column:
    """Split a record into unquoted fields, with empty ones as null. Return null unless it has `num_fields` valid fields."""
    is_valid = line.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD})){{{num_fields - 1}}}\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(is_valid, F.transform(fields, _unquote))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as its declared type, returning null if it is empty or invalid."""
    if isinstance(data_type, StringType):
        return field.cast(data_type)
    if data_type.typeName() not in _TYPE_PATTERNS:
        raise ValueError(
            f"a CSV field cannot be declared as {data_type.simpleString()}"
        )
    return F.when(
        field.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type.typeName()]})\z"),
        field.try_cast(data_type),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
