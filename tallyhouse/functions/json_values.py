"""Strict JSON parsing into variants, and accessors for values whose JSON type is not known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import switched_on


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into the variant column `output_col`, which is null unless the input is exactly one JSON object.

    For duplicate keys, the last value is kept. Spark supports this only through a session
    setting, which is enabled while the expression is resolved and then restored.
    """
    # The parser stops after the first value. Wrapping the input in an array turns trailing content into
    # a parse error or an extra element, both of which are rejected.
    wrapped = F.when(
        F.col(input_col).rlike(r"\A[ \t\r\n]*+\{"),
        F.concat(F.lit("["), input_col, F.lit(",[]]")),
    )
    parsed = F.col(output_col)
    is_single_object = (
        as_list(parsed, "$[1]").isNotNull() & get_variant(parsed, "$[2]").isNull()
    )
    with switched_on(df.sparkSession, "spark.sql.variant.allowDuplicateKeys"):
        df = df.withColumn(output_col, F.try_parse_json(wrapped))
    return df.withColumn(
        output_col, F.when(is_single_object, get_variant(parsed, "$[0]"))
    )


def get_variant(value: Column, path: str) -> Column:
    """Return the variant at `path`, or null if it is missing."""
    return F.try_variant_get(value, path, "variant")


def as_list(value: Column, path: str) -> Column:
    """Return the array at `path`, or null if the value is missing or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def as_text(value: Column, path: str) -> Column:
    """Return the value at `path` cast to a string, or null if it is missing or JSON null."""
    return F.try_variant_get(value, path, "string")


def as_string(value: Column, path: str = "$") -> Column:
    """Return the value at `path` if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(get_variant(value, path)) == "STRING", as_text(value, path)
    )


def is_true(value: Column, path: str) -> Column:
    """Return whether the value at `path` is JSON `true`; 1 and "true" do not match."""
    return F.to_json(get_variant(value, path)).eqNullSafe("true")


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return F.try_variant_get(value, "$", "struct<any_key: variant>").isNotNull()
