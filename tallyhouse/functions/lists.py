"""Lookups in arrays of structs, such as job labels, facts and column definitions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]


def find_first_entry(entries: Column, field: str, value: Column | str) -> Column:
    """Return the first struct in the array whose `field` equals `value`, or null if none matches."""
    return F.get(entries, F.array_position(entries[field], value).cast("int") - 1)


def concat_lists(*arrays: Column) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return F.concat(*[F.coalesce(entries, F.array()) for entries in arrays])


def overlay_pairs(*layers: Column) -> Column:
    """Merge arrays of (key, value) structs. A duplicate key keeps its first position and takes its last value."""

    def deduplicate_keys(reversed_entries: Column) -> Column:
        keys = F.array_distinct(F.array_compact(F.reverse(reversed_entries["key"])))
        return F.transform(
            keys, lambda key: find_first_entry(reversed_entries, "key", key)
        )

    return let(F.reverse(concat_lists(*layers)), deduplicate_keys)
