"""Pattern matching on logged query text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_lower

_CASE_FUNCTION_PATTERN = (
    r"(?i)(?:upper|lower)(?<!\w.....)\s*+\(\s*+(?:\w++\.)*+(\w++)\s*+\)"
)


def case_wrapped_columns(query: Column) -> Column:
    """Return the distinct column names that a query wraps in UPPER or LOWER, unqualified and lowercased."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(query, F.lit(_CASE_FUNCTION_PATTERN), 1), ascii_lower
        )
    )


def query_shape(query: Column) -> Column:
    """Normalize a query by replacing each quoted literal and digit sequence with `?`."""
    return F.regexp_replace(query, "'[^']*+'|[0-9]++", "?")
