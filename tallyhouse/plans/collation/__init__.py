"""Case-insensitive column collations as an alternative to calling UPPER() on every row."""

from tallyhouse.plans.collation.lookups import (
    ci_filter,
    ci_join,
    ci_key_collisions,
    ci_sort,
    upper_filter,
)
from tallyhouse.plans.collation.tables import (
    collated_table_build,
    collation_candidates,
    collation_full_refresh,
)

__all__ = [
    "ci_filter",
    "ci_join",
    "ci_key_collisions",
    "ci_sort",
    "collated_table_build",
    "collation_candidates",
    "collation_full_refresh",
    "upper_filter",
]
