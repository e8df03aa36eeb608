"""Data tests and contracts."""

from tallyhouse.plans.quality.contract_checks import contract_audit
from tallyhouse.plans.quality.coverage import source_freshness, untested_models
from tallyhouse.plans.quality.source_checks import (
    check_accepted_values,
    check_group_size,
    check_relationships,
    check_required_fields,
    check_unique,
    data_test_suite,
)

__all__ = [
    "check_accepted_values",
    "check_group_size",
    "check_relationships",
    "check_required_fields",
    "check_unique",
    "contract_audit",
    "data_test_suite",
    "source_freshness",
    "untested_models",
]
