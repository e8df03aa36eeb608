"""Registry of all jobs and reports, keyed by name."""

from tallyhouse import streaming
from tallyhouse.plans import (
    accounts,
    billing,
    builds,
    collation,
    cost,
    estimates,
    lineage,
    pages,
    quality,
    runs,
)

JOB_MODULES = (
    builds,
    accounts,
    billing,
    collation,
    quality,
    cost,
    runs,
    lineage,
    estimates,
    streaming,
    pages,
)

JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
