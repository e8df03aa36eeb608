"""End-to-end project builds that read the sources, build and test the tables, and log the run."""

from tallyhouse.plans.builds.daily import daily_warehouse_build
from tallyhouse.plans.builds.labelled import labelled_build_cost
from tallyhouse.plans.builds.seeded import seed_and_build, seed_billing_rows, seed_load

__all__ = [
    "daily_warehouse_build",
    "labelled_build_cost",
    "seed_and_build",
    "seed_billing_rows",
    "seed_load",
]
