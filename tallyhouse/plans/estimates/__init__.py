"""Cost and change estimates based on sketches, sampling and machine learning."""

from tallyhouse.plans.estimates.change_rate import approx_change_rate
from tallyhouse.plans.estimates.forecast import learn_cost_forecast
from tallyhouse.plans.estimates.missing_labels import learn_missing_labels
from tallyhouse.plans.estimates.sketches import (
    approx_cost_percentiles,
    approx_frequent_queries,
    approx_table_readers,
)
from tallyhouse.plans.estimates.slot_cost import learn_slot_cost

__all__ = [
    "approx_change_rate",
    "approx_cost_percentiles",
    "approx_frequent_queries",
    "approx_table_readers",
    "learn_cost_forecast",
    "learn_missing_labels",
    "learn_slot_cost",
]
