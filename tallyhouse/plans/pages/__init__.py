"""Asset publishing for report pages: specs, facts, templates, palettes and output files."""

from tallyhouse.plans.pages.accessibility import asset_labels
from tallyhouse.plans.pages.copy_lines import spec_copy_lines
from tallyhouse.plans.pages.facts import overlay_facts, render_template
from tallyhouse.plans.pages.markup import escape_markup, wrap_and_rejoin, wrap_lines
from tallyhouse.plans.pages.publishing import (
    asset_publish,
    stale_output_removal,
    variant_fanout,
)
from tallyhouse.plans.pages.specs import normalise_cast_lines, spec_validate
from tallyhouse.plans.pages.theme import overlay_palette, replace_tokens

__all__ = [
    "asset_labels",
    "asset_publish",
    "escape_markup",
    "normalise_cast_lines",
    "overlay_facts",
    "overlay_palette",
    "render_template",
    "replace_tokens",
    "spec_copy_lines",
    "spec_validate",
    "stale_output_removal",
    "variant_fanout",
    "wrap_and_rejoin",
    "wrap_lines",
]
