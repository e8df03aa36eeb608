"""Screen reader labels and accent colours for page assets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import as_list, as_string
from tallyhouse.functions.lists import concat_lists
from tallyhouse.functions.templates import fill_template
from tallyhouse.functions.text import escape_attribute
from tallyhouse.plans.pages.facts import extract_facts
from tallyhouse.plans.pages.specs import ACCENTS, read_parsed_specs, extract_spec_items

DEFAULT_ACCENT = "primary"
# Static label text, and the fields used to build each section's label.
STRIP_LABEL = "Feature strip"
CAST_PREFIX = "Captured terminal output of: "
FIELD_SEPARATOR = " - "
LABEL_FIELDS = {
    "hero": ["title"],
    "cta": ["label"],
    "banners": ["eyebrow", "title"],
    "casts": ["command"],
}


def asset_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's accents and its label, rendered with the page's facts and escaped as an attribute value.

    The label is null if any of its fields is missing or fails to render. Strips use their label without template
    rendering and have one accent per card. Missing accents use the default, and unknown accents are null.
    """
    section, item = F.col("section"), F.col("item")

    def resolve_accent(element: Column, field: str) -> Column:
        accent_name = F.coalesce(
            as_string(element, f"$.{field}"), F.lit(DEFAULT_ACCENT)
        )
        return F.when(accent_name.isin(*ACCENTS), accent_name)

    templates_by_section = {
        name: F.array(*[as_string(item, f"$.{field}") for field in fields])
        for name, fields in LABEL_FIELDS.items()
    }
    templates = F.coalesce(
        *[
            F.when(section == name, texts)
            for name, texts in templates_by_section.items()
        ]
    )
    joined_parts = F.when(
        ~F.exists("parts", F.isnull), F.array_join("parts", FIELD_SEPARATOR)
    )
    label = (
        F.when(
            section == "strips",
            F.coalesce(as_string(item, "$.label"), F.lit(STRIP_LABEL)),
        )
        .when(section == "casts", F.concat(F.lit(CAST_PREFIX), joined_parts))
        .otherwise(joined_parts)
    )
    card_accents = F.transform(
        concat_lists(as_list(item, "$.cards")),
        lambda card: resolve_accent(card, "colour"),
    )
    accents = F.when(section == "strips", card_accents).otherwise(
        F.array(resolve_accent(item, "accent"))
    )
    return (
        read_parsed_specs(spark, data_dir)
        .select(
            "spec_id",
            extract_facts().alias("facts"),
            F.inline(extract_spec_items(F.col("spec"))),
        )
        .withColumn(
            "parts",
            F.transform(
                templates, lambda text: fill_template(text, F.col("facts"))["text"]
            ),
        )
        .select(
            "spec_id",
            "section",
            "position",
            escape_attribute(label).alias("label"),
            accents.alias("accents"),
        )
    )
