"""Parse and validate the JSON `sections` of page specs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import (
    as_list,
    as_string,
    as_text,
    is_object,
    is_true,
    get_variant,
    with_json_object,
)
from tallyhouse.functions.lists import concat_lists
from tallyhouse.sources.inputs import read_input

# Allowed accent colours for items and allowed roles for cast lines.
ACCENTS = ("primary", "good", "warn", "bad", "violet", "cyan")
ROLES = ("text", "muted", "faint", *ACCENTS)
DEFAULT_ROLE = "muted"

# Spec sections, the required fields of their items, and the (min, max) number of cards per strip.
SINGLE_SECTIONS = ("hero", "cta")
LIST_SECTIONS = ("banners", "casts", "strips")
REQUIRED_FIELDS = {
    "hero": ("title",),
    "cta": ("label",),
    "banners": ("name", "eyebrow", "title"),
    "casts": ("name", "command"),
    "strips": ("name",),
}
CARDS_PER_STRIP = (2, 3)


def normalise_cast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise cast lines, given as JSON strings or objects, to a common schema of text, role and bold."""
    line = F.col("line")
    return (
        read_parsed_specs(spark, data_dir)
        .select(
            "spec_id",
            F.posexplode(as_list(F.col("spec"), "$.casts")).alias("cast_no", "cast"),
        )
        .select(
            "spec_id",
            "cast_no",
            F.posexplode(as_list(F.col("cast"), "$.lines")).alias("line_no", "line"),
        )
        .where(extract_line_text(line).isNotNull())
        .select(
            "spec_id",
            "cast_no",
            "line_no",
            extract_line_text(line).alias("text"),
            F.coalesce(as_string(line, "$.c"), F.lit(DEFAULT_ROLE)).alias("role"),
            is_true(line, "$.bold").alias("bold"),
        )
        .withColumn("role_known", F.col("role").isin(*ROLES))
    )


def spec_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors: unparseable or empty specs, missing fields, disallowed values and bad counts."""
    spec, item = F.col("spec"), F.col("item")
    errors = (
        F.when(spec.isNull(), F.lit(["unreadable"]))
        .when(item.isNull(), F.lit(["empty"]))
        .otherwise(_validate_item(F.col("section"), item))
    )
    return (
        read_parsed_specs(spark, data_dir)
        .select("spec_id", "spec", F.inline_outer(extract_spec_items(spec)))
        .select("spec_id", "section", "position", F.explode(errors).alias("fault"))
        .where(F.isnotnull("fault"))
        .fillna({"section": "spec", "position": 0})
    )


def read_parsed_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read page specs and parse `sections` into the VARIANT column `spec`, which is null unless it is a JSON object."""
    return with_json_object(
        read_input(spark, data_dir, "page_specs"), "sections", "spec"
    )


def extract_line_text(line: Column) -> Column:
    """Extract the text of a cast line given as a string or an object; return null for any other type."""
    return F.coalesce(
        as_string(line, "$.t"), as_string(line), F.when(is_object(line), "")
    )


def extract_spec_items(spec: Column) -> Column:
    """Flatten the JSON objects of all sections into an array of (`section`, `position`, `item`) structs."""

    def index_items(section: str, values: Column) -> Column:
        name = F.lit(section).alias("section")
        return F.transform(
            values,
            lambda value, index: F.struct(
                name, index.alias("position"), value.alias("item")
            ),
        )

    single_items = [
        index_items(section, F.array(get_variant(spec, f"$.{section}")))
        for section in SINGLE_SECTIONS
    ]
    list_items = [
        index_items(section, as_list(spec, f"$.{section}")) for section in LIST_SECTIONS
    ]
    return F.filter(
        concat_lists(*single_items, *list_items), lambda entry: is_object(entry["item"])
    )


def _validate_item(section: Column, item: Column) -> Column:
    """Return an array with one entry per rule: the error code, or null if the item passes."""
    is_strip = section == "strips"
    is_cast = section == "casts"
    cards = concat_lists(as_list(item, "$.cards"))
    lines = concat_lists(as_list(item, "$.lines"))
    has_invalid_colour = F.exists(
        cards, lambda card: _has_disallowed_value(card, "colour", ACCENTS)
    )
    missing_field_errors = [
        F.when(
            (section == name) & as_text(item, f"$.{field}").isNull(), f"missing_{field}"
        )
        for name, fields in REQUIRED_FIELDS.items()
        for field in fields
    ]
    return F.array(
        *missing_field_errors,
        F.when(
            F.when(is_strip, has_invalid_colour).otherwise(
                _has_disallowed_value(item, "accent", ACCENTS)
            ),
            "bad_accent",
        ),
        F.when(is_strip & ~F.size(cards).between(*CARDS_PER_STRIP), "card_count"),
        F.when(is_cast & (F.size(lines) == 0), "no_lines"),
        F.when(
            is_cast
            & F.exists(lines, lambda line: _has_disallowed_value(line, "c", ROLES)),
            "bad_role",
        ),
    )


def _has_disallowed_value(value: Column, field: str, allowed: Sequence[str]) -> Column:
    """Return true if the field is present and not one of the allowed strings, or null if it is absent."""
    return ~as_text(value, f"$.{field}").isin(*allowed)
