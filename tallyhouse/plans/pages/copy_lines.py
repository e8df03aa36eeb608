"""Render page specs into the lines of text displayed by their assets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import as_list, as_string
from tallyhouse.functions.lists import concat_lists
from tallyhouse.functions.templates import fill_template
from tallyhouse.functions.text import escape_text, wrap_text
from tallyhouse.plans.pages.facts import extract_facts
from tallyhouse.plans.pages.markup import CAPTION_WIDTH, CARD_WIDTH, SUBTITLE_WIDTH
from tallyhouse.plans.pages.specs import (
    extract_line_text,
    read_parsed_specs,
    extract_spec_items,
)

# Display fields per section and their wrap widths (None disables wrapping). Strip fields are read from each card.
DISPLAY_FIELD_WIDTHS = {
    "hero": {"eyebrow": None, "subtitle": SUBTITLE_WIDTH, "note": None},
    "cta": {"label": None, "sublabel": None},
    "banners": {"body": CAPTION_WIDTH},
    "casts": {"command": None, "caption": None},
    "strips": {"icon": None, "title": None, "body": CARD_WIDTH, "stat": None},
}
UPPER_CASE_FIELD = "eyebrow"
UNFILLED_FIELD = "icon"
CAST_FIELD = "lines"


def spec_copy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each spec's display fields with the page's facts, returning one row per wrapped, escaped line.

    `card` is the card index within a strip and 0 elsewhere. A cast's `lines` keep their positions, even when empty.
    Card icons skip template rendering. A template that fails to render yields one row with a `fault` and a null line.
    """
    item, field, template, text = map(
        F.col, ("item", "field", "template", "filled.text")
    )
    text_override = F.when(field == UNFILLED_FIELD, template).when(
        field == UPPER_CASE_FIELD, F.upper(text)
    )
    elements = F.when(F.col("section") == "strips", as_list(item, "$.cards")).otherwise(
        F.array(item)
    )
    key_columns = ["spec_id", "section", "position", "card", "field"]
    return (
        read_parsed_specs(spark, data_dir)
        .select(
            "spec_id",
            extract_facts().alias("facts"),
            F.inline(extract_spec_items(F.col("spec"))),
        )
        .select("*", F.posexplode(elements).alias("card", "holder"))
        .select(
            "*", F.inline(_extract_display_texts(F.col("section"), F.col("holder")))
        )
        .where(template.isNotNull() & ((template != "") | (field == CAST_FIELD)))
        .withColumn(
            "filled",
            fill_template(F.when(field != UNFILLED_FIELD, template), F.col("facts")),
        )
        .withColumn("text", text_override.otherwise(text))
        .select(
            "*",
            F.posexplode(_wrap_to_width(F.col("text"), F.col("width"))).alias(
                "line_no", "line"
            ),
        )
        .withColumns(
            {
                "line_no": F.col("first_line") + F.col("line_no"),
                "line": escape_text(F.col("line")),
            }
        )
        .select(*key_columns, "line_no", "line", "filled.fault")
    )


def _extract_display_texts(section: Column, element: Column) -> Column:
    """Return an array of (`field`, `template`, `width`, `first_line`) structs for an item or card."""

    def build_entry(
        field: str, template: Column, width: int | None, first_line: Column
    ) -> Column:
        columns = dict(
            field=F.lit(field),
            template=template,
            width=F.lit(width).cast("int"),
            first_line=first_line,
        )
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    entries_by_section = {
        name: [
            build_entry(field, as_string(element, f"$.{field}"), width, F.lit(0))
            for field, width in field_widths.items()
        ]
        for name, field_widths in DISPLAY_FIELD_WIDTHS.items()
    }
    field_entries = F.coalesce(
        *[
            F.when(section == name, F.array(*entries))
            for name, entries in entries_by_section.items()
        ]
    )
    cast_lines = F.when(section == "casts", as_list(element, f"$.{CAST_FIELD}"))
    return concat_lists(
        field_entries,
        F.transform(
            cast_lines,
            lambda line, index: build_entry(
                CAST_FIELD, extract_line_text(line), None, index
            ),
        ),
    )


def _wrap_to_width(text: Column, width_col: Column) -> Column:
    widths = sorted(
        {
            width
            for field_widths in DISPLAY_FIELD_WIDTHS.values()
            for width in field_widths.values()
            if width
        }
    )
    wrap_exprs = [
        F.when(text.isNotNull() & (width_col == width), wrap_text(text, width))
        for width in widths
    ]
    return F.coalesce(*wrap_exprs, F.array(text))
