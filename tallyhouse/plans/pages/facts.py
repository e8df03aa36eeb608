"""Resolve each page's facts (template variables) and render templates with them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import concat_lists
from tallyhouse.functions.templates import fill_template
from tallyhouse.operators.overlay import resolve_overrides
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import read_input


def overlay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's merged facts and their origins, with inline facts overriding file facts."""
    entries = (
        read_input(spark, data_dir, "page_specs")
        .select(
            "spec_id",
            extract_facts().alias("facts"),
            F.array_size("file_facts").alias("from_file"),
        )
        .select("spec_id", "from_file", F.posexplode("facts").alias("position", "fact"))
        .select(
            "spec_id",
            F.col("fact.key").alias("fact_key"),
            "fact.value",
            F.when(F.col("position") < F.col("from_file"), "file")
            .otherwise("inline")
            .alias("origin"),
            "position",
        )
    )
    facts = resolve_overrides(entries, ["spec_id", "fact_key"], "position")
    return facts.withColumn("overridden", F.col("overridden").cast("int"))


def render_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each template with its page's facts, reporting errors in `fault` rather than silently leaving blanks."""
    facts = read_input(spark, data_dir, "page_specs").select(
        "spec_id", extract_facts().alias("facts")
    )
    templates = read_input(spark, data_dir, "asset_templates").select(
        "template_id", "spec_id", "template"
    )
    return (
        skew_join(templates, facts, ["spec_id"], "left")
        .select(
            "template_id",
            fill_template(F.col("template"), F.col("facts")).alias("filled"),
        )
        .select("template_id", F.col("filled.text").alias("rendered"), "filled.fault")
    )


def extract_facts() -> Column:
    """Return a spec's facts in increasing order of precedence: file facts, then inline facts."""
    return concat_lists(F.col("file_facts"), F.col("inline_facts"))
