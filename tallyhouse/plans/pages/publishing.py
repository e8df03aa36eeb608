"""Render templates to one published file per variant and remove stale files from earlier builds."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import overlay_pairs
from tallyhouse.functions.templates import fill_template
from tallyhouse.functions.text import replace_tokens
from tallyhouse.operators.latest import get_latest_records
from tallyhouse.operators.merge import MergeSpec, merge_into
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.pages.facts import extract_facts
from tallyhouse.plans.pages.theme import Theme, extract_palette_entries
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk, checkpoint_with_metrics

log = logging.getLogger(__name__)

FILE_KEY = ["spec_id", "file_name"]
LIGHT, DARK = "light", "dark"
LIGHT_ONLY_KIND = "banner"


def variant_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each template's output files, flagging those overwritten by a later template with the same name."""
    variants = Theme.read(spark, data_dir).variants
    files = plan_output_files(
        read_input(spark, data_dir, "asset_templates"), variants
    ).where("wanted")
    files = files.select("template_id", "variant", *FILE_KEY)
    latest_template_ids = files.groupBy(*FILE_KEY).agg(
        F.max("template_id").alias("winner")
    )
    return skew_join(files, latest_template_ids, FILE_KEY).select(
        *files.columns, (F.col("template_id") < F.col("winner")).alias("overwritten")
    )


def stale_output_removal(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Assign each file an action: create, rewrite, keep, or delete (for dark variants of light-only assets).

    The listing is saved as `file_listing` without the deleted files. Deletions are recorded in `removed_files`
    and excluded from `published_files` on later runs, so a rerun deletes nothing.
    """
    dataset = Dataset(spark, warehouse)
    removed_files = dataset.table("removed_files")
    listing = read_input(spark, data_dir, "published_files")
    if removed_files.exists:
        listing = listing.subtract(removed_files.read())
    is_expected = F.col("wanted")
    is_published = F.col("published")
    action = (
        F.when(is_expected & is_published, "rewrite")
        .when(is_expected, "create")
        .when(~is_expected, "delete")
        .otherwise("keep")
    )
    file_actions = checkpoint_to_disk(
        classify_output_files(read_input(spark, data_dir, "asset_templates"))
        .join(listing.withColumn("published", F.lit(True)), FILE_KEY, "full")
        .where(is_expected | is_published)
        .withColumn("action", action)
    )
    is_deleted = F.col("action") == "delete"
    dataset.save(
        "file_listing",
        file_actions.where(is_published & ~is_deleted).select(*listing.columns),
    )
    log.info(
        "%d stale files removed",
        removed_files.append(file_actions.where(is_deleted).select(*listing.columns)),
    )
    freed_bytes = F.coalesce(F.when(is_deleted, F.col("size_bytes")), F.lit(0))
    return file_actions.select(*FILE_KEY, "action", freed_bytes.alias("freed_bytes"))


def asset_publish(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Render every page's assets and merge them into the `assets` table, keyed by spec and file name.

    Only files whose content changed are written, and dark variants of light-only assets are deleted. Templates that
    fail to render are recorded in `unfilled_templates`, produce no file, and are returned with null `content`.
    A new table is seeded from `published_files`, whose content is unknown.
    """
    templates = read_input(spark, data_dir, "asset_templates")
    published = read_input(spark, data_dir, "published_files").select(*FILE_KEY)
    rendered = render_assets(
        templates,
        read_input(spark, data_dir, "page_specs"),
        Theme.read(spark, data_dir),
    )
    rendered, metrics = checkpoint_with_metrics(rendered, unfilled=F.count("fault"))

    dataset = Dataset(spark, warehouse)
    assets = dataset.table("assets")
    if not assets.exists:
        merge_into(
            assets,
            published.withColumn("content", F.lit(None).cast("string")),
            MergeSpec(FILE_KEY),
        )
    upserts = rendered.where(F.isnull("fault")).select(*FILE_KEY, "content")
    deletes = (
        classify_output_files(templates)
        .where(~F.col("wanted"))
        .select(*FILE_KEY, F.lit(True).alias("is_stale"))
    )
    changes = upserts.unionByName(deletes, allowMissingColumns=True)
    render_errors = rendered.where(F.isnotnull("fault")).select(
        "template_id", *FILE_KEY, "fault"
    )
    report, _ = run_concurrently(
        spark,
        partial(
            merge_into,
            assets,
            changes,
            MergeSpec(FILE_KEY, skip_unchanged=True, delete_column="is_stale"),
        ),
        partial(dataset.save, "unfilled_templates", render_errors),
    )
    files_written = report.inserted + report.updated
    log.info(
        "%d files written, %d removed, %d could not be filled",
        files_written,
        report.deleted,
        metrics["unfilled"],
    )
    return rendered.join(
        published.withColumn("listed", F.lit(True)), FILE_KEY, "left"
    ).select(*FILE_KEY, "content", F.isnotnull("listed").alias("existed"))


def plan_output_files(templates: DataFrame, variants: Column) -> DataFrame:
    """Explode templates by `variant`, adding `file_name` and a `wanted` flag for files that should be published."""
    variant = F.col("variant")
    return templates.withColumn("variant", F.explode(variants)).withColumns(
        {
            "file_name": F.concat("name", F.lit("-"), variant, F.lit(".svg")),
            "wanted": (F.col("kind") != LIGHT_ONLY_KIND) | (variant == LIGHT),
        }
    )


def render_assets(templates: DataFrame, specs: DataFrame, theme: Theme) -> DataFrame:
    """Render each file's latest template with page facts and theme tokens into `content`, or set `fault` on error."""
    files = plan_output_files(templates, F.lit([LIGHT, DARK])).where("wanted")
    latest_templates = get_latest_records(
        files.select(*FILE_KEY, "variant", "template_id", "template"),
        FILE_KEY,
        ["template_id"],
    )
    pages = specs.select("spec_id", "palette", extract_facts().alias("facts"))
    tokens = overlay_pairs(F.col("tokens"), extract_palette_entries(F.col("variant")))
    return (
        theme.attach(
            skew_join(latest_templates, pages, ["spec_id"], "left", like=files),
            like=files,
        )
        .withColumn("filled", fill_template(F.col("template"), F.col("facts")))
        .select(
            *FILE_KEY,
            "template_id",
            replace_tokens(F.col("filled.text"), tokens).alias("content"),
            F.when(F.isnull("template"), "no_template")
            .otherwise(F.col("filled.fault"))
            .alias("fault"),
        )
    )


def classify_output_files(templates: DataFrame) -> DataFrame:
    """Classify each possible output file as `wanted` if any template produces it, or stale otherwise."""
    return (
        plan_output_files(templates, F.lit([LIGHT, DARK]))
        .groupBy(*FILE_KEY)
        .agg(F.max("wanted").alias("wanted"))
    )
