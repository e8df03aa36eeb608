"""Publish assets to the file system, with one directory per page."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import ensure_min_parallelism
from tallyhouse.plans.pages.publishing import classify_output_files, render_assets
from tallyhouse.plans.pages.theme import Theme
from tallyhouse.sources.files import qualify_path
from tallyhouse.sources.folders import list_files, read_files, write_files
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseReport:
    """Counts of files written, copied and dropped as stale, plus the templates that failed to render."""

    written: int
    kept: int
    removed: int
    unfilled: DataFrame


def release_assets(
    spark: SparkSession, data_dir: str, previous_dir: str, release_dir: str
) -> ReleaseReport:
    """Build the next release in `release_dir`, leaving `previous_dir` unchanged so it can still be served.

    Rendered assets are written as UTF-8 to `<spec_id>/<file_name>`. Dark variants of light-only assets are
    dropped. All other files from the previous release are copied byte for byte, including those whose template
    now fails to render. If interrupted, rerun with the same arguments to complete the release.
    """
    if qualify_path(spark, previous_dir) == qualify_path(spark, release_dir):
        raise ValueError("a release needs a folder of its own")
    templates = read_input(spark, data_dir, "asset_templates")
    specs = read_input(spark, data_dir, "page_specs")
    rendered = render_assets(templates, specs, Theme.read(spark, data_dir))
    assets = classify_output_files(templates).join(
        rendered, ["spec_id", "file_name"], "left"
    )
    previous_files = list_files(spark, previous_dir).withColumn("existed", F.lit(True))

    is_rendered = F.isnotnull("content")
    is_stale = F.col("wanted").eqNullSafe(False)
    should_copy = F.col("existed") & ~is_rendered & ~is_stale
    files, metrics = checkpoint_with_metrics(
        assets.withColumn("folder", F.col("spec_id").cast("string")).join(
            previous_files, ["folder", "file_name"], "full"
        ),
        written=F.count_if(is_rendered),
        kept=F.count_if(should_copy),
        removed=F.count_if(F.col("existed") & is_stale),
        unfilled=F.count("fault"),
    )
    rendered_files = (
        ensure_min_parallelism(files)
        .where(is_rendered)
        .select("folder", "file_name", F.col("content").cast("binary"))
    )
    write_files(
        rendered_files.unionByName(read_files(files.where(should_copy), previous_dir)),
        release_dir,
    )
    log.info(
        "%(written)d files written, %(kept)d kept, %(removed)d removed, %(unfilled)d could not be filled",
        metrics,
    )
    render_errors = files.where(F.isnotnull("fault")).select(
        "template_id", "spec_id", "file_name", "fault"
    )
    return ReleaseReport(
        metrics["written"], metrics["kept"], metrics["removed"], render_errors
    )


def read_release(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return the `spec_id`, `file_name`, `content` and `size_bytes` of every file in a release."""
    return read_files(list_files(spark, release_dir), release_dir).select(
        F.col("folder").try_cast("bigint").alias("spec_id"),
        "file_name",
        F.col("content").cast("string"),
        F.length("content").cast("bigint").alias("size_bytes"),
    )
