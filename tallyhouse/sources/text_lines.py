"""Read text files as a DataFrame of numbered lines. Used to load seeds and event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.sources.scratch import checkpoint_to_disk


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Return `path`, `line_no` (1-based) and `line` for all files under a directory. Large files are read in parallel."""
    lines = spark.read.text(directory, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    ordered = OrderedGroups.of(checkpoint_to_disk(lines), ["path"], ["block", "serial"])
    return ordered.with_columns(line_no=running_sum(F.lit(1))).rows.select(
        "path", "line_no", "line"
    )
