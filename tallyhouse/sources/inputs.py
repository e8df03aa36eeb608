"""Readers for input tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import SCHEMAS

BATCH_BYTES_SETTING = "spark.tallyhouse.streamBatchBytes"
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, with micro-batches sized to the cluster."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        )
        # Files that were copied in with an old modification time must not be skipped.
        .option("maxFileAge", "36500d")
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
