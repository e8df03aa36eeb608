"""Read Spark event logs and compute the cost of each labelled job."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import with_json_object
from tallyhouse.functions.measures import totals
from tallyhouse.labels import LABEL_PREFIX, LABELS

# Spark's file naming for in-progress logs, rolling log status markers and rolling log parts.
IN_PROGRESS_SUFFIX = ".inprogress"
_IN_PROGRESS_MARKER_PATTERN = r"appstatus_(.*)\.inprogress"
_LOG_PART_PATTERN = r"^events_(\d+)_(.*?)(?:\.zstd)?$"

_LABEL_PROPERTIES = ", ".join(f"`{LABEL_PREFIX}{label}`: string" for label in LABELS)
EVENT_SCHEMA = f"""struct<
    Event: string, `Job ID`: bigint, `Stage IDs`: array<bigint>, `Stage ID`: bigint,
    Properties: struct<{_LABEL_PROPERTIES}>,
    `Task Metrics`: struct<
        `Executor CPU Time`: bigint, `Executor Run Time`: bigint, `Disk Bytes Spilled`: bigint,
        `Input Metrics`: struct<`Bytes Read`: bigint>, `Output Metrics`: struct<`Bytes Written`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>>"""

# Maps each cost metric to its field path within `Task Metrics`.
TASK_METRICS = {
    "cpu_ns": "Executor CPU Time",
    "run_ms": "Executor Run Time",
    "bytes_read": "Input Metrics.Bytes Read",
    "bytes_written": "Output Metrics.Bytes Written",
    "shuffle_bytes": "Shuffle Write Metrics.Shuffle Bytes Written",
    "spilled_bytes": "Disk Bytes Spilled",
}


def read_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read each `line` of the logs under `log_dir`, with its application as `log_file` and its ordering columns.

    A log is either a single file or a rolling log (Spark's default): a directory of numbered parts with a status
    marker. Both may be uncompressed or zstd-compressed. Logs of in-progress applications are never opened, because
    their compressed stream may be truncated.
    """
    raw_df = spark.read.text(log_dir, recursiveFileLookup=True)
    marker_matches = [
        re.fullmatch(_IN_PROGRESS_MARKER_PATTERN, unquote(path.rpartition("/")[2]))
        for path in raw_df.inputFiles()
    ]
    in_progress_apps = [match[1] for match in marker_matches if match]
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    part, rolling_app_id = (
        F.regexp_extract(file_name, _LOG_PART_PATTERN, group) for group in (1, 2)
    )
    lines = raw_df.where(
        ~file_name.endswith(IN_PROGRESS_SUFFIX) & ~rolling_app_id.isin(in_progress_apps)
    )
    return lines.select(
        F.when(part == "", file_name).otherwise(rolling_app_id).alias("log_file"),
        F.coalesce(part.try_cast("bigint"), F.lit(1)).alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse the events of completed applications. Lines that aren't valid JSON objects are kept in `unreadable_line`.

    All columns other than `log_file` and `line` define the line order within a log and form the `position` struct.
    """
    completed_lines = lines.where(~F.col("log_file").endswith(IN_PROGRESS_SUFFIX))
    return (
        with_json_object(completed_lines, "line", "json")
        .withColumn("json", F.try_variant_get("json", "$", EVENT_SCHEMA))
        .select(
            "log_file",
            F.struct(*lines.drop("log_file", "line").columns).alias("position"),
            F.when(F.isnull("json"), F.col("line")).alias("unreadable_line"),
            F.col("json.Event").alias("event"),
            F.col("json.Job ID").alias("job_id"),
            F.col("json.Stage IDs").alias("stage_ids"),
            F.col("json.Stage ID").alias("stage_id"),
            *[
                F.col("json.Properties")[f"{LABEL_PREFIX}{label}"].alias(label)
                for label in LABELS
            ],
            *[
                F.col(f"json.Task Metrics.{field}").alias(name)
                for name, field in TASK_METRICS.items()
            ],
        )
    )


def aggregate_job_costs(events: DataFrame) -> DataFrame:
    """Return the labels, task count (`tasks`) and summed task metrics for each application and job.

    A stage shared by several jobs is attributed only to the lowest job ID. Tasks whose stage belongs to no job are
    grouped under a null `job_id`. Tasks are pre-aggregated by stage before any join.
    """
    job_keys = ["log_file", "job_id"]
    stage_keys = ["log_file", "stage_id"]
    metric_cols = ["tasks", *TASK_METRICS]
    jobs = (
        events.where(
            (F.col("event") == "SparkListenerJobStart") & F.isnotnull("job_id")
        )
        .groupBy(*job_keys)
        .agg(F.min_by(F.struct("stage_ids", *LABELS), "position").alias("start"))
        .select(*job_keys, "start.*")
    )
    stage_to_job = (
        jobs.select(*job_keys, F.explode("stage_ids").alias("stage_id"))
        .groupBy(*stage_keys)
        .agg(F.min("job_id").alias("job_id"))
    )
    job_metrics = (
        events.where(F.col("event") == "SparkListenerTaskEnd")
        .groupBy(*stage_keys)
        .agg(F.count("*").alias("tasks"), *totals(*TASK_METRICS))
        .join(stage_to_job, stage_keys, "left")
        .groupBy(*job_keys)
        .agg(*totals(*metric_cols))
    )
    return (
        jobs.drop("stage_ids")
        .join(job_metrics, job_keys, "full")
        .fillna(0, metric_cols)
    )
