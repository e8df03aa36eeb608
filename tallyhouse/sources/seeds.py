"""Load seeds: CSV files used in place of source tables. Loading is all-or-nothing for each file."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_records import split_record, parse_field
from tallyhouse.functions.lists import let
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset

BAD_SHAPE = "bad_shape"
LOADED = "loaded"


@dataclass(frozen=True)
class Seed:
    """A seed definition. Files named `file_name`, in any directory, load into `table` with the DDL schema `columns`."""

    table: str
    file_name: str
    columns: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def owns_line(self) -> Column:
        """Return a predicate matching lines from this seed's files."""
        return F.col("path").endswith(f"/{self.file_name}")

    def is_header(self) -> Column:
        """Return a predicate matching this seed's valid headers: first lines with exactly the declared column names."""
        return (
            self.owns_line()
            & (F.col("line_no") == 1)
            & (F.col("line") == ",".join(self.schema.names))
        )

    def parsed_line(self) -> Column:
        """Parse a line into a struct of the typed `record` and any `fault`: `bad_shape` or `bad_<first bad column>`."""
        schema = self.schema

        def parse_fields(fields: Column) -> Column:
            values = [
                parse_field(fields[i], field.dataType).alias(field.name)
                for i, field in enumerate(schema)
            ]
            error = F.when(fields.isNull(), BAD_SHAPE)
            for i, (name, value) in enumerate(zip(schema.names, values)):
                error = error.when(
                    fields[i].isNotNull() & value.isNull(), f"bad_{name}"
                )
            return F.struct(F.struct(*values).alias("record"), error.alias("fault"))

        return let(split_record(F.col("line"), len(schema)), parse_fields)


def parse_records(lines: DataFrame, seed: Seed) -> DataFrame:
    """Parse a seed's records into `path`, `line_no`, the typed columns (null for invalid records) and `fault`."""
    return (
        lines.where(seed.owns_line() & _is_record())
        .select("path", "line_no", seed.parsed_line().alias("parsed"))
        .withColumn("record", F.when(F.isnull("parsed.fault"), F.col("parsed.record")))
        .select("path", "line_no", "record.*", "parsed.fault")
    )


def load_seeds(dataset: Dataset, lines: DataFrame, seeds: Sequence[Seed]) -> DataFrame:
    """Overwrite each seed's table with the records from its valid files, and return per-file validation results.

    `lines` has the columns `path`, `line_no` and `line`. The results are saved to `seed_files`. Lines from rejected
    files are saved to `seed_quarantine`, with the file-level `reason` and the line-level `fault`.
    """
    files = validate_seed_files(dataset, lines, seeds)
    load_tasks = [
        partial(dataset.save, seed.table, parse_valid_records(lines, files, seed))
        for seed in seeds
    ]
    run_concurrently(
        dataset.spark,
        partial(quarantine_files, dataset, lines, files, seeds),
        *load_tasks,
    )
    return files


def validate_seed_files(
    dataset: Dataset, lines: DataFrame, seeds: Sequence[Seed]
) -> DataFrame:
    """Validate each file, then save and return its `path`, `status`, and `records` and `rows_loaded` counts."""
    is_known_seed = F.greatest(F.lit(False), *[seed.owns_line() for seed in seeds])
    has_header = F.max(F.greatest(F.lit(False), *[seed.is_header() for seed in seeds]))
    status = (
        F.when(~is_known_seed, "unknown_seed")
        .when(~has_header, "bad_header")
        .when(F.count("fault") > 0, "bad_rows")
        .otherwise(LOADED)
    )
    files = (
        lines.withColumn("fault", _validate_line(seeds))
        .groupBy("path")
        .agg(status.alias("status"), F.count_if(_is_record()).alias("records"))
        .withColumn(
            "rows_loaded",
            F.when(F.col("status") == LOADED, F.col("records")).otherwise(0),
        )
    )
    return dataset.save("seed_files", files)


def parse_valid_records(lines: DataFrame, files: DataFrame, seed: Seed) -> DataFrame:
    """Return the typed records from a seed's valid files, with their source `path` and `line_no`."""
    valid_lines = skew_join(
        lines.where(seed.owns_line()), _get_rejected_files(files), ["path"], "left_anti"
    )
    return parse_records(valid_lines, seed).drop("fault")


def quarantine_files(
    dataset: Dataset, lines: DataFrame, files: DataFrame, seeds: Sequence[Seed]
) -> None:
    """Save every line of the rejected files to `seed_quarantine`."""
    rejected_lines = skew_join(lines, _get_rejected_files(files), ["path"])
    dataset.save(
        "seed_quarantine", rejected_lines.withColumn("fault", _validate_line(seeds))
    )


def _get_rejected_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("status") != LOADED).select(
        "path", F.col("status").alias("reason")
    )


def _is_record() -> Column:
    return (F.col("line_no") != 1) & (F.col("line") != "")


def _validate_line(seeds: Sequence[Seed]) -> Column:
    errors = [F.when(seed.owns_line(), seed.parsed_line()["fault"]) for seed in seeds]
    return F.when(_is_record(), F.coalesce(*errors))
