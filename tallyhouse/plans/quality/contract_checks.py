"""Validate built tables against their declared contracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.build.model import Model, materialize
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.contracts import ContractErrors, ContractViolation
from tallyhouse.session import create_small_df
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inputs import read_input
from tallyhouse.staging.nodes import pair_declared_and_built_columns

VALIDATION_RESULT_SCHEMA = """
    candidate string, missing_columns int, extra_columns int, wrong_types int, null_rows bigint,
    accepted boolean, rows_written bigint"""


def contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns in any project that violate an enforced contract: missing, extra, or wrong type or collation."""
    declared = F.col("declared")
    built = F.col("built")
    violation = (
        F.when(built.isNull(), "missing")
        .when(declared.isNull(), "extra")
        .when(
            ~ascii_lower(declared["data_type"]).eqNullSafe(
                ascii_lower(built["data_type"])
            ),
            "wrong_type",
        )
        .when(
            ~declared["collation_name"].eqNullSafe(built["collation_name"]),
            "wrong_collation",
        )
    )
    return (
        read_input(spark, data_dir, "project_nodes")
        .where("contract_enforced")
        .select("node_id", F.inline(pair_declared_and_built_columns()))
        .select(
            "node_id",
            F.col("name").alias("column_name"),
            violation.alias("fault"),
            declared["data_type"].alias("declared_type"),
            built["data_type"].alias("built_type"),
        )
        .where(F.isnotnull("fault"))
    )


def try_build_candidates(
    dataset: Dataset, model: Model, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Try to build a model from each candidate in turn, returning contract violation counts instead of raising.

    Valid candidates are written; rejected candidates leave the table unchanged.
    """
    results = []
    for name, df in candidates.items():
        try:
            errors, rows_written = (
                ContractErrors(),
                materialize(dataset, model, df).rows_written,
            )
        except ContractViolation as exc:
            errors, rows_written = exc.faults, 0
        results.append(
            {
                "candidate": name,
                "missing_columns": len(errors.missing_columns),
                "extra_columns": len(errors.extra_columns),
                "wrong_types": len(errors.wrong_types),
                "null_rows": errors.null_rows,
                "accepted": not errors,
                "rows_written": rows_written,
            }
        )
    return create_small_df(dataset.spark, results, VALIDATION_RESULT_SCHEMA)
