"""Read-only reports on the effects of merging the extracts and the rewrites that could be avoided."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tallyhouse.functions.compare import differs
from tallyhouse.functions.measures import safe_divide
from tallyhouse.operators.increments import last_run
from tallyhouse.operators.merge import plan_merge
from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_to_disk
from tallyhouse.staging.accounts import ATTRIBUTES, get_latest_accounts, deliveries


def merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the latest nightly merge, returning the action for each account and the columns that trigger it."""
    extracts = read_input(spark, data_dir, "crm_accounts")
    extracted_at = F.col("extracted_at")
    latest_run = last_run(extracts, extracted_at)
    target = get_latest_accounts(extracts.where(extracted_at < latest_run)).drop(
        "extracted_at"
    )
    source = get_latest_accounts(extracts.where(extracted_at == latest_run)).drop(
        "extracted_at"
    )
    return plan_merge(target, source, ["account_id"])


def merge_savings_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merge outcomes per nightly run, with the share of rewrites avoided by skipping unchanged rows."""
    extracts = read_input(spark, data_dir, "crm_accounts")
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("changed")
    )
    outcomes = _with_previous_delivery(extracts, ATTRIBUTES).select(
        "extracted_at", outcome.alias("outcome")
    )
    # An extract containing only null keys still counts as a run.
    null_key_rows = extracts.where(F.isnull("account_id")).select("extracted_at")
    count_cols = ("inserted", "changed", "unchanged")
    run_counts = checkpoint_to_disk(
        outcomes.unionByName(null_key_rows, allowMissingColumns=True)
        .groupBy("extracted_at")
        .agg(*[F.count_if(F.col("outcome") == name).alias(name) for name in count_cols])
    )
    ordered = OrderedGroups.of(run_counts, [], ["extracted_at"]).with_columns(
        known=running_sum(F.col("inserted"))
    )
    matched_count = F.col("changed") + F.col("unchanged")
    return ordered.rows.select(
        "extracted_at",
        *count_cols,
        (F.col("known") - F.col("inserted") - matched_count).alias("retained"),
        safe_divide("unchanged", matched_count).alias("saved_share"),
    )


def merge_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per column: in total, as the only changed column, to or from null, and in letter case only."""
    columns = (*ATTRIBUTES, "last_seen_at")
    version_pairs = _with_previous_delivery(
        read_input(spark, data_dir, "crm_accounts"), columns
    )
    old, new = F.col("old"), F.col("new")
    fields = version_pairs.schema["new"].dataType.fields

    def build_change_metrics(field: StructField) -> Column:
        old_value = old[field.name]
        new_value = new[field.name]
        is_changed = F.col(field.name)
        is_string = isinstance(field.dataType, StringType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(is_changed).alias("changes"),
            F.count_if(is_changed & (F.col("differences") == 1)).alias("sole_changes"),
            F.count_if(old_value.isNull() != new_value.isNull()).alias("null_changes"),
            F.count_if(
                is_changed & (is_string and F.lower(old_value) == F.lower(new_value))
            ).alias("case_changes"),
        )

    return (
        version_pairs.where(old.isNotNull())
        .withColumns({field.name: differs(old, new, field) for field in fields})
        .withColumn("differences", sum(F.col(name).cast("int") for name in columns))
        .agg(
            F.array(*[build_change_metrics(field) for field in fields]).alias("columns")
        )
        .select(F.inline("columns"))
    )


def _with_previous_delivery(extracts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per account and extract, with its values as `new` and the account's previous values as `old`."""
    account_window = Window.partitionBy("account_id").orderBy("extracted_at")
    return (
        deliveries(extracts, columns)
        .select("account_id", "extracted_at", F.struct(*columns).alias("new"))
        .withColumn("old", F.lag("new").over(account_window))
    )
