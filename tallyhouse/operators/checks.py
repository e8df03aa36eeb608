"""Data quality checks: functions that return violations, and declarative checks that count them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.compare import to_comparable
from tallyhouse.functions.measures import total
from tallyhouse.session import union_all

TableReader = Callable[[str], DataFrame]


def find_missing_fields(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, with that column's name in `column_name`."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in required_columns])
    )
    has_nulls = reduce(or_, [F.isnull(name) for name in required_columns])
    return df.where(has_nulls).withColumn("column_name", F.explode(null_columns))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their row count (`occurrences`) and distinct row count (`versions`)."""
    value_columns = [
        to_comparable(F.col(field.name), field.dataType)
        for field in df.schema
        if field.name not in keys
    ]
    return (
        df.where(reduce(and_, [F.isnotnull(key) for key in keys]))
        .groupBy(*keys, *value_columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("occurrences"), F.count("*").alias("versions"))
        .where(F.col("occurrences") > 1)
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each non-null `value` not in `accepted`, its `row_count`, and a `case_only` flag for case mismatches."""
    return (
        df.where(~F.col(column).isin(*accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "case_only", F.lower("value").isin(*[value.lower() for value in accepted])
        )
    )


def find_orphaned_keys(
    df: DataFrame, column: str, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key that has no parent as `missing_id`, with its `row_count`.

    Both sides are reduced to distinct keys before the join.
    """
    foreign_keys = (
        df.where(F.isnotnull(column))
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count("*").alias("row_count"))
    )
    parent_keys = parents.select(F.col(parent_column).alias("missing_id")).distinct()
    return foreign_keys.join(parent_keys, "missing_id", "left_anti")


def find_cardinality_violations(
    parents: DataFrame,
    key: str,
    children: DataFrame,
    child_key: str,
    least: int,
    most: int,
) -> DataFrame:
    """Return the key, child count (`members`) and `fault` of parents whose count is outside the inclusive bounds."""
    child_counts = children.groupBy(F.col(child_key).alias(key)).agg(
        F.count("*").alias("members")
    )
    num_children = F.coalesce("members", F.lit(0))
    violation = F.when(num_children < least, "too_few").when(
        num_children > most, "too_many"
    )
    return (
        parents.select(key)
        .join(child_counts, key, "left")
        .select(key, num_children.alias("members"), violation.alias("fault"))
        .where(F.isnotnull("fault"))
    )


@dataclass(frozen=True)
class Check:
    """A named data quality check on a table.

    Row-level checks set `offends`, a predicate that matches failing rows. Other checks set `count`, which takes the
    DataFrame and a function that reads tables by name, and returns the failure count as a single-value DataFrame.
    """

    name: str
    kind: str
    offends: Callable[[], Column] | None = None
    count: Callable[[DataFrame, TableReader], DataFrame] | None = None


def not_null(name: str, column: str) -> Check:
    """Build a check that counts rows where the column is null."""
    return Check(name, "not_null", offends=lambda: F.isnull(column))


def accepted_values(name: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that counts rows whose non-null value is not in `accepted`."""
    return Check(
        name, "accepted_values", offends=lambda: ~F.col(column).isin(*accepted)
    )


def unique(name: str, *keys: str) -> Check:
    """Build a check that counts non-null keys that occur more than once."""
    return Check(
        name,
        "unique",
        count=lambda df, _: find_duplicate_keys(df.select(*keys), keys).agg(
            F.count("*")
        ),
    )


def relationship(
    name: str, column: str, parent_table: str, parent_column: str
) -> Check:
    """Build a referential integrity check that counts rows whose non-null value is missing from the parent table."""

    def count_orphans(df: DataFrame, read_table: TableReader) -> DataFrame:
        return find_orphaned_keys(
            df, column, read_table(parent_table), parent_column
        ).agg(total("row_count"))

    return Check(name, "relationships", count=count_orphans)


def row_count_between(name: str, least: int, most: int | None = None) -> Check:
    """Build a check that reports one failure if the row count is outside the inclusive bounds."""

    def check_bounds(df: DataFrame, _: TableReader) -> DataFrame:
        row_count = F.count("*")
        return df.agg(
            (
                (row_count < least) | F.coalesce(row_count > F.lit(most), F.lit(False))
            ).cast("bigint")
        )

    return Check(name, "row_count_between", count=check_bounds)


def count_failures(
    df: DataFrame, checks: Sequence[Check], read_table: TableReader | None = None
) -> DataFrame:
    """Return `check_name` and `failures` for each of one or more checks. Row-level checks share a single scan."""
    results = [
        check.count(df, read_table)
        .toDF("failures")
        .select(F.lit(check.name).alias("check_name"), "failures")
        for check in checks
        if check.count
    ]
    row_level_aggs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.count_if(check.offends()).alias("failures"),
        )
        for check in checks
        if check.offends
    ]
    if row_level_aggs:
        results.append(
            df.agg(F.array(*row_level_aggs).alias("results")).select(
                F.inline("results")
            )
        )
    return union_all(results)
