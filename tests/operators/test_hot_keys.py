"""Test that operators stay correct and balance their tasks when one key holds a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.functions.collation import collate_columns
from tallyhouse.operators.latest import get_latest_records
from tallyhouse.operators.ordered import (
    OrderedGroups,
    next_row,
    add_row_number,
    preceding_max,
    previous_row,
    running_min,
    running_sum,
)
from tallyhouse.operators.skew import (
    KeySet,
    repartition_by_key,
    find_hot_keys,
    skew_join,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted,
    settings,
)

NUM_ROWS = 3000
SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame in which key 0 and the null key each hold a third of the rows."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN null ELSE id % 500 END")
    value = F.expr("nullif(pmod(hash(id), 9), 0)")
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        yield spark.range(NUM_ROWS).select(key.alias("key"), "id", value.alias("value"))


def get_max_task_share(df, task_id):
    return (
        df.withColumn("task", task_id)
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
        / NUM_ROWS
    )


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert find_hot_keys(skewed, ["id"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = create_df(
        spark,
        "key int, name string",
        (0, "a"),
        (0, "b"),
        (2, "c"),
        (None, "d"),
        (777, "e"),
    )
    assert_same_rows(
        skew_join(skewed, right_df, ["key"], how).collect(),
        skewed.join(right_df, "key", how).collect(),
    )


def test_salted_join_balances_partitions(spark, skewed):
    joined_df = skew_join(skewed, spark.range(500).toDF("key"), ["key"], "left")
    assert get_max_task_share(joined_df, F.spark_partition_id()) < 0.2


def test_salted_join_supports_unhashable_columns(spark, skewed):
    labelled_df = skewed.withColumn("labels", F.create_map("id", "value"))
    assert (
        skew_join(labelled_df, spark.range(500).toDF("key"), ["key"], "left").count()
        == NUM_ROWS
    )


def test_salted_join_respects_case_insensitive_collation(spark, as_if_large):
    left_df = collate_columns(
        create_df(spark, "key string", *zip(["a"] * 20 + ["A"] * 20 + ["b", None])),
        ["key"],
    )
    right_df = collate_columns(
        create_df(spark, "key string, n int", ("A", 1), ("a", 2)), ["key"]
    )
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], "left").collect(),
        left_df.join(right_df, "key", "left").collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_handles_right_side_skew(spark, skewed, how):
    left_df = create_df(spark, "key int", (0,), (2,), (None,), (777,))
    joined_df = skew_join(
        left_df, skewed, ["key"], how, hot=[], hot_right=find_hot_keys(skewed, ["key"])
    )
    assert_same_rows(joined_df.collect(), left_df.join(skewed, "key", how).collect())
    assert get_max_task_share(joined_df, F.spark_partition_id()) < 0.15


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    assert (
        get_max_task_share(
            skew_join(duplicates_df, spark.range(500).toDF("key"), ["key"]),
            F.spark_partition_id(),
        )
        < 0.4
    )


def test_rejects_mismatched_join_key_types_at_any_size(spark, any_size):
    with pytest.raises(ValueError, match="one side only"):
        skew_join(
            create_df(spark, "key int", (1,), (1,)),
            create_df(spark, "key double", (1.5,)),
            ["key"],
        )


def test_key_set_broadcast_depends_on_uncompressed_size_of_distinct_keys(spark):
    assert (
        KeySet.of(
            spark.range(5_000_000).select((F.col("id") * 0).alias("id")), ["id"]
        ).rows.count()
        == 1
    )
    long_keys_df = spark.range(3000).select(
        F.lpad(F.col("id").cast("string"), 5000, "0").alias("key")
    )
    assert (
        "hint"
        not in str(
            KeySet.of(long_keys_df, ["key"])
            .narrow(long_keys_df)
            ._jdf.queryExecution()
            .analyzed()
        ).lower()
    )


def test_repartition_by_key_does_not_shuffle_hot_keys(skewed):
    repartitioned_df, hot_df = repartition_by_key(skewed, ["key"])
    assert collect_sorted(hot_df.select("key").distinct()) == [(None,), (0,)]
    assert_same_rows(repartitioned_df.union(hot_df).collect(), skewed.collect())
    assert get_max_task_share(repartitioned_df, F.spark_partition_id()) < 1 / 16
    assert "Exchange" not in get_physical_plan(hot_df)


def test_full_join_cannot_be_salted(skewed):
    with pytest.raises(ValueError, match="full join"):
        skew_join(skewed, skewed, ["key"], "full")


def test_chunked_windows_match_native_windows(skewed):
    value = F.col("value")
    predicate = ~F.col("id").between(500, 2000)
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    chunked = groups.where(predicate).with_columns(
        before=previous_row("value"),
        after=next_row("value"),
        total=running_sum(value),
        least=running_min(value),
    )
    native_exprs = [
        F.lag(F.struct(value)),
        F.lead(F.struct(value)),
        F.sum(value),
        F.min(value),
    ]
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        chunked.rows.collect(),
        skewed.where(predicate)
        .select("*", *[c.over(window) for c in native_exprs])
        .collect(),
    )
    assert get_max_task_share(groups.chunked, F.col("_chunk")) < 0.1


def test_preceding_max_excludes_current_row_in_every_chunk(skewed):
    trending_value = F.col("id") + 10 * F.col("value")
    chunked = OrderedGroups.of(skewed, ["key"], ["id"]).with_columns(
        most=preceding_max(trending_value)
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        chunked.rows.collect(),
        skewed.select("*", F.max(trending_value).over(preceding_window)).collect(),
    )


def test_ordered_groups_rejects_case_insensitive_keys(spark):
    with pytest.raises(ValueError, match="compare exactly"):
        OrderedGroups.of(
            collate_columns(create_df(spark, "key string, id int"), ["key"]),
            ["key"],
            ["id"],
        )


def test_rows_are_numbered_without_gaps(skewed):
    numbered_df = add_row_number(skewed, ["key", "id"], "position")
    assert [row[-1] for row in collect_sorted(numbered_df)] == list(
        range(1, NUM_ROWS + 1)
    )


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_get_latest_records_uses_partial_aggregation_and_preserves_nulls(
    skewed, value_type
):
    df = skewed.withColumn("value", F.col("value").cast(value_type))
    latest_df = get_latest_records(df, ["key"], ["id"])
    assert "partial_max_by" in get_physical_plan(latest_df)
    assert collect_sorted(latest_df) == list(
        {row[0]: row for row in collect_sorted(df)}.values()
    )
