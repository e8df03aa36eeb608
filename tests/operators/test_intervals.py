"""Test that interval matching splits only overlapping intervals and handles ties and nulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_epoch_micros
from tallyhouse.operators.intervals import enclosing_intervals
from tests.support import create_df, get_physical_plan, collect_sorted


def match_points_to_intervals(
    spark, points: list[tuple], intervals: list[tuple]
) -> DataFrame:
    """Match (id, key, time) points to the (rank, key, start, end) intervals that enclose them."""

    def create_timestamp_df(
        schema: str, rows: list[tuple], *timestamp_columns: str
    ) -> DataFrame:
        return create_df(spark, schema, *rows).withColumns(
            {name: from_epoch_micros(F.col(name)) for name in timestamp_columns}
        )

    return enclosing_intervals(
        create_timestamp_df("id int, key string, at bigint", points, "at").withColumn(
            "env", F.lit("prod")
        ),
        create_timestamp_df(
            "rank int, key string, a bigint, b bigint", intervals, "a", "b"
        ).withColumn("env", F.lit("prod")),
        ["env", "key"],
        "at",
        "a",
        "b",
        F.col("rank"),
    ).select("id", "enclosing", "best")


def test_disjoint_intervals_are_not_exploded(spark):
    points = [(timestamp, "a", timestamp) for timestamp in (-1, 0, 200, 201, 501)]
    result_df = match_points_to_intervals(
        spark, points, [(1, "a", 0, 200), (2, "a", 201, 500)]
    )
    assert "Generate" not in get_physical_plan(result_df)
    assert result_df.dtypes == [("id", "int"), ("enclosing", "bigint"), ("best", "int")]
    assert collect_sorted(result_df) == [
        (-1, 0, None),
        (0, 1, 1),
        (200, 1, 1),
        (201, 1, 2),
        (501, 0, None),
    ]


def test_handles_ties_nulls_and_duplicate_ids(spark, any_size):
    tied_intervals = [
        (4, "a", 0, 10),
        (4, "a", 0, 10),
        (3, "a", 0, 5),
        (9, "a", 10, 20),
    ]
    edge_cases = [
        (None, "a", 30, 30),
        (1, None, 0, 50),
        (1, "a", None, 50),
        (1, "a", 0, None),
        (1, "a", 50, 0),
    ]
    points = [
        (1, "a", 0),
        (1, "a", 10),
        (2, "a", 11),
        (3, "a", 30),
        (4, None, 5),
        (5, "a", None),
        (None, "b", 5),
    ]
    assert collect_sorted(
        match_points_to_intervals(spark, points, tied_intervals + edge_cases)
    ) == [
        (None, 0, None),
        (1, 3, 3),
        (1, 3, 4),
        (2, 1, 9),
        (3, 1, None),
        (4, 0, None),
        (5, 0, None),
    ]


def test_either_side_may_be_empty(spark, any_size):
    assert collect_sorted(match_points_to_intervals(spark, [(1, "a", 0)], [])) == [
        (1, 0, None)
    ]
    assert (
        collect_sorted(
            match_points_to_intervals(spark, [], [(1, "a", 0, 5), (2, "a", 0, 9)])
        )
        == []
    )
    assert collect_sorted(match_points_to_intervals(spark, [], [])) == []
