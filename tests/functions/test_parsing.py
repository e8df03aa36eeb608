"""Tests for CSV, JSON and timestamp functions. All malformed records and documents are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType

from tallyhouse.functions.csv_records import split_record, parse_field
from tallyhouse.functions.json_values import as_string, is_true, with_json_object
from tallyhouse.functions.times import (
    epoch_micros,
    from_epoch_micros,
    hour_start,
    millis_between,
    timestamp_ntz_literal,
)
from tests.support import evaluate_column_function, create_df, collect_sorted, settings


def test_split_record_unquotes_fields_without_trimming(spark):
    lines = ['a," b, ""c"""', ',""', f'"{"x" * 100_000}", ']
    fields = evaluate_column_function(
        spark, lambda line: split_record(line, 2), "string", lines
    )
    assert fields == [["a", ' b, "c"'], [None, None], ["x" * 100_000, " "]]


def test_split_record_returns_null_for_malformed_records(spark):
    lines = ["a", "a,b,", 'a"b,c', '"a,b', '"a"b,c', ' "a",b']
    assert evaluate_column_function(
        spark, lambda line: split_record(line, 2), "string", lines
    ) == [None] * len(lines)


@pytest.mark.parametrize(
    ("data_type", "sound", "value", "unsound"),
    [
        (
            LongType(),
            "-09223372036854775808",
            -(2**63),
            ["9223372036854775808", "+1", " 1", "1.0", "1\n", "١"],
        ),
        (
            DateType(),
            "2024-02-29",
            date(2024, 2, 29),
            ["2025-02-29", "2025-3-1", "2025-03-01T00", "2025"],
        ),
    ],
)
def test_parse_field_enforces_strict_format(spark, data_type, sound, value, unsound):
    values = evaluate_column_function(
        spark, lambda field: parse_field(field, data_type), "string", [sound, *unsound]
    )
    assert values == [value] + [None] * len(unsound)


def test_parse_field_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        parse_field(F.lit("a"), BinaryType())


def test_with_json_object_accepts_only_a_single_valid_object(spark):
    invalid_texts = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}, {}',
        '{"a": "x"},[]',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "",
        None,
    ]
    df = create_df(
        spark, "text string", *zip([' {"a": "w", "a": "x"}\n', *invalid_texts])
    )
    parsed_df = with_json_object(df, "text", "json").where(F.isnotnull("json"))
    assert collect_sorted(parsed_df.select(as_string(F.col("json"), "$.a"))) == [("x",)]


def test_json_values_are_not_coerced(spark):
    df = create_df(
        spark, "text string", ('{"a": true}',), ('{"a": "true"}',), ('{"a": 1}',)
    )
    json_col = F.col("json")
    result_df = with_json_object(df, "text", "json").select(
        as_string(json_col, "$.a"), is_true(json_col, "$.a")
    )
    assert collect_sorted(result_df) == [(None, False), (None, True), ("true", False)]


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 30, 2, 30, 0, 1_999)
    ts = timestamp_ntz_literal(dst_gap_time)
    earlier_ts = timestamp_ntz_literal(datetime(2025, 3, 30, 1, 30))
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        result_df = spark.range(1).select(
            hour_start(ts),
            from_epoch_micros(epoch_micros(ts)),
            millis_between(earlier_ts, ts),
            millis_between(ts, earlier_ts),
        )
        assert collect_sorted(result_df) == [
            (datetime(2025, 3, 30, 2), dst_gap_time, 3_600_001, -3_600_001)
        ]
