import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.collation import (
    case_insensitive_columns,
    collate_columns,
    collate_case_insensitive,
)
from tallyhouse.functions.compare import differs
from tests.support import evaluate_column_function, create_df


@pytest.mark.parametrize(
    ("old", "new", "changed"),
    [
        ("cast(null AS int)", "cast(null AS int)", False),
        ("cast(null AS int)", "1", True),
        ("double('NaN')", "double('NaN')", False),
        ("array(double('-0.0'))", "array(0D)", False),
        ("'a'", "'a '", True),
        ("array('a', 'b')", "array('b', 'a')", True),
        ("'a' COLLATE UNICODE_CI", "'A' COLLATE UNICODE_CI", True),
        (
            "array(named_struct('s', 'a' COLLATE UNICODE_CI))",
            "array(named_struct('s', 'A' COLLATE UNICODE_CI))",
            True,
        ),
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", False),
        ("map('a', map('b', 1))", "map('a', map('b', 2))", True),
        (
            """parse_json('{"a": 1, "b": 2}')""",
            """parse_json('{"b": 2, "a": 1}')""",
            False,
        ),
        ("""parse_json('{"a": 1}')""", """parse_json('{"a": "1"}')""", True),
    ],
)
def test_differs_detects_value_changes(spark, old, new, changed):
    df = spark.sql(
        f"SELECT named_struct('value', {old}) AS old, named_struct('value', {new}) AS new"
    )
    [field] = df.schema["old"].dataType
    assert df.select(differs(F.col("old"), F.col("new"), field)).first()[0] is changed


def test_collation_ignores_case_but_not_accents_or_whitespace(spark):
    texts = ["GRÜßE", "grüße", "GRÜSSE", "gruße", "grüße ", None]
    matches = evaluate_column_function(
        spark, lambda text: collate_case_insensitive(text) == "Grüße", "string", texts
    )
    assert matches == [True, True, False, False, False, None]


def test_collate_columns_affects_only_selected_columns(spark):
    df = collate_columns(create_df(spark, "name string, city string"), ["city"])
    assert case_insensitive_columns(df.schema) == {"city"}


def test_collate_columns_reports_all_invalid_columns_in_one_error(spark):
    with pytest.raises(ValueError, match="id is not text; town is unknown"):
        collate_columns(create_df(spark, "id int, city string"), ["id", "city", "town"])
