import html
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.query_text import case_wrapped_columns, query_shape
from tallyhouse.functions.text import (
    escape_attribute,
    escape_text,
    replace_tokens,
    wrap_text,
)
from tests.support import evaluate_column_function

WHITE_SPACE = [char for char in map(chr, range(0x3001)) if char.isspace()]
TEXTS = st.lists(
    st.text(st.sampled_from([*"aaab&<>\"'🙂\u200b" * 6, *WHITE_SPACE]), max_size=60),
    min_size=30,
)


@given(TEXTS, st.integers(1, 12))
def test_wrap_text_is_greedy_and_does_not_break_words(spark, texts, width):
    expected = [
        textwrap.wrap(" ".join(text.split()), width, break_long_words=False)
        for text in texts
    ]
    assert (
        evaluate_column_function(
            spark, lambda text: wrap_text(text, width), "string", texts
        )
        == expected
    )


def test_wrap_text_does_not_truncate_long_input(spark):
    text = " ".join(["word"] * 200_000 + ["x" * 100_000, "end"])
    [lines] = evaluate_column_function(
        spark, lambda text: wrap_text(text, 104), "string", [text]
    )
    assert " ".join(lines) == text


def test_wrap_text_returns_no_lines_for_null_or_blank_input(spark):
    assert (
        evaluate_column_function(
            spark,
            lambda text: wrap_text(text, 5),
            "string",
            [None, "", "".join(WHITE_SPACE)],
        )
        == [[]] * 3
    )


def test_wrap_text_rejects_zero_width(spark):
    with pytest.raises(ValueError, match="at least 1"):
        wrap_text(F.lit("a"), 0)


@given(TEXTS)
def test_escape_attribute_round_trips(spark, texts):
    escaped = evaluate_column_function(spark, escape_attribute, "string", texts)
    assert [html.unescape(text) for text in escaped] == texts
    assert not set("".join(escaped)) & set('<>"')


def test_escape_text_preserves_quotes_and_escapes_existing_entities(spark):
    assert evaluate_column_function(
        spark, escape_text, "string", ['"it\'s" &amp;', None]
    ) == ['"it\'s" &amp;amp;', None]


def test_replace_tokens_expands_only_later_tokens_within_values(spark):
    tokens = F.expr(
        "map_entries(map('edge', '1px __BG__', 'bg', '$0 __EDGE__ __BG__'))"
    )
    replaced = evaluate_column_function(
        spark,
        lambda text: replace_tokens(text, tokens),
        "string",
        ["__EDGE__|__bg__|__X__", None],
    )
    assert replaced == ["1px $0 __EDGE__ __BG__|__bg__|__X__", None]


def test_case_wrapped_columns_returns_distinct_unqualified_names(spark):
    queries = [
        "UPPER(t.Email) = lower ( email ) OR Lower(a.b.city)",
        "my_upper(a), upper(b + 1), upper(c.)",
    ]
    assert evaluate_column_function(spark, case_wrapped_columns, "string", queries) == [
        ["email", "city"],
        [],
    ]


def test_query_shape_replaces_literals_with_placeholders(spark):
    assert evaluate_column_function(
        spark, query_shape, "string", ["t12 = 'a 1' AND b = 3.5 'open 7"]
    ) == ["t? = ? AND b = ?.? 'open ?"]
