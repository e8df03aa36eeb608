from decimal import Decimal

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.lists import overlay_pairs
from tallyhouse.functions.numbers import format_decimal
from tallyhouse.functions.templates import fill_template
from tests.brute_force import reference_fill_template
from tests.support import evaluate_column_function

FACTS = {"a": "{b}", "b": "2.5", "big": "-1234567.895", "blank": "", "none": None}
VALID_FRAGMENTS = [
    "x ",
    "\n",
    "{{",
    "}}",
    "{a}",
    "{b}",
    "{blank}",
    "{b:,.0f}",
    "{big:,.2f}",
] * 4
INVALID_FRAGMENTS = [
    "{",
    "}",
    "{}",
    "{0}",
    "{none}",
    "{B}",
    "{a:,.1f}",
    "{b:,.10f}",
    "{b!r}",
    "{é}",
]
TEMPLATES = st.lists(
    st.sampled_from(VALID_FRAGMENTS + INVALID_FRAGMENTS), max_size=6
).map("".join)
NUMBERS = st.from_regex(r"-?[0-9]{1,45}(\.[0459]{1,12})?", fullmatch=True)


@given(st.lists(TEMPLATES, min_size=40))
@example([None, "", "a } b }}", "{a} {b}", "{{{b}}}"])
def test_fill_template_renders_in_one_pass_or_reports_first_error(spark, templates):
    facts = F.map_entries(
        F.create_map(*[F.lit(part) for pair in FACTS.items() for part in pair])
    )
    results = evaluate_column_function(
        spark, lambda template: fill_template(template, facts), "string", templates
    )
    assert results == [
        reference_fill_template(template, FACTS) for template in templates
    ]


@given(st.lists(NUMBERS, min_size=30), st.integers(0, 9))
@example(["0.5", "1.5", "2.5", "2.5000001", "-0.4", "999.5", "000", "9" * 60 + ".9"], 0)
def test_format_decimal_rounds_half_to_even_at_arbitrary_precision(
    spark, numbers, places
):
    formatted = evaluate_column_function(
        spark, lambda number: format_decimal(number, F.lit(places)), "string", numbers
    )
    assert formatted == [f"{Decimal(number):,.{places}f}" for number in numbers]


@given(
    st.lists(
        st.lists(
            st.tuples(st.sampled_from("abA"), st.none() | st.text("xy", max_size=2))
        ),
        min_size=20,
    )
)
def test_overlay_pairs_matches_dict_semantics(spark, pair_lists):
    overlaid = evaluate_column_function(
        spark, overlay_pairs, "array<struct<key: string, value: string>>", pair_lists
    )
    assert overlaid == [list(dict(pairs).items()) for pairs in pair_lists]
