"""Strict rendering of `{key}` and `{key:,.2f}` placeholders from an array of facts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.lists import find_first_entry, let
from tallyhouse.functions.numbers import format_decimal, is_plain_decimal

_PLACEHOLDER_PATTERN = r"\{([A-Za-z_][A-Za-z0-9_]*+)(?::,\.([0-9])f)?\}"
_TOKEN_PATTERN = rf"[^{{}}]++|\{{\{{|\}}\}}|{_PLACEHOLDER_PATTERN}|[{{}}]"


def fill_template(template: Column, facts: Column) -> Column:
    """Render a template from an array of (key, value) structs, using the last value for duplicate keys.

    Returns a struct of `text` and `fault`. The template is tokenized once, so substituted values are
    never rescanned. Doubled braces produce a literal brace. A template that is null or has no `{` is
    returned unchanged. On error, `text` is null and `fault` holds the leftmost error: `bad_syntax` for a stray
    brace, `unknown_fact` for a missing or null fact, or `not_a_number` for a number format on a non-numeric value.
    """

    def render_tokens(reversed_facts: Column) -> Column:
        tokens = F.regexp_extract_all(template, F.lit(_TOKEN_PATTERN), 0)
        return F.transform(tokens, lambda token: _render_token(token, reversed_facts))

    def concat_tokens(tokens: Column) -> Column:
        first_error = F.get(F.array_compact(tokens["fault"]), 0)
        return _render_result(
            F.when(first_error.isNull(), F.array_join(tokens["text"], "")), first_error
        )

    rendered = let(let(F.reverse(facts), render_tokens), concat_tokens)
    return F.when(template.contains("{"), rendered).otherwise(_text(template))


def _render_token(token: Column, facts: Column) -> Column:
    scale = F.regexp_extract(token, _PLACEHOLDER_PATTERN, 2)

    def format_fact(fact: Column) -> Column:
        return (
            F.when(fact.isNull(), _error_result("unknown_fact"))
            .when(scale == "", _text(fact))
            .when(
                is_plain_decimal(fact),
                _text(let(scale.cast("int"), lambda n: format_decimal(fact, n))),
            )
            .otherwise(_error_result("not_a_number"))
        )

    first_char = F.left(token, F.lit(1))
    return (
        F.when(~first_char.isin("{", "}"), _text(token))
        .when(token.isin("{{", "}}"), _text(first_char))
        .when(token == first_char, _error_result("bad_syntax"))
        .otherwise(
            let(
                find_first_entry(
                    facts, "key", F.regexp_extract(token, _PLACEHOLDER_PATTERN, 1)
                )["value"],
                format_fact,
            )
        )
    )


def _render_result(text: Column, error_code: Column) -> Column:
    return F.struct(
        text.cast("string").alias("text"), error_code.cast("string").alias("fault")
    )


def _text(text: Column) -> Column:
    return _render_result(text, F.lit(None))


def _error_result(error_code: str) -> Column:
    return _render_result(F.lit(None), F.lit(error_code))
