"""Formatting for numeric strings. Operating directly on the digits preserves arbitrary precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.lists import let


def is_plain_decimal(text: Column) -> Column:
    """Return whether `text` consists of an optional minus sign, digits and an optional fractional part."""
    return text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")


def format_decimal(number: Column, scale: Column) -> Column:
    """Format a plain decimal with comma thousands separators, rounding half-even to `scale` places and keeping the sign."""
    fraction = F.regexp_extract(number, r"\.([0-9]+)", 1)
    truncated = F.concat(
        F.lit("0"), F.regexp_extract(number, "[0-9]+", 0), F.rpad(fraction, scale, "0")
    )
    remainder = F.rtrim(F.substr(fraction, scale + 1), F.lit("0"))

    def round_half_even(digits: Column) -> Column:
        should_round_up = (remainder > "5") | (
            (remainder == "5") & digits.rlike(r"[13579]\z")
        )
        return F.when(should_round_up, _increment_digits(digits)).otherwise(digits)

    def add_separators(digits: Column) -> Column:
        integer_part = F.regexp_replace(
            F.left(digits, F.length(digits) - scale), r"\A0+(?=.)", ""
        )
        grouped = F.reverse(
            F.regexp_replace(F.reverse(integer_part), "(...)(?=.)", "$1,")
        )
        return F.concat_ws(".", grouped, F.when(scale > 0, F.right(digits, scale)))

    return F.concat(
        F.regexp_extract(number, r"\A-", 0),
        let(let(truncated, round_half_even), add_separators),
    )


def _increment_digits(digits: Column) -> Column:
    """Add one to a digit string, preserving its length. `digits` must have a leading zero for the carry."""
    prefix = F.rtrim(digits, F.lit("9"))
    incremented_digit = F.translate(F.right(prefix, F.lit(1)), "012345678", "123456789")
    return F.rpad(
        F.overlay(prefix, incremented_digit, F.length(prefix)), F.length(digits), "0"
    )
