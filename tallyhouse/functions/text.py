"""Text wrapping, escaping and token replacement."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separators U+001C to U+001F.
_SPACE = r"[\s\x1c-\x1f]"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    # Skip single spaces, by far the most common case, to avoid unnecessary replacements.
    whitespace_pattern = f"(?U){_SPACE}(?:{_SPACE}++|(?<! ))"
    return F.trim(F.regexp_replace(text, whitespace_pattern, " "))


def wrap_text(text: Column, width: int) -> Column:
    """Greedily wrap text into an array of lines of up to `width` code points.

    A longer word gets its own line and is never split. Null or whitespace-only text returns an empty array.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    line_pattern = rf"(?s)[^ ].{{0,{width - 1}}}(?![^ ])|[^ ]++"
    normalized = normalize_whitespace(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(normalized, F.lit(line_pattern), 0)


def escape_text(text: Column) -> Column:
    """Escape text for use as markup content. Existing entities are escaped again."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def escape_attribute(text: Column) -> Column:
    """Escape text for use in a double-quoted attribute."""
    return F.replace(escape_text(text), F.lit('"'), F.lit("&quot;"))


def replace_tokens(text: Column, tokens: Column) -> Column:
    """Replace `__KEY__` with its value for each (key, value) struct in `tokens`, in order.

    A value can therefore reference a later token in the array, but not an earlier one.
    """

    def replace_token(acc: Column, token: Column) -> Column:
        return F.replace(
            acc,
            F.concat(F.lit("__"), F.upper(token["key"]), F.lit("__")),
            token["value"],
        )

    return F.aggregate(tokens, text, replace_token)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
