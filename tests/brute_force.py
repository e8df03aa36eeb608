"""Pure Python reference implementations, shared across tests, for expected results not expressed in SQL."""

import re
from collections.abc import Mapping
from decimal import Decimal

_TEMPLATE_TOKEN_PATTERN = re.compile(
    r"\{\{|\}\}|\{(?P<key>[A-Za-z_]\w*)(?::(?P<format>,\.\df))?\}|[{}]", re.ASCII
)


def reference_fill_template(
    template: str | None, facts: Mapping[str, str | None]
) -> tuple[str | None, str | None]:
    """Render a template, returning `(text, None)` on success or `(None, first_error)` on failure."""
    errors = []

    def render_token(match: re.Match) -> str:
        value = facts.get(match["key"])
        if match[0] in ("{{", "}}"):
            return match[0][0]
        if match["key"] is None:
            errors.append("bad_syntax")
        elif value is None:
            errors.append("unknown_fact")
        elif match["format"] is None:
            return value
        elif re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            return format(Decimal(value), match["format"])
        else:
            errors.append("not_a_number")
        return ""

    text = (
        _TEMPLATE_TOKEN_PATTERN.sub(render_token, template)
        if template and "{" in template
        else template
    )
    return (None, errors[0]) if errors else (text, None)
