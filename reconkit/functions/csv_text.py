"""Parse CSV lines with an unknown number of columns.

``from_csv`` needs a fixed schema and silently repairs stray quotes, so it cannot validate input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from reconkit.functions.text_values import is_full_match

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed or stray quote."""
    terminated = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(terminated, f"(?:(?:{_FIELD_PATTERN}),)++"),
        transform(raw_fields, _unquote),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, indicating a multiline record."""
    quoted = r'"(?:[^"]++|"")*+'
    return line.contains('"') & is_full_match(
        line, f'(?:(?:{quoted}"|(?!"))[^,]*+,)*+{quoted}'
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
