"""Strict parsing of JSON objects in string columns.

By default, ``from_json`` ignores content after the first value and returns partial results for
malformed documents. This module wraps the text in a two-element array ending with a sentinel. The
parser reaches the sentinel without error only if the text is exactly one well-formed value.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from reconkit.functions.conditions import first_matching_label

# The key is random so that crafted input cannot close the wrapper array and reopen it.
_SENTINEL_KEY = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# 12 and "12" are identical when parsed as strings. A prefix on every string distinguishes them.
_STRING_MARKER = "s"
_NUMBER_MARKER = "n"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches the start of a number that the parser would convert to a double or strip of its sign.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# The parser's key length limit is not configurable; this value is well below it.
_MAX_KEY_LENGTH = 10_000


def extract_object_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a struct of strings; null if not a JSON object.

    Strings are unescaped. Other values are returned as compact JSON, with numbers preserved exactly
    as written. For duplicate keys, the last value is used.
    """

    def restore_fields(marked: Column) -> Column:
        values = [
            _restore_marked_value(marked[_STRING_MARKER + name]).alias(name)
            for name in names
        ]
        return when(marked.isNotNull(), struct(*values))

    marked_names = [_STRING_MARKER + name for name in names]
    marked = _parse_fields(_quote_numbers(_mark_strings(text)), marked_names)
    lossless = transform(array(marked), restore_fields)[0]
    return when(text.rlike(_LOSSY_NUMBER_PATTERN), lossless).otherwise(
        _parse_fields(text, names)
    )


def extract_string_field(text: Column, name: str) -> Column:
    """Extract a top-level field, or return null if it is not a string."""
    may_contain_key = text.contains(name) | text.contains("\\")
    marked_name = _STRING_MARKER + name
    value = _parse_fields(_mark_strings(when(may_contain_key, text)), [marked_name])[
        marked_name
    ]
    return when(value.startswith(_STRING_MARKER), _strip_marker(value))


def extract_key_types(text: Column) -> Column:
    """Return each top-level ``key_name`` and ``json_type`` in order, including duplicate keys."""
    entries = _parse_object(_mark_strings(text), MapType(StringType(), StringType()))
    return transform(
        map_entries(entries),
        lambda entry: struct(
            _strip_marker(entry["key"]).alias("key_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        ),
    )


def _parse_fields(text: Column, names: Sequence[str]) -> Column:
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, _SENTINEL_KEY)]
    )
    return _parse_object(
        _blank_long_keys(text), schema, lambda row: row.dropFields(_SENTINEL_KEY)
    )


def _parse_object(
    text: Column,
    data_type: DataType,
    postprocess: Callable[[Column], Column] = lambda value: value,
) -> Column:
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(data_type))
        .add("damage", StringType())
    )

    def unwrap_document(parsed: Column) -> Column:
        has_sentinel = get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY].isNotNull()
        is_valid = has_sentinel & parsed["damage"].isNull()
        return when(is_valid, postprocess(get(parsed[_SENTINEL_KEY], 0)))

    # Bind the parsed value to a lambda argument so it is evaluated once for all three uses.
    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_document
    )[0]


def _blank_long_keys(text: Column) -> Column:
    """Blank out well-formed keys that are too long to parse and therefore cannot be requested."""
    char_pattern = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
    long_key = rf'"{char_pattern}{{{_MAX_KEY_LENGTH},}}+"(?=\s*+:)'
    sanitised = regexp_replace(
        text,
        rf'(?s)\G((?:(?!{long_key})"{_STRING_CONTENT_PATTERN}"|[^"]++)*+){long_key}',
        '$1""',
    )
    return when(octet_length(text) > _MAX_KEY_LENGTH, sanitised).otherwise(text)


def _mark_strings(text: Column) -> Column:
    return regexp_replace(
        text, f'(?s)"({_STRING_CONTENT_PATTERN}"?)', f'"{_STRING_MARKER}$1'
    )


def _quote_numbers(text: Column) -> Column:
    """Convert each number to a marked string, skipping over existing string literals."""
    number_value = rf'(?s)\G((?:"{_STRING_CONTENT_PATTERN}"|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    return regexp_replace(text, number_value, f'$1"{_NUMBER_MARKER}$2"')


def _restore_marked_value(value: Column) -> Column:
    """Remove type markers and added quotes from a parsed value, at any nesting depth."""
    pattern = (
        f'"{_NUMBER_MARKER}([^"]*+)"|("){_STRING_MARKER}({_STRING_CONTENT_PATTERN}")'
    )
    is_scalar = value.startswith(_STRING_MARKER) | value.startswith(_NUMBER_MARKER)
    return when(is_scalar, _strip_marker(value)).otherwise(
        regexp_replace(value, pattern, "$1$2$3")
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))


def _infer_json_type(marked_value: Column) -> Column:
    return first_matching_label(
        null=marked_value.isNull(),
        string=marked_value.startswith(_STRING_MARKER),
        object=marked_value.startswith("{"),
        array=marked_value.startswith("["),
        boolean=marked_value.isin("true", "false"),
        otherwise="number",
    )
