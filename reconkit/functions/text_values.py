"""Parse untrusted strings into typed values, and format values as strings.

Spark's casts are too permissive for migrations: they accept ``2023`` as a date and ``NaN`` as a
number. Each parser here validates the format first and returns null if it does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    lpad,
    substring,
    substring_index,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from reconkit.functions.money import MONEY_TYPE

MONTHS = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]

_UNSIGNED_NUMBER_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_GROUPED_NUMBER_PATTERN = r"\d{1,3}(?:,\d{3})++(?:\.\d*+)?"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_not_blank(text: Column) -> Column:
    """Return false for null, empty and space-only strings."""
    return text.isNotNull() & (trim(text) != "")


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast text that strictly matches the format of ``data_type``. The input is not trimmed."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegerType):
        # Range-check first: Spark catches an exception per overflowing cast, such as every long id.
        long_value = parse_strict(text, LongType())
        return when(long_value.between(-(2**31), 2**31 - 1), long_value.cast(data_type))
    return when(
        is_full_match(text, _get_type_pattern(data_type)), text.try_cast(data_type)
    )


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return r"[+-]?\d++"
        case DecimalType(scale=scale):
            return rf"[+-]?\d++(?:\.\d{{0,{scale}}})?"
        case DoubleType():
            return f"[+-]?{_UNSIGNED_NUMBER_PATTERN}"
        case DateType():
            return _ISO_DATE_PATTERN
        case TimestampNTZType():
            return f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}"
        case BooleanType():
            return "(?i)true|false"
    raise TypeError(f"cannot read {data_type.simpleString()} from text")


def read_amount(text: Column) -> Column:
    """Parse a monetary amount, allowing padding and exponents; null if invalid or out of range."""
    trimmed = trim(text)
    magnitude = F.abs(trimmed.try_cast("double"))
    # Check the magnitude first: casting a value like 1e-999999999 to decimal takes hours.
    amount = when(magnitude < 0.001, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, trimmed.try_cast(MONEY_TYPE)
    )
    return when(is_full_match(trimmed, f"[+-]?{_UNSIGNED_NUMBER_PATTERN}"), amount)


def normalise_number_text(text: Column) -> Column:
    """Normalise accounting formats such as ``1,250.00`` and ``(75.10)`` for ``read_amount``."""
    trimmed = trim(text)
    accounting_pattern = rf"[+-]?{_GROUPED_NUMBER_PATTERN}|\((?:{_GROUPED_NUMBER_PATTERN}|{_UNSIGNED_NUMBER_PATTERN})\)"
    return when(
        is_full_match(trimmed, accounting_pattern), translate(trimmed, "(,)", "-")
    ).otherwise(text)


def normalise_date_text(text: Column) -> Column:
    """Rewrite ``31/10/2023`` and ``31-OCT-2023`` as ``2023-10-31``; other text is only trimmed."""
    trimmed = trim(text)
    day = substring(trimmed, 1, 2)
    year = substring(trimmed, -4, 4)
    month_no = array_position(lit(MONTHS), upper(substring(trimmed, 4, 3)))
    return (
        when(
            is_full_match(trimmed, r"\d\d/\d\d/\d{4}"),
            concat_ws("-", year, substring(trimmed, 4, 2), day),
        )
        .when(
            is_full_match(trimmed, r"\d\d-[A-Za-z]{3}-\d{4}"),
            concat_ws("-", year, lpad(month_no.cast("string"), 2, "0"), day),
        )
        .otherwise(trimmed)
    )


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value for reports: plain digits, ISO dates, and timestamps truncated to seconds."""
    text = value.cast("string")
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return substring_index(text, ".", 1)
    return text
