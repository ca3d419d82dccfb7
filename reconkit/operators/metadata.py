"""Extract columns from JSON strings. Malformed JSON never fails a job or drops a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    element_at,
    inline,
    reverse,
    size,
    transform,
    when,
)

from reconkit.functions.conditions import first_matching_label
from reconkit.functions.json_text import extract_key_types, extract_object_fields
from reconkit.operators.shaping import with_column_computed_once

QUALITY_FLAG_COL = "data_quality_flag"


def flatten_json(df: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Replace ``json_col`` with one string column for each of the top-level ``fields``."""
    col_index = df.columns.index(json_col)
    field_cols = [col(json_col)[name].alias(name) for name in fields]
    parsed_df = with_column_computed_once(
        df, json_col, extract_object_fields(col(json_col), fields)
    )
    return parsed_df.select(
        *df.columns[:col_index], *field_cols, *df.columns[col_index + 1 :]
    )


def flag_missing(df: DataFrame, field: str) -> DataFrame:
    """Add ``data_quality_flag``: MISSING_<FIELD> where ``field`` is null, else OK."""
    return df.withColumn(
        QUALITY_FLAG_COL,
        when(col(field).isNull(), _missing_field_label(field)).otherwise("OK"),
    )


def flagged(df: DataFrame) -> DataFrame:
    return df.filter(col(QUALITY_FLAG_COL) != "OK")


def find_rows_missing_field(df: DataFrame, json_col: str, field: str) -> DataFrame:
    """Return the rows whose JSON has no value for ``field``, with the raw JSON and a ``reason``."""
    raw_json = col(json_col)
    parsed_json = col("_parsed")
    reason = first_matching_label(
        NO_METADATA=raw_json.isNull() | (raw_json == ""),
        MALFORMED=parsed_json.isNull(),
        otherwise=_missing_field_label(field),
    )
    return (
        with_column_computed_once(
            df, "_parsed", extract_object_fields(raw_json, [field])
        )
        .filter(parsed_json[field].isNull())
        .select(*df.columns, reason.alias("reason"))
    )


def profile_json_keys(
    df: DataFrame, json_col: str, timestamp_col: str, declared_keys: Sequence[str]
) -> DataFrame:
    """Report the row count and first and last seen times per top-level JSON key and value type."""
    return (
        with_column_computed_once(df, "_entries", extract_key_types(col(json_col)))
        .select(timestamp_col, inline(_keep_last_entry_per_key(col("_entries"))))
        .groupBy("key_name", "json_type")
        .agg(
            count("*").alias("row_count"),
            F.min(timestamp_col).alias("first_seen"),
            F.max(timestamp_col).alias("last_seen"),
        )
        .withColumn("is_declared", col("key_name").isin(*declared_keys))
    )


def _keep_last_entry_per_key(entries: Column) -> Column:
    keys = array_distinct(entries["key_name"])

    def get_last_entry(key: Column) -> Column:
        position_from_end = array_position(reverse(entries["key_name"]), key)
        return element_at(entries, -position_from_end.cast("int"))

    return when(size(keys) < size(entries), transform(keys, get_last_entry)).otherwise(
        entries
    )


def _missing_field_label(field: str) -> str:
    return f"MISSING_{field.upper()}"
