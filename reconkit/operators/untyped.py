"""Comparison of all-string tables with no declared types or keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    rtrim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, LongType, TimestampNTZType

from reconkit.functions.conditions import first_matching_label
from reconkit.functions.text_values import is_full_match, parse_strict
from reconkit.operators.joins import aggregate_both_sides
from reconkit.operators.shaping import labelled, union_all
from reconkit.operators.validation import TablePair

COLUMN = ["table_name", "column_name"]

# In order of precedence. Every bigint is also a decimal; other types overlap only with string.
_TYPES = ("bigint", "decimal", "date", "timestamp", "string")


def compare_values(pairs: Sequence[TablePair]) -> DataFrame:
    """Return the ``inferred_type`` and matched and unmatched value counts per table and column.

    Each table is read once. Types are inferred from the distinct values, so even a very frequent
    value is tested and shuffled once per task. The same pass counts both text and numeric matches,
    and the column's inferred type determines which count is reported.
    """
    # Identify columns by index, which is cheaper to hash, store and shuffle than two names.
    columns = [(pair.name, name) for pair in pairs for name in _all_column_names(pair)]
    source = union_all(
        _unpivot_columns(pair.source, pair.name, columns) for pair in pairs
    )
    target = union_all(
        _unpivot_columns(pair.target, pair.name, columns) for pair in pairs
    )
    counts = _restore_column_names(
        _aggregate_value_counts(
            aggregate_both_sides(source, target, ["column_no", "value"])
        ),
        columns,
    )
    # Ensure columns with no values still appear in the report.
    counts = counts.unionByName(
        union_all(map(_column_names_df, pairs)), allowMissingColumns=True
    )

    def all_types_between(min_type: str, max_type: str) -> Column:
        min_index = _TYPES.index(min_type)
        max_index = _TYPES.index(max_type)
        return (F.min("lowest_type") >= min_index) & (
            F.max("highest_type") <= max_index
        )

    type_checks = {
        "bigint": all_types_between("bigint", "bigint"),
        "decimal": all_types_between("bigint", "decimal"),
        "date": all_types_between("date", "date"),
        "timestamp": all_types_between("timestamp", "timestamp"),
    }
    source_count, target_count, text_matches, numeric_matches = (
        zeroifnull(F.sum(name))
        for name in ("source_rows", "target_rows", "same_text", "same_number")
    )
    matched_count = when(type_checks["decimal"], numeric_matches).otherwise(
        text_matches
    )
    return counts.groupBy(*COLUMN).agg(
        first_matching_label(**type_checks, otherwise="string").alias("inferred_type"),
        matched_count.alias("matched_values"),
        (source_count - matched_count).alias("only_in_source"),
        (target_count - matched_count).alias("only_in_target"),
    )


def _aggregate_value_counts(value_counts: DataFrame) -> DataFrame:
    """Aggregate value counts into groups with a type range and text and numeric match counts.

    A string with equal counts on both sides matches fully under any type. So only numbers with
    unequal counts are grouped by normalized value; the rest of each column forms a single group.
    """
    value = col("value")
    source_count = col("source_rows")
    target_count = col("target_rows")
    matched_count = least(source_count, target_count)
    is_number = col("type_no") <= _TYPES.index("decimal")
    normalized_number = when(
        is_number & (source_count != target_count), _normalize_number(value)
    )
    numeric_matches = when(isnotnull("number"), matched_count).otherwise(
        col("same_text")
    )
    return (
        value_counts.withColumn("type_no", _infer_type_index(value))
        .groupBy("column_no", normalized_number.alias("number"))
        .agg(
            F.min("type_no").alias("lowest_type"),
            F.max("type_no").alias("highest_type"),
            F.sum(source_count).alias("source_rows"),
            F.sum(target_count).alias("target_rows"),
            F.sum(matched_count).alias("same_text"),
        )
        .withColumn("same_number", numeric_matches)
    )


def _infer_type_index(value: Column) -> Column:
    """Return the index in ``_TYPES`` of the first matching type, or null for a null value."""
    type_checks = {
        "bigint": parse_strict(value, LongType()).isNotNull(),
        "decimal": is_full_match(value, r"[+-]?(?:\d++\.?+\d*+|\.\d++)"),
        "date": parse_strict(value, DateType()).isNotNull(),
        "timestamp": parse_strict(value, TimestampNTZType()).isNotNull(),
        "string": value.isNotNull(),
    }
    return coalesce(
        *(when(type_checks[name], index) for index, name in enumerate(_TYPES))
    )


def _unpivot_columns(
    df: DataFrame, table: str, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    column_indices = [columns.index((table, name)) for name in df.columns]
    exploded_df = df.select(posexplode(array("*")))
    return exploded_df.select(
        lit(column_indices)[col("pos")].alias("column_no"),
        nullif(col("col"), lit("")).alias("value"),
    )


def _restore_column_names(
    df: DataFrame, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Replace ``column_no`` with the corresponding table and column names."""
    tables = [table for table, _ in columns]
    names = [name for _, name in columns]
    column_index = col("column_no")
    labels = {
        "table_name": lit(tables)[column_index],
        "column_name": lit(names)[column_index],
    }
    return df.withColumns(labels).drop("column_no")


def _all_column_names(pair: TablePair) -> list[str]:
    return sorted({*pair.source.columns, *pair.target.columns})


def _column_names_df(pair: TablePair) -> DataFrame:
    names = explode(lit(_all_column_names(pair)))
    single_row_df = pair.source.sparkSession.range(1, numPartitions=1)
    return labelled(
        single_row_df.select(names.alias("column_name")), table_name=pair.name
    )


def _normalize_number(text: Column) -> Column:
    """Return a canonical form of a decimal string of any length, without redundant sign or zeros."""
    sign, integer_part, fractional_part = (
        regexp_extract(text, r"\+?(-?)0*+(\d*+)\.?(\d*+)", group) for group in (1, 2, 3)
    )
    digits = concat(integer_part, lit("."), rtrim(fractional_part, lit("0")))
    return when(digits == ".", "0").otherwise(concat(sign, digits))
