"""Parse and audit delivered CSV files, stored as a table with one row per line.

Each file has its own header on line 1. Lines are joined to their file's header rather than
collected per file, so even a very large file is processed in parallel across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnull,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    sort_array,
    split,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from reconkit.functions.conditions import all_not_null, first_matching_label
from reconkit.functions.csv_text import split_fields
from reconkit.functions.text_values import parse_strict
from reconkit.operators.dedupe import keep_last
from reconkit.operators.joins import semi_join, salted_lookup
from reconkit.operators.ordering import with_lag_and_lead
from reconkit.operators.shaping import with_column_computed_once
from reconkit.operators.skew import repartition_if_few_files
from reconkit.scratch import materialize

FILE_KEYS = ["file_id"]

# Inferable types, narrowest first, each with the types it can be widened to.
_INFERRED_TYPES = {
    "int": (IntegerType(), ["bigint", "double"]),
    "bigint": (LongType(), ["double"]),
    "double": (DoubleType(), []),
    "date": (DateType(), ["timestamp"]),
    "timestamp": (TimestampNTZType(), []),
    "boolean": (BooleanType(), []),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(_INFERRED_TYPES)}


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse every record against ``schema``, setting ``reason`` for those that fail validation.

    Header names are matched case-insensitively. Missing columns and empty fields become null.
    """
    header_names = col("names")
    positions = array(
        [
            array_position(header_names, name.lower()).cast("int")
            for name in schema.names
        ]
    )
    layouts = materialize(
        lines.filter(_is_header())
        .select(*FILE_KEYS, split_fields(lower("line_text")).alias("names"))
        .select(
            *FILE_KEYS,
            array_size(header_names).alias("width"),
            positions.alias("places"),
        )
    )
    raw_values = {
        f"_{name}": nullif(get("fields", col("places")[index] - 1), lit(""))
        for index, name in enumerate(schema.names)
    }
    parsed_values, parse_errors = {}, {}
    for field, raw_value in zip(schema, map(col, raw_values)):
        parsed_values[field.name] = parse_strict(raw_value, field.dataType)
        if not isinstance(field.dataType, StringType):
            parse_errors[f"INVALID_{field.name.upper()}"] = (
                raw_value.isNotNull() & isnull(field.name)
            )
    reason = first_matching_label(
        NO_HEADER=isnull("places"),
        BAD_QUOTE_IN_HEADER=isnull("width"),
        BAD_QUOTE=isnull("fields"),
        FIELD_COUNT=size("fields") != col("width"),
        **parse_errors,
    )
    records = (
        _split_records(lines, layouts, "left")
        .withColumns(raw_values)
        .withColumns(parsed_values)
    )
    return records.select(*lines.columns, *schema.names, reason.alias("reason"))


def audit_headers(lines: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Report each file's missing and extra header columns, data line count and ``verdict``."""
    header_names = col("names")
    expected_names = lit(list(expected_cols))
    headers = lines.filter(_is_header() & (col("line_text") != "")).select(
        *FILE_KEYS, split(lower("line_text"), ",").alias("names")
    )
    extra_names = F.filter(header_names, lambda name: ~name.isin(*expected_cols))
    verdict = first_matching_label(
        NO_HEADER=size(header_names) == 0,
        OK=header_names == expected_names,
        REORDERED=sort_array(header_names) == sort_array(expected_names),
        otherwise="DRIFTED",
    )
    return (
        lines.groupBy(*FILE_KEYS)
        .agg(count_if(_is_record()).alias("data_lines"))
        .join(headers, FILE_KEYS, "left")
        .withColumn("names", coalesce(header_names, array()))
        .select(
            *FILE_KEYS,
            array_join(array_except(expected_names, header_names), ",").alias(
                "missing_columns"
            ),
            concat_ws(",", extra_names).alias("extra_columns"),
            "data_lines",
            verdict.alias("verdict"),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values in each column of each file.

    Each value yields a bitmask of compatible types, and the masks are ANDed per column.
    """
    headers = materialize(
        lines.filter(_is_header() & (col("line_text") != ""))
        .select(*FILE_KEYS, split_fields(col("line_text")).alias("names"))
        .filter(all_not_null("names"))
    )
    column_counts = headers.select(*FILE_KEYS, size("names").alias("width"))
    column_stats = (
        _split_records(lines, column_counts, "inner")
        .filter(size("fields") == col("width"))
        .select(*FILE_KEYS, posexplode("fields").alias("place", "value"))
        .filter(col("value") != "")
        .withColumn("fits", _compatible_type_mask(col("value")))
        .groupBy(*FILE_KEYS, "place")
        .agg(count("*").alias("filled_values"), bit_and("fits").alias("fits"))
    )
    type_conditions = {
        name: col("fits").bitwiseAND(bit) != 0 for name, bit in _TYPE_BITS.items()
    }
    return (
        headers.select(*FILE_KEYS, posexplode("names").alias("place", "column_name"))
        .join(column_stats, [*FILE_KEYS, "place"], "left")
        .select(
            *FILE_KEYS,
            (col("place") + 1).alias("column_no"),
            "column_name",
            zeroifnull("filled_values").alias("filled_values"),
            first_matching_label(**type_conditions, otherwise="string").alias(
                "inferred_type"
            ),
        )
    )


def _compatible_type_mask(value: Column) -> Column:
    candidate_masks = [
        when(
            parse_strict(value, data_type).isNotNull(),
            sum(_TYPE_BITS[n] for n in (name, *wider_types)),
        )
        for name, (data_type, wider_types) in _INFERRED_TYPES.items()
    ]
    return coalesce(*candidate_masks, lit(0))


def compare_deliveries(lines: DataFrame) -> DataFrame:
    """Label each delivery FIRST, IDENTICAL or CHANGED against the previous one of the same name.

    A delivery can only be identical to the previous one if their line counts match, so only those
    pairs are compared line by line. The comparison uses the full text, not checksums.
    """
    deliveries = materialize(_summarise_deliveries(lines))
    history = with_lag_and_lead(
        deliveries, ["file_name"], ["delivered_at", *FILE_KEYS], ["line_count"]
    )
    history = materialize(
        history.withColumn("previous_file_id", col("previous.file_id"))
    )
    candidates = history.filter(col("line_count") == col("previous.line_count"))

    file_lines = lines.select(*FILE_KEYS, "line_no", "line_text")
    current_lines = salted_lookup(
        file_lines,
        candidates.select(*FILE_KEYS, "previous_file_id"),
        FILE_KEYS,
        "inner",
    )
    rekeyed_lines = file_lines.withColumnRenamed("file_id", "previous_file_id")
    previous_lines = semi_join(rekeyed_lines, candidates, ["previous_file_id"])
    match_counts = (
        current_lines.join(previous_lines, previous_lines.columns, "left_semi")
        .groupBy(*FILE_KEYS)
        .count()
    )
    verdict = first_matching_label(
        FIRST=isnull("previous_file_id"),
        IDENTICAL=col("count") == col("line_count"),
        otherwise="CHANGED",
    )
    return history.join(match_counts, FILE_KEYS, "left").select(
        *deliveries.columns,
        "previous_file_id",
        verdict.alias("verdict"),
        isnull("following").alias("is_latest"),
    )


def get_latest_deliveries(lines: DataFrame) -> DataFrame:
    """Return the lines of the latest delivery per file name, breaking ties by highest file id."""
    latest = keep_last(
        _summarise_deliveries(lines), ["file_name"], "delivered_at", FILE_KEYS
    )
    return salted_lookup(
        lines, materialize(latest.select(FILE_KEYS)), FILE_KEYS, "left_semi"
    )


def _summarise_deliveries(lines: DataFrame) -> DataFrame:
    """Summarise each file. Grouping by name first avoids sorting all lines for a string ``min``."""
    return (
        lines.groupBy(*FILE_KEYS, "file_name")
        .agg(
            F.min("delivered_at").alias("delivered_at"), count("*").alias("line_count")
        )
        .groupBy(*FILE_KEYS)
        .agg(
            F.min("file_name").alias("file_name"),
            F.min("delivered_at").alias("delivered_at"),
            F.sum("line_count").alias("line_count"),
        )
    )


def _is_header() -> Column:
    return col("line_no") == 1


def _is_record() -> Column:
    return ~_is_header() & (col("line_text") != "")


def _split_records(lines: DataFrame, file_metadata: DataFrame, how: str) -> DataFrame:
    """Join the data lines to their file's metadata and split each line into ``fields``."""
    records = salted_lookup(
        repartition_if_few_files(lines.filter(_is_record())),
        file_metadata,
        FILE_KEYS,
        how,
    )
    return with_column_computed_once(records, "fields", split_fields(col("line_text")))
