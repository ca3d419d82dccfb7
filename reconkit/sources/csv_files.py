"""Lossless reading and writing of CSV with a header row and quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from reconkit.functions.csv_text import has_unclosed_quote
from reconkit.sources.columns import require_columns

# Corrupt record column for ``read_records``: the raw text of records with the wrong field count.
BAD_RECORD = "bad_record"

# Spark's default escape character is a backslash, which misaligns columns that contain JSON.
_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# With column pruning enabled, the parser would not detect records with the wrong field count.
_STRICT_PARSE_OPTIONS = {"mode": "FAILFAST", "columnPruning": "false"}

# An unquoted empty field is always null. Setting nullValue to a sentinel that never occurs in the
# data preserves quoted empty fields as empty strings.
READ_OPTIONS = {
    **_DIALECT,
    **_STRICT_PARSE_OPTIONS,
    "nullValue": "reconkit:no-such-value",
    "enforceSchema": "false",
}

READ_BACK_OPTIONS = {**READ_OPTIONS, **WRITE_OPTIONS, "multiLine": "true"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    single_line: bool = False,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header.

    With a ``schema``, columns are matched by header name regardless of order and case, and a wrong
    field count or a value that cannot be cast fails the job. Without one, all columns are strings
    unless ``infer_types`` is set, which requires an extra pass. ``single_line`` skips the scan for
    line breaks in quoted fields; any multiline record then fails the job.
    """
    multi_line = not single_line and has_quoted_line_breaks(spark, path)
    if schema is None:
        reader = spark.read.options(**_DIALECT, **_STRICT_PARSE_OPTIONS)
        return reader.csv(path, inferSchema=infer_types, multiLine=multi_line)
    raw_schema = read_text_schema(spark, path, schema, optional)
    raw_df = (
        spark.read.schema(raw_schema)
        .options(**READ_OPTIONS)
        .csv(path, multiLine=multi_line)
    )
    return cast_to_schema(raw_df, schema)


def read_records(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read all columns as strings in permissive mode, adding the ``BAD_RECORD`` column."""
    reader = spark.read.schema(_string_schema([*read_header(spark, path), BAD_RECORD]))
    return reader.options(**READ_OPTIONS).csv(
        path,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=BAD_RECORD,
        multiLine=not single_line and has_quoted_line_breaks(spark, path),
    )


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any record spans multiple lines. If none does, the files are splittable.

    Scans the raw lines in parallel and stops at the first match.
    """
    return not spark.read.text(path).filter(has_unclosed_quote(col("value"))).isEmpty()


def read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_DIALECT).csv(path).columns


def read_text_schema(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> StructType:
    """Check the header for required columns and return it as an all-string schema."""
    header = [name.lower() for name in read_header(spark, path)]
    require_columns(path, header, schema, optional)
    return _string_schema(header)


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the declared columns. Empty strings become null in non-string columns."""

    def cast_field(field: StructField) -> Column:
        raw, data_type = col(field.name), field.dataType
        error_message = concat(lit(f"MALFORMED_RECORD: {field.name} cannot be "), raw)
        return when(
            raw != "", coalesce(raw.try_cast(data_type), raise_error(error_message))
        )

    fields = (field for field in schema if field.name in raw_df.columns)
    casts = {
        field.name: cast_field(field)
        for field in fields
        if field.dataType != StringType()
    }
    return raw_df.withColumns(casts).to(schema)


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
