"""Jobs that ingest and audit delivered CSV files and extract data from the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from reconkit.background import background_actions
from reconkit.operators import extracts
from reconkit.schemas import TRADES
from reconkit.scratch import materialize, scratch_scope
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs


def load_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV lines into typed ``trades`` and write invalid lines to ``quarantine``.

    Column positions come from each file's header. A line is quarantined with its raw text and a
    reason if its file has no header, its quoting or field count is invalid, or a value is not in
    the standard format for its type. Values are not trimmed or coerced.
    """
    return _load_extract_lines(
        _read_extract_lines(spark, data_dir), Outputs(spark, output_dir)
    )


def load_latest_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the latest delivery of each file name, so resent files do not duplicate trades.

    Validation rules and outputs are the same as for ``load_extract_files``.
    """
    return _load_extract_lines(
        extracts.get_latest_deliveries(_read_extract_lines(spark, data_dir)),
        Outputs(spark, output_dir),
    )


def extract_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check file headers against the trade schema to detect schema drift before loading.

    Returns one row per file, with its missing and unexpected columns and a status: OK, REORDERED,
    DRIFTED or NO_HEADER. Column names are compared case-insensitively but are not trimmed.
    """
    return extracts.audit_headers(_read_extract_lines(spark, data_dir), TRADES.names)


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each column of each delivered file.

    Scans all values without sampling, so a single text value makes the column a string. Empty
    values and malformed lines are ignored.
    """
    return extracts.infer_types(_read_extract_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect redelivered files, so that no file is loaded twice.

    Returns one row per delivery: FIRST, or IDENTICAL or CHANGED based on a line-by-line comparison
    with the previous delivery of the same file name. ``is_latest`` marks the delivery to load.
    """
    return extracts.compare_deliveries(_read_extract_lines(spark, data_dir))


def quoted_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trades with embedded JSON to CSV and return the rows read back from the files.

    The round trip is lossless: quotes, commas and line breaks do not shift columns, and null stays
    distinct from the empty string.
    """
    json_trades = Inputs(spark, data_dir).table("trades_with_json")
    return Outputs(spark, output_dir).write_csv("trades_with_json", json_trades)


def trades_of_commodity(
    spark: SparkSession, data_dir: str, condition: str = "commodity = 'COPPER'"
) -> DataFrame:
    """Filter the source rows by a SQL ``condition``, which defaults to copper trades.

    Rows are returned unchanged, including duplicates.
    """
    return Inputs(spark, data_dir).source().filter(condition)


def _read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("extract_lines")


def _load_extract_lines(lines: DataFrame, outputs: Outputs) -> DataFrame:
    is_rejected = isnotnull("reason")
    with scratch_scope(), background_actions(lines.sparkSession) as submit:
        records = extracts.parse_records(lines, TRADES)
        records = materialize(
            records.withColumn("line_text", when(is_rejected, col("line_text")))
        )
        line_details = records.select(
            "file_id", "file_name", "line_no", "line_text", "reason"
        )
        submit(outputs.table("quarantine").replace, line_details.filter(is_rejected))
        trades = records.filter(~is_rejected).select(
            "file_id", "line_no", *TRADES.names
        )
        return outputs.table("trades").replace(trades)
