"""Jobs that process trade metadata stored as JSON strings in the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from reconkit.functions.conditions import all_not_null, first_matching_label
from reconkit.functions.json_text import extract_string_field
from reconkit.operators import metadata
from reconkit.operators.graphs import find_roots
from reconkit.operators.joins import flag_key_exists_in_large_table
from reconkit.operators.shaping import with_column_computed_once
from reconkit.operators.skew import repartition_if_few_files
from reconkit.schemas import METADATA_FIELDS
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs


def flatten_trade_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the source's JSON metadata into columns for the target.

    Rows whose metadata is not a valid JSON object are kept with null columns. Writes all rows to
    ``flattened``, those without a counterparty to ``issues`` and their count to ``summary``.
    """
    outputs = Outputs(spark, output_dir)
    parsed = metadata.flatten_json(
        _read_json_trades(spark, data_dir), "metadata_json", METADATA_FIELDS
    )
    with_quality_flag = metadata.flag_missing(parsed, "counterparty")
    file_prefix = first_matching_label(
        sound=col(metadata.QUALITY_FLAG_COL) == "OK", otherwise="flagged"
    )
    flattened = outputs.write_csv("flattened", with_quality_flag, prefix=file_prefix)
    outputs.write_csv("issues", outputs.read_csv("flattened", prefix="flagged"))
    outputs.write_metrics("summary", flagged_rows=outputs.row_count("issues"))
    return flattened


def missing_counterparty_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose metadata has no counterparty, with the reason and the raw JSON to fix.

    The ``reason`` is NO_METADATA, MALFORMED, or MISSING_COUNTERPARTY if the object is valid but
    that exact top-level key is missing or null. An empty string counts as a counterparty.
    """
    return metadata.find_rows_missing_field(
        _read_json_trades(spark, data_dir), "metadata_json", "counterparty"
    )


def metadata_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in the JSON metadata, since flattening keeps only the declared fields.

    Returns one row per top-level key and JSON type, with its row count and its first and last load
    times. Only valid JSON objects are included.
    """
    json_trades = _read_json_trades(spark, data_dir)
    return metadata.profile_json_keys(
        json_trades, "metadata_json", "loaded_at", METADATA_FIELDS
    )


def rebooking_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each rebooked trade to its original by following the ``replaces_ref`` chain.

    The outcome is TRACED, LOST_ORIGINAL if the original is missing from the table, or LOOP if the
    chain contains a cycle. If a trade has multiple parent references, the smallest is used.
    """
    json_trades = (
        Inputs(spark, data_dir)
        .table("trades_with_json")
        .filter(all_not_null("trade_ref"))
    )
    parent_ref = extract_string_field(col("metadata_json"), "replaces_ref")
    edges = (
        with_column_computed_once(json_trades, "parent", parent_ref)
        .filter(all_not_null("parent"))
        .groupBy(col("trade_ref").alias("node"))
        .agg(F.min("parent").alias("parent"))
    )
    known_refs = json_trades.select(col("trade_ref").alias("root"))
    outcome = first_matching_label(
        LOOP=isnull("root"), TRACED=col("is_known"), otherwise="LOST_ORIGINAL"
    )
    return flag_key_exists_in_large_table(
        find_roots(edges), known_refs, ["root"], "is_known"
    ).select(
        col("node").alias("trade_ref"),
        col("root").alias("original_ref"),
        col("depth").cast("int"),
        outcome.alias("outcome"),
    )


def _read_json_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(Inputs(spark, data_dir).table("trades_with_json"))
