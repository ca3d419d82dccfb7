"""Jobs that clean the string-typed legacy extract for migration."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from reconkit.background import background_actions
from reconkit.operators import cleaning
from reconkit.scratch import materialize, scratch_scope
from reconkit.sources.csv_files import BAD_RECORD
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs

LOG = logging.getLogger(__name__)


def clean_legacy_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the string-typed legacy extract for loading and report how many rows are dropped.

    Drops exact duplicates, then rows whose amount is not a plain number that fits the money type,
    then rows with a blank date. Commodity names are upper-cased; other strings are unchanged.
    Writes ``clean_trades`` and a ``steps`` report of the rows remaining and dropped at each step.
    CSV records with the wrong field count are counted separately and written to ``bad_records``.
    """
    outputs = Outputs(spark, output_dir)
    steps = cleaning.get_legacy_cleaning_steps()
    records = Inputs(spark, data_dir).records("dirty_trades")
    with scratch_scope(), background_actions(spark) as submit:
        submit(_quarantine_bad_records, records, outputs)
        standardised = materialize(
            cleaning.standardise_legacy(_drop_bad_records(records))
        )
        submit(
            outputs.write_report,
            "steps",
            cleaning.build_step_report(standardised, steps),
        )
        return outputs.write_csv(
            "clean_trades", cleaning.apply_cleaning_steps(standardised, steps)
        )


def cleaning_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many rows each cleaning step would drop from the legacy extract.

    A row that fails several checks is counted at the first step that drops it, so the counts add
    up to the extract's row count.
    """
    standardised = cleaning.standardise_legacy(_read_legacy_extract(spark, data_dir))
    return cleaning.build_step_report(
        standardised, cleaning.get_legacy_cleaning_steps()
    )


def recover_legacy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts like ``(1,250.00)`` and dates like ``31-OCT-2023`` instead of dropping them.

    Returns each distinct legacy row with its raw strings and typed values. Unparseable values are
    null, and ``is_usable`` is true if both values parsed. Dates with slashes are parsed day-first.
    """
    return cleaning.parse_legacy_values(_read_legacy_extract(spark, data_dir))


def suggest_commodity_names(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest a commodity code for each unrecognised name in the legacy extract.

    Names are fuzzy-matched by edit distance, ignoring case and surrounding spaces, with ties broken
    by the smallest code. The suggestion is null if no known name is within ``max_edits``.
    """
    commodities = Inputs(spark, data_dir).table("commodity_ref")
    matches = cleaning.match_commodities(
        _read_legacy_extract(spark, data_dir), commodities, max_edits
    )
    unknown_names = matches.filter(col("distance").isNull() | (col("distance") > 0))
    return unknown_names.withColumnRenamed("code", "suggested_code")


def convert_legacy_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_edits: int = 1,
) -> DataFrame:
    """Convert the legacy extract to typed ``trades`` and write unparseable rows to ``quarantine``.

    Amounts and dates are parsed as in ``recover_legacy_values``, and each commodity is mapped to
    the code of the closest known name within ``max_edits``. Rows that are identical after
    conversion are deduplicated; ``variants`` counts them, and ``name_edits`` above 0 indicates a
    fuzzy-matched code. CSV records with the wrong field count are written to ``bad_records``.
    """
    outputs = Outputs(spark, output_dir)
    is_rejected = isnotnull("reason")
    commodities = Inputs(spark, data_dir).table("commodity_ref")
    records = Inputs(spark, data_dir).records("dirty_trades")
    with scratch_scope(), background_actions(spark) as submit:
        submit(_quarantine_bad_records, records, outputs)
        converted = materialize(
            cleaning.convert_legacy(_drop_bad_records(records), commodities, max_edits)
        )
        raw_values = converted.select(
            "id_text", "commodity", "amount_text", "date_text", "desk_id", "reason"
        )
        submit(outputs.write_csv, "quarantine", raw_values.filter(is_rejected))
        trades = (
            converted.filter(~is_rejected)
            .groupBy("trade_id", "commodity_code", "amount", "trade_date", "desk_id")
            .agg(
                F.count("*").alias("variants"), F.min("name_edits").alias("name_edits")
            )
        )
        return outputs.table("trades").replace(trades)


def _read_legacy_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drop_bad_records(Inputs(spark, data_dir).records("dirty_trades"))


def _drop_bad_records(records: DataFrame) -> DataFrame:
    return records.filter(isnull(BAD_RECORD)).drop(BAD_RECORD)


def _quarantine_bad_records(records: DataFrame, outputs: Outputs) -> None:
    outputs.write_csv("bad_records", records.filter(isnotnull(BAD_RECORD)))
    if count := outputs.row_count("bad_records"):
        LOG.warning("%d records are not as wide as their header", count)
