"""End-to-end migration validation, run on demand or nightly."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from reconkit.background import background_actions
from reconkit.operators import enrichment, reconcile
from reconkit.operators.cleaning import clean_trades
from reconkit.operators.shaping import labelled, union_all
from reconkit.plans.naming import with_system_names
from reconkit.plans.reconciliation import reconcile_trades
from reconkit.plans.validation import validate_row_counts
from reconkit.schemas import COMMODITY_KEY, TRADE_KEY
from reconkit.scratch import materialize, materialize_split, scratch_scope
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs

LOG = logging.getLogger(__name__)

ENRICHED_COLUMNS = [
    "trade_id",
    "trade_ref",
    "commodity_code",
    "commodity_name",
    "amount",
    "currency",
    "trade_value_lots",
    "trade_date",
    "desk_id",
]
COMPARED_AMOUNTS = ["oracle_amount", "sqlserver_amount", "variance"]


def validate_migration_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the source trades, enrich them, reconcile them with the target and report the counts.

    The target is not deduplicated, so a mismatched trade loaded twice counts twice. Duplicate codes
    in the commodity reference table fail validation. Writes the ``enriched`` trades, those
    ``missing`` from the target, the amount ``mismatches`` and the ``report``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    source, target = inputs.pair()
    commodities = enrichment.validate_commodities(inputs.table("commodity_ref"))
    observation = Observation()
    with scratch_scope(), background_actions(spark) as submit:
        target_count_future = submit(target.count)
        trades = enrichment.enrich_with_commodities(
            _clean_and_flag(source, target), commodities
        )
        unmatched_count = count_if(~col("is_known_commodity")).alias("unmatched")
        trades = trades.observe(observation, unmatched_count).select(
            *ENRICHED_COLUMNS, *reconcile.BREAK_FLAGS
        )
        unreconciled, reconciled = materialize_split(trades, reconcile.is_broken())
        submit(
            outputs.write_csv,
            "enriched",
            reconciled.unionByName(unreconciled).select(ENRICHED_COLUMNS),
        )
        breaks = reconcile.split_breaks(unreconciled, target, TRADE_KEY, "amount")
        submit(outputs.write_csv, "missing", breaks.missing)
        outputs.write_csv("mismatches", _with_report_names(breaks.mismatches))
    outputs.write_metrics(
        "report",
        total_oracle_rows=outputs.row_count("enriched"),
        total_sqlserver_rows=target_count_future.result(),
        missing_in_target=outputs.row_count("missing"),
        amount_mismatches=outputs.row_count("mismatches"),
        unmatched_commodity_codes=observation.get["unmatched"],
    )
    return outputs.read_csv("report")


def cleaned_enriched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and enriched source trades used by the end-to-end validation.

    Drops exact duplicates and rows with no amount or date. Adds commodity details and the value in
    lots, which are null for unknown commodity codes.
    """
    inputs = Inputs(spark, data_dir)
    enriched = enrichment.enrich_with_commodities(
        clean_trades(inputs.source()), inputs.table("commodity_ref")
    )
    return enriched.select(ENRICHED_COLUMNS)


def cleaned_trade_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all breaks found by the end-to-end validation as a single list for remediation.

    A cleaned source row appears once if it is MISSING, and once per target row with which it has
    a MISMATCH, along with its desk, commodity and currency.
    """
    inputs = Inputs(spark, data_dir)
    source, target = inputs.pair()
    unreconciled = materialize(
        _clean_and_flag(source, target).filter(reconcile.is_broken())
    )
    detail_columns = ["trade_ref", "desk_id"]
    breaks = reconcile.split_breaks(
        unreconciled, target, TRADE_KEY, "amount", [*detail_columns, *COMMODITY_KEY]
    )
    break_report = _with_report_names(reconcile.build_break_list(breaks, "amount"))
    return enrichment.with_commodity(
        break_report, inputs.table("commodity_ref")
    ).select(
        "break_type",
        *TRADE_KEY,
        *detail_columns,
        "commodity_name",
        "currency",
        *COMPARED_AMOUNTS,
    )


# Nightly jobs in execution order, each with the outputs it writes.
NIGHTLY_JOBS = {
    "reconcile": (reconcile_trades, ["missing", "mismatches"]),
    "row_counts": (validate_row_counts, ["report"]),
    "end_to_end": (
        validate_migration_end_to_end,
        ["enriched", "missing", "mismatches", "report"],
    ),
}


def nightly_validation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run reconciliation, row count and end-to-end validation, and return each output's row count.

    Completed jobs are marked with the fingerprint of the input files. A restart skips jobs already
    completed for the same input; new input reruns all jobs.
    """
    outputs = Outputs(spark, output_dir)
    fingerprint = Inputs(spark, data_dir).fingerprint()
    count_dfs = []
    for job_name, (job, output_names) in NIGHTLY_JOBS.items():
        job_dir = outputs.folder / job_name
        job_outputs = Outputs(spark, job_dir.path)
        if job_outputs.are_marked(output_names, fingerprint):
            LOG.info("%s is already done for this input", job_name)
        else:
            job(spark, data_dir, job_dir.path)
            job_outputs.mark(output_names, fingerprint)
        for name in output_names:
            count_df = job_outputs.read(name).agg(count("*").alias("row_count"))
            count_dfs.append(labelled(count_df, job_name=job_name, output_name=name))
    return union_all(count_dfs)


def _clean_and_flag(source: DataFrame, target: DataFrame) -> DataFrame:
    """Flag reconciliation breaks in the source trades, then clean the trades.

    Cleaning changes neither id nor amount, so it can run after the join and reuse its shuffle.
    """
    return clean_trades(reconcile.flag_breaks(source, target, TRADE_KEY, "amount"))


def _with_report_names(breaks: DataFrame) -> DataFrame:
    return with_system_names(breaks).withColumnRenamed("difference", "variance")
