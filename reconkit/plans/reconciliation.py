"""Source-to-target reconciliation jobs that check completeness and accuracy."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reconkit.background import background_actions
from reconkit.functions.conditions import all_not_null
from reconkit.functions.money import total, total_or_null
from reconkit.operators import reconcile
from reconkit.operators.dedupe import keep_first
from reconkit.operators.joins import anti_join
from reconkit.operators.shaping import create_metrics_report, row_counts
from reconkit.plans.naming import with_system_names
from reconkit.plans.timetable import CUT_OVER
from reconkit.schemas import TRADE_KEY
from reconkit.scratch import materialize, scratch_scope
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs

ONE_CENT = Decimal("0.01")


def reconcile_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that every source trade is in the target with the same amount.

    The inputs are not cleaned or deduplicated. Writes the ``missing`` rows and the ``mismatches``,
    and returns their counts along with the row counts of both tables.
    """
    outputs = Outputs(spark, output_dir)
    source, target = Inputs(spark, data_dir).pair()
    with scratch_scope(), background_actions(spark) as submit:
        break_rows = reconcile.flag_breaks(source, target, TRADE_KEY, "amount").filter(
            reconcile.is_broken()
        )
        breaks = reconcile.split_breaks(
            materialize(break_rows), target, TRADE_KEY, "amount", ["trade_ref"]
        )
        submit(outputs.write_csv, "missing", breaks.missing)
        outputs.write_csv("mismatches", with_system_names(breaks.mismatches))
    metrics = create_metrics_report(
        spark,
        missing_in_target=outputs.row_count("missing"),
        amount_mismatches=outputs.row_count("mismatches"),
    )
    return row_counts(
        total_oracle_rows=source, total_sqlserver_rows=target
    ).unionByName(metrics)


def missing_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full source rows whose ID is missing from the target, ready to be reloaded.

    Rows are matched on ID only, and source duplicates are preserved.
    """
    return anti_join(*Inputs(spark, data_dir).pair(), TRADE_KEY)


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join source and target on trade ID and return the row pairs whose amounts differ.

    The inputs are not deduplicated, so a mismatched trade that was loaded twice is listed twice.
    A null amount does not count as a mismatch.
    """
    source, target = Inputs(spark, data_dir).pair()
    source = source.select("trade_id", "trade_ref", "amount")
    return with_system_names(
        reconcile.find_value_mismatches(source, target, TRADE_KEY, "amount")
    )


def amount_mismatches_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source row's amount with the trade's earliest load in the target.

    Unlike in ``amount_mismatches``, reloads add no rows, and a null on only one side is a mismatch
    with a null difference.
    """
    source, target = Inputs(spark, data_dir).pair()
    source = source.select("trade_id", "trade_ref", "amount")
    first_loads = keep_first(target, TRADE_KEY, "loaded_at", ["amount"])
    return with_system_names(
        reconcile.find_null_safe_mismatches(source, first_loads, TRADE_KEY, "amount")
    )


def largest_mismatches(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Rank the top ``count`` mismatches by absolute amount difference.

    Identical amount pairs are deduplicated per trade. Ties are broken by ascending ID, then by
    ascending amounts.
    """
    source, target = Inputs(spark, data_dir).pair()
    return with_system_names(
        reconcile.find_top_mismatches(source, target, TRADE_KEY, "amount", count)
    )


def reconcile_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ID in either system as MATCH, MISMATCH, MISSING or UNEXPECTED.

    This also detects trades that exist only in the target. The earliest loaded amounts on each side
    are compared using null-safe equality.
    """
    source, target = Inputs(spark, data_dir).pair()
    return with_system_names(
        reconcile.classify_key_outcomes(
            source, target, TRADE_KEY, "loaded_at", "amount"
        )
    )


def break_changes_between_runs(
    spark: SparkSession,
    data_dir: str,
    previous_run: datetime = CUT_OVER - timedelta(days=1),
    this_run: datetime = CUT_OVER,
) -> DataFrame:
    """Compare two reconciliation runs to distinguish NEW breaks from known ones.

    Each run applies the rules of ``reconcile_both_ways`` to the rows loaded as of its timestamp.
    A break found in both runs is PERSISTING, or CHANGED if its type differs. A break found only in
    the previous run is CLEARED, usually because the trade arrived late.
    """
    source, target = Inputs(spark, data_dir).pair()
    run_times = (previous_run, this_run)
    return reconcile.find_break_changes(
        source, target, TRADE_KEY, "loaded_at", "amount", run_times
    )


def column_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value that differs between a trade's earliest load in the source and in the target.

    Returns one row per trade and column, with both values as strings. The comparison is sensitive
    to case, whitespace and nulls, and excludes the load timestamp.
    """
    source, target = Inputs(spark, data_dir).pair()
    return with_system_names(
        reconcile.find_field_differences(source, target, TRADE_KEY, "loaded_at")
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare control totals per trade date, so that only the days that FAIL need reloading.

    A day passes if both its row count and its total amount match. Rows with a null date form their
    own group.
    """
    source, target = Inputs(spark, data_dir).pair()
    return with_system_names(
        reconcile.compare_control_totals(source, target, ["trade_date"], "amount")
    )


def reconcile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions that differ between the systems, by book, commodity and date.

    The outcome is MISSING, UNEXPECTED, ROW_COUNT, or VALUES if total lots or total market value
    differ. Key columns are matched using null-safe equality.
    """
    breaks = reconcile.find_aggregate_breaks(
        *Inputs(spark, data_dir).pair("positions"),
        ["book_id", "commodity_code", "position_date"],
        lots=(F.sum, col("lots")),
        value=(total_or_null, col("market_value")),
    )
    return with_system_names(breaks)


def reconcile_settlements(
    spark: SparkSession, data_dir: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Check that payment totals per trade and currency match in both systems.

    Payments are not matched individually because the target may merge instalments; if that is the
    only difference, the outcome is REGROUPED. The other outcomes are MISSING, UNEXPECTED, and
    MISMATCH when the difference exceeds ``tolerance``.
    """
    source, target = Inputs(spark, data_dir).pair("settlements")
    keys = ["trade_id", "currency"]
    return with_system_names(
        reconcile.find_total_breaks(source, target, keys, "amount", tolerance)
    )


def unsettled_trades(
    spark: SparkSession, data_dir: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Find target trades marked SETTLED whose amount does not match their payments in the target.

    A trade's earliest load is compared with the sum of all its payments, regardless of currency.
    ``open_amount`` is negative for overpayments. Differences within ``tolerance`` are not reported.
    """
    inputs = Inputs(spark, data_dir)
    trades = keep_first(
        inputs.target(), TRADE_KEY, "loaded_at", ["desk_id", "amount", "status"]
    )
    settled = trades.filter(
        all_not_null("trade_id", "amount") & (col("status") == "SETTLED")
    )
    payments = (
        inputs.target("settlements")
        .groupBy(*TRADE_KEY)
        .agg(
            F.count("*").alias("payment_count"),
            total(col("amount")).alias("paid_amount"),
        )
    )
    return (
        settled.drop("status")
        .join(payments, TRADE_KEY, "left")
        .fillna(0, ["payment_count", "paid_amount"])
        .withColumn("open_amount", col("amount") - col("paid_amount"))
        .filter(F.abs("open_amount") > lit(tolerance))
    )
