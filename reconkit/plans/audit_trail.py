"""Jobs that analyse trade version history from the audit table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reconkit.operators import versions
from reconkit.operators.dedupe import keep_last
from reconkit.operators.ordering import sort_with_row_numbers
from reconkit.plans.timetable import CUT_OVER
from reconkit.schemas import TRADE_KEY
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs


def latest_trades_with_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = versions.CHURN_THRESHOLD,
) -> DataFrame:
    """Return the latest version of each trade and flag frequently amended trades.

    Writes ``latest_trades``, one row per trade. Every audit row counts as a version, including
    duplicates and rows with a null timestamp. Trades with more than ``threshold`` versions are
    flagged as HIGH_CHURN. Timestamp ties are broken by taking the row with the greatest values.
    """
    latest = versions.latest_with_churn(_versions(spark, data_dir), threshold).select(
        "trade_id",
        "trade_ref",
        "amount",
        "status",
        "version_count",
        "churn_flag",
        "updated_at",
    )
    return Outputs(spark, output_dir).write_csv("latest_trades", latest)


def trades_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = CUT_OVER
) -> DataFrame:
    """Return a point-in-time snapshot of the trades, by default at the migration cut-over.

    Returns one row per trade that existed at ``as_of`` (inclusive). A trade with ``later_versions``
    has changed since then and must be resent. Versions with a null timestamp are ignored.
    """
    return versions.state_as_of(_versions(spark, data_dir), as_of)


def amendment_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a trade's amount or status, with the old and new values.

    Exact duplicates and rows with a null timestamp are ignored. A version that changes neither
    value is omitted but still counts towards ``version_no``.
    """
    return versions.build_change_log(_versions(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise status transitions to help detect invalid trade lifecycles.

    Returns one row per status pair, with the transition count, trade count and mean elapsed time.
    An unchanged status counts as a transition, and null counts as a status. Duplicates and rows
    with a null timestamp are ignored.
    """
    return versions.count_status_transitions(_versions(spark, data_dir))


def reconcile_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source trades that differ from their audit trail and would migrate with stale values.

    Compares the amount and status of each trade's last extracted row with its latest version.
    """
    trades = keep_last(Inputs(spark, data_dir).source(), TRADE_KEY, "loaded_at")
    return versions.find_audit_mismatches(trades, _versions(spark, data_dir))


def export_sorted_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit table in a deterministic order with row numbers, so exports can be diffed.

    Rows are sorted by trade, timestamp and then the remaining values, nulls first. Reading the
    ``history`` files in filename order yields the rows in ``row_no`` order.
    """
    sort_columns = [*TRADE_KEY, *versions.VERSION_ORDER]
    numbered = sort_with_row_numbers(_versions(spark, data_dir), sort_columns, "row_no")
    return Outputs(spark, output_dir).write_csv("history", numbered)


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("trade_history")
