"""Operators for the audit table, which has one row per trade version.

The table is skewed: a single automatically priced trade can account for a large share of all
versions, so these operators avoid windows partitioned only by trade.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from reconkit.functions.conditions import differs, all_not_null, first_matching_label
from reconkit.functions.times import timestamp_literal, seconds_between
from reconkit.operators.dedupe import keep_last, to_sortable_struct
from reconkit.operators.ordering import with_lag_and_lead
from reconkit.schemas import TRADE_KEY

VERSION_ORDER = ["updated_at", "trade_ref", "amount", "status"]

# Trades with more versions than this are flagged as HIGH_CHURN.
CHURN_THRESHOLD = 3


def latest_with_churn(
    versions: DataFrame, threshold: int = CHURN_THRESHOLD
) -> DataFrame:
    """Return the latest version of each trade, with its ``version_count`` and ``churn_flag``."""
    latest = keep_last(versions, TRADE_KEY, "updated_at", count_as="version_count")
    churn_flag = first_matching_label(
        HIGH_CHURN=col("version_count") > threshold, otherwise="NORMAL"
    )
    return latest.withColumn("churn_flag", churn_flag)


def state_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each trade's latest version at ``as_of``, with a count of its ``later_versions``."""
    is_within_cutoff = col("updated_at") <= timestamp_literal(as_of)
    candidates = versions.filter(all_not_null("updated_at")).select(
        *TRADE_KEY,
        when(
            is_within_cutoff, to_sortable_struct(versions, TRADE_KEY, "updated_at")
        ).alias("state"),
    )
    value_columns = [
        col("state")[name].alias(name)
        for name in versions.columns
        if name not in TRADE_KEY
    ]
    return (
        candidates.groupBy(*TRADE_KEY)
        .agg(
            F.max("state").alias("state"),
            count_if(isnull("state")).alias("later_versions"),
        )
        .filter(all_not_null("state"))
        .select(*TRADE_KEY, *value_columns, "later_versions")
    )


def find_audit_mismatches(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Return trades whose amount or status differs from their latest audit version.

    ``trades`` must have one row per id. The ``finding`` is NO_VERSIONS or NO_TRADE when an id
    exists on only one side of the join.
    """
    booked = trades.select(*TRADE_KEY, "amount", "status", lit(True).alias("is_booked"))
    latest_audit = keep_last(
        versions, TRADE_KEY, "updated_at", ["amount", "status"], "version_count"
    )
    latest_audit = latest_audit.withColumnsRenamed(
        {"amount": "audit_amount", "status": "audit_status"}
    )
    amount_differs, status_differs = (
        differs(name, f"audit_{name}") for name in ("amount", "status")
    )
    finding = first_matching_label(
        NO_VERSIONS=isnull("version_count"),
        NO_TRADE=isnull("is_booked"),
        AMOUNT_AND_STATUS=amount_differs & status_differs,
        AMOUNT=amount_differs,
        STATUS=status_differs,
    )
    return (
        booked.join(latest_audit, TRADE_KEY, "full")
        .withColumn("finding", finding)
        .filter(all_not_null("finding"))
        .fillna(0, ["version_count"])
        .drop("is_booked")
    )


def consecutive_versions(versions: DataFrame) -> DataFrame:
    """Return each version after a trade's first, with its position and the preceding version.

    These are added as ``place`` and ``previous``. Exact duplicates and rows with a null
    ``updated_at`` are ignored.
    """
    timestamped = versions.filter(all_not_null("updated_at")).select(
        *TRADE_KEY, *VERSION_ORDER
    )
    return with_lag_and_lead(timestamped, TRADE_KEY, VERSION_ORDER).filter(
        all_not_null("previous")
    )


def build_change_log(versions: DataFrame) -> DataFrame:
    """Return the versions that changed amount or status, with the old and new values."""
    has_changed = differs("amount", "previous.amount") | differs(
        "status", "previous.status"
    )
    return (
        consecutive_versions(versions)
        .filter(has_changed)
        .select(
            *TRADE_KEY,
            col("place").alias("version_no"),
            col("previous.updated_at").alias("previous_at"),
            "updated_at",
            col("previous.amount").alias("old_amount"),
            col("amount").alias("new_amount"),
            (col("amount") - col("previous.amount")).alias("amount_change"),
            col("previous.status").alias("old_status"),
            col("status").alias("new_status"),
        )
    )


def count_status_transitions(versions: DataFrame) -> DataFrame:
    """Return the transition count, trade count and mean elapsed seconds for each status pair."""
    elapsed_seconds = seconds_between(col("previous.updated_at"), col("updated_at"))
    return (
        consecutive_versions(versions)
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct(*TRADE_KEY).alias("trade_count"),
            (F.sum(elapsed_seconds).cast("double") / count("*")).alias("mean_seconds"),
        )
    )
